"""Stored tables and landed inputs, read from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Inputs of the capture store, one Parquet file (or folder) each.
TABLE_NAMES = ["captures", "seed_accounts", "board_history", "ledger", "reply_store",
               "profile_dump", "edge_dump", "post_dump", "comment_dump", "thread_posts",
               "thread_comments"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``. Filters and projections applied later reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the inputs in one folder: ``Tables(spark, folder).captures``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
