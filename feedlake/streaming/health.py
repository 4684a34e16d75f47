"""How well the crawl is answered, kept up to date from the stream of captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.sources.captures import kind_of
from feedlake.streaming.incremental import land_captures

REQUEST = ["url", "request_body"]


def request_outcomes(captures: DataFrame) -> DataFrame:
    """Per request: when it was first sent, and whether its first attempt or any attempt was answered."""
    answered = F.coalesce((F.col("status") == 200) & F.col("body").isNotNull(), F.lit(False))
    return captures.groupBy(*REQUEST).agg(
        F.min("fetched_at").alias("first_sent"), F.max(answered & (F.col("attempt") == 1)).alias("at_once"),
        F.max(answered).alias("answered"))


def health_by_day(outcomes: DataFrame) -> DataFrame:
    """Requests per day and kind: answered at the first attempt, only at another one, or never.

    ``outcomes`` may hold a request several times, once for each batch that it came in.
    """
    requests = outcomes.groupBy(*REQUEST).agg(
        F.min("first_sent").alias("first_sent"), F.max("at_once").alias("at_once"), F.max("answered").alias("answered"))
    return (requests.groupBy(F.to_date("first_sent").alias("day"), kind_of("url").alias("kind"))
            .agg(F.count("*").alias("requests"), F.count_if("at_once").alias("first_try"),
                 F.count_if(F.col("answered") & ~F.col("at_once")).alias("retried"),
                 F.count_if(~F.col("answered")).alias("lost")))


def crawl_health(spark: SparkSession, folder: str, landed: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the captures that came since the last run, and report on all requests so far.

    Each batch is stored as one narrow row per request under ``landed``; no body is kept. A stopped run
    goes on where it stopped.
    """
    source = f"{folder.rstrip('/')}/captures*.parquet"
    land_captures(spark, source, landed, checkpoint, max_files_per_trigger, request_outcomes)
    schema = request_outcomes(spark.read.parquet(source)).schema
    return health_by_day(spark.read.schema(schema).parquet(landed))


# DuckDB SQL stating the report; ${capture_scan} is the SQL of the capture scan.
CRAWL_HEALTH_SQL = """
WITH requests AS (
  SELECT url, request_body, min(fetched_at) AS first_sent,
         bool_or(coalesce(status = 200 AND body IS NOT NULL, false) AND attempt = 1) AS at_once,
         bool_or(coalesce(status = 200 AND body IS NOT NULL, false)) AS answered
  FROM captures GROUP BY url, request_body),
kinds AS (SELECT DISTINCT capture_id, kind FROM (${capture_scan})),
named AS (SELECT DISTINCT c.url, k.kind FROM captures c JOIN kinds k USING (capture_id))
SELECT CAST(first_sent AS DATE) AS day, kind, count(*) AS requests, count_if(at_once) AS first_try,
       count_if(answered AND NOT at_once) AS retried, count_if(NOT answered) AS lost
FROM requests JOIN named USING (url) GROUP BY 1, 2
"""
