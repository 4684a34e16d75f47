"""Waves of comments under a post, kept up to date while comments come in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.streaming.incremental import land_captures

COMMENT_FIELDS = ["comment_id", "mid", "uid", "created_at"]


def _microseconds(time: Column) -> Column:
    """Microseconds since 1970 of a wall-clock time, whatever the session's zone."""
    minutes = (F.datediff(time, F.lit("1970-01-01")).cast("bigint") * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("bigint")


def comment_bursts(comments: DataFrame, gap_seconds: int) -> DataFrame:
    """Per post, the longest runs of comments that follow each other by less than the gap.

    Time is cut into cells one gap long. Comments of a post in one cell always belong together, so they
    are counted first, and only the cells of a post are put in order: a viral post gives one row for each
    hour, not for each comment. Neighbouring cells join where the pause between them is short enough.
    """
    at = _microseconds(F.col("created_at"))
    rows = comments.dropDuplicates(["comment_id"]).select(
        "mid", "uid", "created_at", at.alias("at"), F.floor(at / (gap_seconds * 1_000_000)).alias("cell"))
    people = rows.groupBy("mid", "cell", "uid").agg(
        F.count("*").alias("n"), F.min(F.struct("at", "created_at")).alias("first"),
        F.max(F.struct("at", "created_at")).alias("last"))
    cells = people.groupBy("mid", "cell").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    own = Window.partitionBy("mid").orderBy("cell")
    pause = F.col("first.at") - F.lag("last.at").over(own)
    starts = cells.withColumn("starts", F.coalesce(pause >= gap_seconds * 1_000_000, F.lit(True)))
    numbered = starts.withColumn("burst", F.count_if("starts").over(own))
    # An account that comments in several cells of a burst counts once.
    accounts = (people.where("uid IS NOT NULL").select("mid", "cell", "uid")
                .join(numbered.select("mid", "cell", "burst"), ["mid", "cell"])
                .select("mid", "burst", "uid").distinct().groupBy("mid", "burst").agg(F.count("*").alias("accounts")))
    bursts = numbered.groupBy("mid", "burst").agg(
        F.min("first")["created_at"].alias("burst_start"), F.max("last")["created_at"].alias("burst_end"),
        F.sum("n").alias("comments"))
    return bursts.join(accounts, ["mid", "burst"], "left").select(
        "mid", "burst_start", "burst_end", "comments", F.coalesce("accounts", F.lit(0)).alias("accounts"))


def streamed_bursts(spark: SparkSession, folder: str, landed: str, checkpoint: str, gap_seconds: int,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in new comment files (``thread_comments*.parquet`` in ``folder``) and return all bursts so far.

    No comment is too late: one that arrives after days may still join two bursts.
    """
    source = f"{folder.rstrip('/')}/thread_comments*.parquet"
    land_captures(spark, source, landed, checkpoint, max_files_per_trigger, lambda batch: batch.select(*COMMENT_FIELDS))
    return comment_bursts(spark.read.parquet(landed), gap_seconds)


COMMENT_BURSTS_SQL = """
WITH c AS (SELECT DISTINCT comment_id, mid, uid, created_at FROM thread_comments),
marked AS (SELECT *, coalesce(created_at - lag(created_at) OVER w >= INTERVAL (${gap_seconds}) SECOND, true) AS starts
           FROM c WINDOW w AS (PARTITION BY mid ORDER BY created_at, comment_id)),
runs AS (SELECT *, count_if(starts) OVER (PARTITION BY mid ORDER BY created_at, comment_id) AS burst FROM marked)
SELECT mid, min(created_at) AS burst_start, max(created_at) AS burst_end, count(*) AS comments, count(DISTINCT uid) AS accounts
FROM runs GROUP BY mid, burst
"""
