"""Who comments: distinct people from small daily summaries, and the most active accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import clean_id, read_int_id
from feedlake.operators.legacy import clean_comment_dump, clean_profile_dump
from feedlake.operators.stored import check_window

# Sketches of 2^14 registers: a standard error below one percent in at most 16 KB.
SKETCH_BITS = 14
# Slots in which the comments of all accounts are counted before any account is.
SLOTS = 1 << 20


def author_groups(seed_accounts: DataFrame, profile_dump: DataFrame) -> DataFrame:
    """(author, category, grade): the boards an account was on and its latest stored grade."""
    fields = seed_accounts.select(F.col("uid").alias("author"), F.col("field_name").alias("category")).distinct()
    latest = F.struct("spider_time", "authentication_grade")
    grades = clean_profile_dump(profile_dump).groupBy(F.col("uid").alias("author")).agg(
        F.max(latest)["authentication_grade"].alias("grade"))
    return fields.join(grades, "author", "full")


def daily_audience(comment_dump: DataFrame, post_dump: DataFrame, seed_accounts: DataFrame,
                   profile_dump: DataFrame) -> DataFrame:
    """(day, category, grade, people): a mergeable sketch of the accounts that commented on such authors.

    Comments are first reduced to one row for each post, day and commenter, so that the posts of a
    celebrity do not fill one task.
    """
    comments = clean_comment_dump(comment_dump).select(
        clean_id("mid").alias("mid"), F.to_date(F.substring("created_at", 1, 10)).alias("day"), read_int_id("uid").alias("uid"))
    comments = comments.where(F.col("uid").isNotNull() & F.col("day").isNotNull()).distinct()
    authors = (post_dump.select(clean_id("mid").alias("mid"), read_int_id("uid").alias("author"))
               .where("author IS NOT NULL").distinct())
    groups = author_groups(seed_accounts, profile_dump)
    people = comments.join(authors, "mid").select("author", "day", "uid").distinct().join(groups, "author", "left")
    none = F.lit("")
    return (people.groupBy("day", F.coalesce("category", none).alias("category"), F.coalesce("grade", none).alias("grade"))
            .agg(F.hll_sketch_agg("uid", SKETCH_BITS).alias("people")))


def audience_totals(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """Distinct commenters per category and grade, per one of them, and in all, from stored summaries alone."""
    s, e = check_window(start, end)
    days = summaries.where(F.col("day").between(F.lit(s), F.lit(e)))
    return days.cube("category", "grade").agg(F.hll_sketch_estimate(F.hll_union_agg("people")).cast("double").alias("audience")) \
        .where("audience > 0")


def top_commenters(comments: DataFrame, k: int) -> DataFrame:
    """The ``k`` accounts with the most comments, exactly, without counting every account.

    1. Every account falls into one of ``SLOTS`` slots. The comments in a slot, copies included, are at
       least as many as any of its accounts wrote; these counts have a fixed size and merge.
    2. The accounts of the ``k`` fullest slots are counted. The last of their best ``k`` gives a number
       that every account of the result reaches.
    3. Only accounts in slots that reach it can be in the result, so only their comments are counted.
    """
    known = comments.where(F.col("uid").isNotNull()).select("comment_id", "mid", "uid")
    known = known.withColumn("slot", F.pmod(F.xxhash64("uid"), F.lit(SLOTS)))
    slots = known.groupBy("slot").agg(F.count("*").alias("most"))

    def counted(chosen: DataFrame) -> DataFrame:
        # At most SLOTS numbers are broadcast.
        rows = known.join(F.broadcast(chosen.select("slot")), "slot", "left_semi").dropDuplicates(["comment_id"])
        per_post = rows.groupBy("uid", "mid").agg(F.count("*").alias("n"))
        totals = per_post.groupBy("uid").agg(F.sum("n").alias("comments"), F.count("*").alias("posts"))
        return totals.orderBy(F.desc("comments"), "uid").limit(k)

    fullest = slots.orderBy(F.desc("most"), "slot").limit(k)
    sure = counted(fullest).agg(F.count("*").alias("found"), F.min("comments").alias("least")).first()
    least = sure["least"] if sure["found"] == k else 0
    return counted(slots.where(F.col("most") >= least))


AUDIENCE_SQL = """
WITH c AS (SELECT DISTINCT split_part(trim(mid), '.', 1) AS mid, try_cast(trim(uid) AS BIGINT) AS uid
           FROM (${comments}) WHERE CAST(substr(created_at, 1, 10) AS DATE) BETWEEN DATE '${start}' AND DATE '${end}'),
p AS (SELECT DISTINCT split_part(trim(mid), '.', 1) AS mid, try_cast(trim(uid) AS BIGINT) AS author FROM post_dump),
g AS (SELECT uid AS author, authentication_grade AS grade FROM (${profiles})
      QUALIFY row_number() OVER (PARTITION BY uid ORDER BY spider_time DESC NULLS LAST, authentication_grade DESC) = 1),
s AS (SELECT DISTINCT uid AS author, field_name AS category FROM seed_accounts)
SELECT category, grade, CAST(count(DISTINCT uid) AS DOUBLE) AS audience
FROM (SELECT c.uid, coalesce(s.category, '') AS category, coalesce(g.grade, '') AS grade
      FROM c JOIN p ON c.mid = p.mid AND p.author IS NOT NULL LEFT JOIN s ON s.author = p.author LEFT JOIN g ON g.author = p.author
      WHERE c.uid IS NOT NULL)
GROUP BY CUBE (category, grade) HAVING count(uid) > 0
"""

TOP_COMMENTERS_SQL = """
SELECT uid, count(*) AS comments, count(DISTINCT mid) AS posts
FROM (SELECT DISTINCT comment_id, mid, uid FROM thread_comments) WHERE uid IS NOT NULL
GROUP BY uid ORDER BY comments DESC, uid LIMIT ${k}
"""
