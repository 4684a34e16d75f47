"""Reports over the stored tables: account activity per day and follow reciprocity.

Both are two-level aggregations: the first level groups by a fine key (an account-day and one
commenter, or an account and one listed account), so a celebrity holding a large share of all rows
is spread over many tasks and pre-aggregated before the second, per-account level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.text import (all_matches, clean_id, normalize_counts_legacy,
                                     parse_minute_or_second, read_int_id)
from feedlake.operators.legacy import dump_direction, edge_dump_owner


def account_growth(profiles: DataFrame) -> DataFrame:
    """Fans and posts of each account in each profile snapshot, and the gain since the last known value.

    ``profiles`` are cleaned dump rows, in which -1 is an unknown count.
    """
    known = {c: F.max(F.when(F.col(c) != -1, F.col(c))).alias(c) for c in ("fans_num", "post_num")}
    dated = profiles.where(F.col("spider_time").isNotNull()).groupBy("uid", "spider_time").agg(*known.values())
    earlier = Window.partitionBy("uid").orderBy("spider_time").rowsBetween(Window.unboundedPreceding, -1)
    gain = {c: F.col(c) - F.last(c, ignorenulls=True).over(earlier) for c in known}
    return dated.select("uid", "spider_time", "fans_num", gain["fans_num"].alias("fans_gain"),
                        "post_num", gain["post_num"].alias("post_gain"))


def topic_trends(post_dump: DataFrame) -> DataFrame:
    """Posts, accounts and engagement per hashtag and week, with the posts of the week before.

    Counted per post and per account first, so a topic that fills the feed is spread over many tasks.
    """
    counts = ["forward_count", "comment_count", "like_count"]
    day = F.to_date(parse_minute_or_second("date"))
    topics = F.array_distinct(all_matches("content_topics", r"(?d)(#.*?#)"))
    rows = (post_dump.select(F.trim("mid").alias("mid"), read_int_id("uid").alias("uid"),
                             F.date_trunc("week", day).cast("date").alias("week"), F.explode(topics).alias("topic"),
                             *[F.greatest(normalize_counts_legacy(c), F.lit(0)).alias(c) for c in counts])
            .where(F.col("mid").isNotNull() & F.col("week").isNotNull()))
    by_post = rows.groupBy("topic", "week", "mid").agg(*[F.max(c).alias(c) for c in counts])
    posts = by_post.groupBy("topic", "week").agg(
        F.count("*").alias("posts"), F.sum(sum(F.col(c) for c in counts)).alias("engagement"))
    accounts = (rows.where(F.col("uid").isNotNull()).select("topic", "week", "uid").distinct()
                .groupBy("topic", "week").agg(F.count("*").alias("accounts")))
    before = posts.select("topic", F.date_add("week", 7).alias("week"), F.col("posts").alias("prev_posts"))
    none = F.lit(0).cast("bigint")
    return (posts.join(accounts, ["topic", "week"], "left").join(before, ["topic", "week"], "left")
            .select("topic", "week", "posts", F.coalesce("accounts", none).alias("accounts"), "engagement",
                    F.coalesce("prev_posts", none).alias("prev_posts")))


def account_activity(post_dump: DataFrame, comment_dump: DataFrame) -> DataFrame:
    """Per account and day: stored posts, stored root comments under them, distinct commenters.

    Posts need a readable account id and date; comments count once per (post, comment).
    """
    posts = (post_dump.select(F.trim("mid").alias("mid"), read_int_id("uid").alias("uid"),
                              F.to_date(parse_minute_or_second("date")).alias("day"))
             .where(F.col("mid").isNotNull() & F.col("uid").isNotNull() & F.col("day").isNotNull())
             .dropDuplicates(["mid"]))
    comments = (comment_dump.select(clean_id("mid").alias("mid"), clean_id("comment_id").alias("comment_id"),
                                    read_int_id("uid").alias("commenter"))
                .where(F.col("mid").isNotNull() & F.col("comment_id").isNotNull())
                .dropDuplicates(["mid", "comment_id"]))
    # Inner join (a skewed post is split by adaptive execution) plus posts without comments,
    # rather than a left join whose skewed right side could not be split.
    commented = posts.join(comments, "mid")
    quiet = posts.join(comments.select("mid").distinct(), "mid", "left_anti").select(
        "uid", "day", "mid", F.lit(None).cast("string").alias("comment_id"),
        F.lit(None).cast("bigint").alias("commenter"))
    rows = commented.select("uid", "day", "mid", "comment_id", "commenter").unionByName(quiet)
    per_day = (rows.groupBy("uid", "day")
               .agg(F.countDistinct("mid").alias("posts"),
                    F.count("comment_id").alias("comments"),
                    F.countDistinct("commenter").alias("commenters")))
    return per_day.select("uid", "day", "posts", "comments", "commenters")


def edge_reciprocity(edge_dump: DataFrame) -> DataFrame:
    """Per account in the stored edge dumps: fans, accounts followed, and accounts in both lists."""
    edges = (edge_dump.withColumn("friendship", dump_direction())
             .select(read_int_id(edge_dump_owner()).alias("uid"), "friendship",
                     read_int_id("id").alias("id"))
             .where(F.col("uid").isNotNull() & F.col("id").isNotNull() & F.col("friendship").isNotNull())
             .distinct())
    pairs = edges.groupBy("uid", "id").agg(
        F.max(F.col("friendship") == "fans").alias("is_fan"),
        F.max(F.col("friendship") == "followers").alias("is_followed"))
    return pairs.groupBy("uid").agg(
        F.count_if("is_fan").alias("fans"), F.count_if("is_followed").alias("following"),
        F.count_if(F.col("is_fan") & F.col("is_followed")).alias("mutual"))


# DuckDB SQL stating what the two reports return.
ACCOUNT_ACTIVITY_SQL = """
WITH posts AS (
  SELECT mid, any_value(uid) AS uid, any_value(day) AS day FROM (
    SELECT trim(mid) AS mid,
           CASE WHEN regexp_full_match(trim(uid), '-?\\d+') THEN try_cast(trim(uid) AS BIGINT) END AS uid,
           CAST(CASE WHEN regexp_full_match("date", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}(:\\d{2})?')
                THEN try_strptime("date", ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS DATE) AS day
    FROM post_dump)
  WHERE mid IS NOT NULL AND uid IS NOT NULL AND day IS NOT NULL GROUP BY mid),
comments AS (
  SELECT mid, comment_id, any_value(commenter) AS commenter FROM (
    SELECT trim(split_part(trim(mid), '.', 1)) AS mid,
           trim(split_part(trim(comment_id), '.', 1)) AS comment_id,
           CASE WHEN regexp_full_match(trim(uid), '-?\\d+') THEN try_cast(trim(uid) AS BIGINT) END AS commenter
    FROM comment_dump)
  WHERE mid IS NOT NULL AND comment_id IS NOT NULL GROUP BY mid, comment_id)
SELECT p.uid, p.day, count(DISTINCT p.mid) AS posts, count(c.comment_id) AS comments,
       count(DISTINCT c.commenter) AS commenters
FROM posts p LEFT JOIN comments c ON c.mid = p.mid
GROUP BY p.uid, p.day
"""

EDGE_RECIPROCITY_SQL = """
WITH e AS (
  SELECT DISTINCT uid, friendship, id FROM (
    SELECT CASE WHEN starts_with(regexp_extract(source_file, '[^/]*$'), 'fans-') THEN 'fans'
                WHEN starts_with(regexp_extract(source_file, '[^/]*$'), 'followers-') THEN 'followers' END
             AS friendship,
           CASE WHEN regexp_full_match(trim(o), '-?\\d+') THEN try_cast(trim(o) AS BIGINT) END AS uid,
           CASE WHEN regexp_full_match(trim(id), '-?\\d+') THEN try_cast(trim(id) AS BIGINT) END AS id
    FROM (SELECT *, CASE WHEN starts_with(regexp_extract(source_file, '[^/]*$'), 'fans-')
                         THEN followers_id ELSE fans_id END AS o FROM edge_dump))
  WHERE uid IS NOT NULL AND id IS NOT NULL AND friendship IS NOT NULL),
pairs AS (
  SELECT uid, id, bool_or(friendship = 'fans') AS is_fan, bool_or(friendship = 'followers') AS is_followed
  FROM e GROUP BY uid, id)
SELECT uid, count(*) FILTER (WHERE is_fan) AS fans, count(*) FILTER (WHERE is_followed) AS following,
       count(*) FILTER (WHERE is_fan AND is_followed) AS mutual
FROM pairs GROUP BY uid
"""
