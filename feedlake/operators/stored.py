"""Queries over stored tables: window selections, resumption sets and progress.

They answer "what is already done" questions with semi/anti joins and grouped counts over whole
tables instead of per-account lookups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import clean_id, parse_minute_or_second, read_int_id

STAGES = ["weibo", "first_comment", "second_comment"]
# The reply stage was once recorded under this name; it counts as 'second_comment'.
LEGACY_REPLY_STAGE = "second"


def check_window(start: str, end: str) -> tuple[dt.date, dt.date]:
    """Parse an inclusive ``yyyy-MM-dd`` window; a start after the end is an error."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if s > e:
        raise ValueError(f"window start {start} is after its end {end}")
    return s, e


def seed_uids(seed_accounts: DataFrame) -> DataFrame:
    """Distinct seed accounts."""
    return seed_accounts.select("uid").where(F.col("uid").isNotNull()).distinct()


def seed_scan(seed_accounts: DataFrame) -> DataFrame:
    """The uid of every seed row, repeats kept."""
    return seed_accounts.select("uid")


def stored_posts(post_dump: DataFrame) -> DataFrame:
    """Stored posts keyed for window checks: trimmed mid, uid read as integer, created_at parsed."""
    return post_dump.select(F.trim("mid").alias("mid"), read_int_id("uid").alias("uid"),
                            parse_minute_or_second("date").alias("created_at"))


def posts_in_window(post_dump: DataFrame, accounts: DataFrame, start: str, end: str) -> DataFrame:
    """Stored posts of the given accounts whose calendar day lies in [start, end], both included.

    The date bounds become a range on the parsed timestamp; accounts are a semi join.
    """
    s, e = check_window(start, end)
    posts = stored_posts(post_dump)
    day = F.to_date("created_at")
    posts = posts.where(F.col("mid").isNotNull() & day.between(F.lit(s), F.lit(e)))
    return posts.join(accounts.select("uid"), "uid", "left_semi").select(
        "mid", "uid", "created_at").distinct()


def ranked_window_comments(board_history: DataFrame, post_dump: DataFrame,
                           comment_dump: DataFrame, date: str, period_type: str, start: str,
                           end: str) -> DataFrame:
    """Stored root comments under posts that accounts ranked in one period made in a window.

    Accounts are the distinct uids of the period's boards; posts are dated by the first ten
    characters of their date text.
    """
    s, e = check_window(start, end)
    accounts = (board_history.where((F.col("date") == date) & (F.col("period_type") == period_type))
                .select("uid").distinct())
    day = F.try_to_date(F.when(F.substring("date", 1, 10).rlike(r"^\d{4}-\d{2}-\d{2}$"),
                               F.substring("date", 1, 10)), "yyyy-MM-dd")
    posts = (post_dump.select(F.trim("mid").alias("mid"), read_int_id("uid").alias("uid"),
                              day.alias("day"))
             .where(F.col("day").between(F.lit(s), F.lit(e)) & F.col("mid").isNotNull())
             .join(accounts, "uid", "left_semi").select("mid").distinct())
    comments = comment_dump.select(F.trim(F.substring_index("mid", ".", 1)).alias("mid"),
                                   F.trim(F.substring_index("comment_id", ".", 1)).alias("comment_id"))
    comments = comments.where(F.col("mid").isNotNull() & F.col("comment_id").isNotNull())
    return comments.join(posts, "mid", "left_semi").distinct()


def stored_comment_keys(comment_dump: DataFrame) -> DataFrame:
    """Stored root comments as (mid, comment_id), ids trimmed and cut at the first '.'."""
    return comment_dump.select(clean_id("mid").alias("mid"),
                               clean_id("comment_id").alias("comment_id"))


def thread_expansion(seed_accounts: DataFrame, post_dump: DataFrame, comment_dump: DataFrame,
                     reply_store: DataFrame, start: str, end: str) -> DataFrame:
    """Accounts -> window posts -> stored root comments -> stored replies as one flat view.

    An account without posts (or a post without comments, a comment without replies) still
    appears, with NULLs below it. A viral post can hold a large share of all comments, and a
    left join cannot split a skewed right side, so each level is an inner join (which adaptive
    execution splits when skewed) plus an anti join against pre-aggregated distinct keys.
    """
    accounts = seed_uids(seed_accounts)
    posts = posts_in_window(post_dump, accounts, start, end).select("uid", "mid").distinct()
    comments = stored_comment_keys(comment_dump).where(F.col("comment_id").isNotNull()).distinct()
    replies = (reply_store.select(F.col("first_comment_id").alias("comment_id"),
                                  F.col("comment_id").alias("reply_id")).distinct())
    none = F.lit(None).cast("string")
    lonely_accounts = accounts.join(posts.select("uid").distinct(), "uid", "left_anti")
    post_comments = posts.join(comments, "mid")
    quiet_posts = posts.join(comments.select("mid").distinct(), "mid", "left_anti")
    with_replies = post_comments.join(replies, "comment_id")
    no_replies = post_comments.join(replies.select("comment_id").distinct(), "comment_id", "left_anti")
    return (lonely_accounts.select("uid", none.alias("mid"), none.alias("comment_id"), none.alias("reply_id"))
            .unionByName(quiet_posts.select("uid", "mid", none.alias("comment_id"), none.alias("reply_id")))
            .unionByName(no_replies.select("uid", "mid", "comment_id", none.alias("reply_id")))
            .unionByName(with_replies.select("uid", "mid", "comment_id", "reply_id"))
            .distinct())


def stored_profile_uids(profile_dump: DataFrame) -> DataFrame:
    """Accounts with a stored profile: dump uids read as integers, -1 and unreadable ignored."""
    uid = read_int_id("uid")
    return profile_dump.select(uid.alias("uid")).where(F.col("uid").isNotNull() & (F.col("uid") != -1))


def new_profiles(seed_accounts: DataFrame, profile_dump: DataFrame) -> DataFrame:
    """Distinct seed accounts without a stored profile."""
    return seed_uids(seed_accounts).join(stored_profile_uids(profile_dump), "uid", "left_anti")


def _stage_rows(ledger: DataFrame, stage: str) -> DataFrame:
    names = [stage, LEGACY_REPLY_STAGE] if stage == "second_comment" else [stage]
    return ledger.where(F.col("info_type").isin(names))


def pending_accounts(seed_accounts: DataFrame, ledger: DataFrame, stage: str, start: str,
                     end: str) -> DataFrame:
    """Distinct seed accounts not yet finished for the stage and exactly this window."""
    s, e = check_window(start, end)
    done = (_stage_rows(ledger, stage)
            .where((F.col("start_date") == F.lit(s)) & (F.col("end_date") == F.lit(e)))
            .select("uid"))
    return seed_uids(seed_accounts).join(done, "uid", "left_anti")


def stage_progress(seed_accounts: DataFrame, ledger: DataFrame, start: str, end: str) -> DataFrame:
    """Done, total and percent of distinct seed accounts for each stage and this exact window.

    One pass: per-account stage flags are joined to the seeds and counted in a single aggregate,
    which is then unpivoted into the three stage rows.
    """
    s, e = check_window(start, end)
    seeds = seed_uids(seed_accounts)
    stage = (F.when(F.col("info_type") == LEGACY_REPLY_STAGE, F.lit("second_comment"))
             .otherwise(F.col("info_type")))
    flags = (ledger.where((F.col("start_date") == F.lit(s)) & (F.col("end_date") == F.lit(e)))
             .select("uid", stage.alias("stage"))
             .groupBy("uid")
             .agg(*[F.max(F.col("stage") == st).alias(st) for st in STAGES]))
    counts = seeds.join(flags, "uid", "left").agg(
        F.count("*").alias("total"),
        *[F.count_if(F.coalesce(F.col(st), F.lit(False))).alias(st) for st in STAGES])
    stacked = ", ".join(f"'{st}', `{st}`" for st in STAGES)
    out = counts.selectExpr(f"stack({len(STAGES)}, {stacked}) as (stage, done)", "total")
    pct = F.round(F.try_divide((F.col("done") * 100).cast("decimal(38,6)"),
                               F.col("total").cast("decimal(38,6)")), 2).cast("double")
    return out.select("stage", "done", "total", F.when(F.col("total") > 0, pct).alias("percent"))


def take_rows(board_history: DataFrame, n: int) -> DataFrame:
    """The first n rows of the ranking table in a fixed, total order (NULLs first)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    order = ["date", "period_type", "field_id", "curr_rank", "uid", "field_name", "screen_name",
             "score", "last_rank", "rank_up_down"]
    return board_history.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def table_scan(board_history: DataFrame, date: str, period_type: str) -> DataFrame:
    """uid and field_id of the ranking rows stored for one date and period type."""
    return (board_history.where((F.col("date") == date) & (F.col("period_type") == period_type))
            .select("uid", "field_id"))


# ---------------------------------------------------------------------------------------------
# DuckDB SQL (over the input tables as views) stating what the queries above return.
# Parameters are ${name} placeholders (string.Template).

# Stored post day: 'yyyy-MM-dd HH:mm' or 'yyyy-MM-dd HH:mm:ss' text as a timestamp.
_POST_TS_SQL = ("CASE WHEN regexp_full_match(\"date\", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}(:\\d{2})?') "
                "THEN try_strptime(\"date\", ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END")
_INT_ID_SQL = "CASE WHEN regexp_full_match(trim({c}), '-?\\d+') THEN try_cast(trim({c}) AS BIGINT) END"

SEED_SCAN_SQL = "SELECT uid FROM seed_accounts"

TABLE_SCAN_SQL = ("SELECT uid, field_id FROM board_history "
                  "WHERE \"date\" = '${date}' AND period_type = '${period_type}'")

TAKE_ROWS_SQL = ("SELECT * FROM board_history ORDER BY \"date\" NULLS FIRST, period_type NULLS FIRST, "
                 "field_id NULLS FIRST, curr_rank NULLS FIRST, uid NULLS FIRST, field_name NULLS FIRST, "
                 "screen_name NULLS FIRST, score NULLS FIRST, last_rank NULLS FIRST, "
                 "rank_up_down NULLS FIRST LIMIT ${n}")

POSTS_IN_WINDOW_SQL = f"""
SELECT DISTINCT p.mid, p.uid, p.created_at
FROM (SELECT trim(mid) AS mid, {_INT_ID_SQL.format(c='uid')} AS uid, {_POST_TS_SQL} AS created_at
      FROM post_dump) p
JOIN (SELECT DISTINCT uid FROM seed_accounts WHERE uid IS NOT NULL) s ON p.uid = s.uid
WHERE p.mid IS NOT NULL AND CAST(p.created_at AS DATE) BETWEEN DATE '${{start}}' AND DATE '${{end}}'
"""

RANKED_WINDOW_COMMENTS_SQL = f"""
WITH acc AS (SELECT DISTINCT uid FROM board_history
             WHERE "date" = '${{date}}' AND period_type = '${{period_type}}'),
posts AS (SELECT DISTINCT trim(mid) AS mid FROM post_dump
          WHERE mid IS NOT NULL
            AND {_INT_ID_SQL.format(c='uid')} IN (SELECT uid FROM acc)
            AND regexp_full_match(substr("date", 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
            AND CAST(try_strptime(substr("date", 1, 10), '%Y-%m-%d') AS DATE)
                BETWEEN DATE '${{start}}' AND DATE '${{end}}')
SELECT DISTINCT trim(split_part(mid, '.', 1)) AS mid, trim(split_part(comment_id, '.', 1)) AS comment_id
FROM comment_dump
WHERE mid IS NOT NULL AND comment_id IS NOT NULL
  AND trim(split_part(mid, '.', 1)) IN (SELECT mid FROM posts)
"""

THREAD_EXPANSION_SQL = f"""
WITH acc AS (SELECT DISTINCT uid FROM seed_accounts WHERE uid IS NOT NULL),
posts AS ({POSTS_IN_WINDOW_SQL}),
com AS (SELECT DISTINCT trim(split_part(trim(mid), '.', 1)) AS mid,
               trim(split_part(trim(comment_id), '.', 1)) AS comment_id
        FROM comment_dump WHERE comment_id IS NOT NULL),
rep AS (SELECT DISTINCT first_comment_id AS comment_id, comment_id AS reply_id FROM reply_store)
SELECT DISTINCT a.uid, p.mid, c.comment_id, r.reply_id
FROM acc a LEFT JOIN (SELECT DISTINCT uid, mid FROM posts) p ON a.uid = p.uid
LEFT JOIN com c ON c.mid = p.mid
LEFT JOIN rep r ON r.comment_id = c.comment_id
"""

NEW_PROFILES_SQL = f"""
SELECT DISTINCT uid FROM seed_accounts
WHERE uid IS NOT NULL AND uid NOT IN (
  SELECT x FROM (SELECT {_INT_ID_SQL.format(c='uid')} AS x FROM profile_dump) WHERE x IS NOT NULL AND x <> -1)
"""

PENDING_ACCOUNTS_SQL = """
SELECT DISTINCT uid FROM seed_accounts
WHERE uid IS NOT NULL AND uid NOT IN (
  SELECT uid FROM ledger
  WHERE (info_type = '${stage}' OR ('${stage}' = 'second_comment' AND info_type = 'second'))
    AND start_date = DATE '${start}' AND end_date = DATE '${end}' AND uid IS NOT NULL)
"""

STAGE_PROGRESS_SQL = """
WITH seeds AS (SELECT DISTINCT uid FROM seed_accounts WHERE uid IS NOT NULL),
stages AS (SELECT * FROM (VALUES ('weibo'), ('first_comment'), ('second_comment')) t(stage)),
done AS (SELECT DISTINCT CASE WHEN info_type = 'second' THEN 'second_comment' ELSE info_type END AS stage, uid
         FROM ledger WHERE start_date = DATE '${start}' AND end_date = DATE '${end}'),
counts AS (SELECT s.stage,
                  (SELECT count(*) FROM done d JOIN seeds USING (uid) WHERE d.stage = s.stage) AS done,
                  (SELECT count(*) FROM seeds) AS total
           FROM stages s)
SELECT stage, done, total,
       CASE WHEN total > 0 THEN round(100.0 * done / total, 2) END AS percent
FROM counts
"""


def comments_of_window_posts_sql(root_comments_sql: str) -> str:
    """DuckDB SQL: landed root comments under the window posts of seed accounts."""
    return (f"SELECT DISTINCT r.mid, r.comment_id FROM ({root_comments_sql}) r "
            f"WHERE r.mid IN (SELECT mid FROM ({POSTS_IN_WINDOW_SQL}))")
