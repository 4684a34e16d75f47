"""What a crawler has to fetch next, so that a window's posts, comments and replies can be finished.

The plan applies the rules by which the ingests call an account finished and names the requests that are
missing: a home page, the next part of a feed, a long text, or the page at which a comment chain stopped.
Fetching all of them and running the ingests again brings every account a step further.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators import comments as CM
from feedlake.operators import paging as PG
from feedlake.operators import posts as PS
from feedlake.operators import profiles as PF
from feedlake.operators import stored as ST
from feedlake.operators.legacy import legacy_count_sql
from feedlake.plans import ingest as IN
from feedlake.sources.tables import Tables


def _requests(rows: DataFrame, kind: str, target: str, page: Column | None = None, part: Column | None = None,
              cursor: Column | None = None) -> DataFrame:
    none = F.lit(None)
    return rows.select(F.lit(kind).alias("kind"), F.col(target).cast("string").alias("target"),
                       (none if page is None else page).cast("int").alias("page"),
                       (none if part is None else part).cast("int").alias("part"),
                       (none if cursor is None else cursor).cast("string").alias("cursor"))


def next_feed_parts(page_ids: DataFrame, kept: DataFrame, status: DataFrame) -> DataFrame:
    """The part at which each feed's walk stopped for want of a page; the first one if nothing landed.

    ``page_ids`` (page_id) are the feeds wanted, ``kept`` the parts walked so far and ``status`` whether
    the walk of a landed feed ended, both of one window.
    """
    walked = kept.groupBy("page_id").agg(F.count("*").alias("parts"))
    open_feeds = page_ids.join(status.where("ended").select("page_id"), "page_id", "left_anti")
    parts = F.coalesce("parts", F.lit(0))
    return _requests(open_feeds.join(walked, "page_id", "left"), "feed", "page_id",
                     page=F.floor(parts / PS.PARTS_PER_PAGE) + 1, part=parts % PS.PARTS_PER_PAGE)


def next_chain_pages(parents: DataFrame, chains: DataFrame, kind: str) -> DataFrame:
    """Where the unfinished comment chain of each of ``parents`` (parent) goes on; no cursor means page 1."""
    found = parents.join(chains.select("parent", "complete", "next_cursor"), "parent", "left")
    return _requests(found.where(~F.coalesce("complete", F.lit(False))), kind, "parent",
                     cursor=F.nullif("next_cursor", F.lit("0")))


def crawl_plan(inputs: Tables, store: IN.Store, start: str, end: str) -> DataFrame:
    """Every request that pending seed accounts still need for the window: kind, target, page, part, cursor.

    An account that a stage has finished adds nothing for that stage. ``store`` holds what earlier runs
    appended, which counts like the input tables.
    """
    parsed = IN.parse_window(inputs, store, start, end)
    parsed.prepare(*IN.POST_NEEDS, *IN.COMMENT_NEEDS, *IN.REPLY_NEEDS)
    ledger = store.ledger(inputs)
    pending = {stage: ST.pending_accounts(inputs.seed_accounts, ledger, stage, start, end)
               for stage in ("weibo", "first_comment", "second_comment")}

    configs = pending["weibo"].join(PF.page_config(PF.home_pages(inputs.captures, counters=False)), "uid", "left")
    in_window = (F.col("start_time") == start) & (F.col("end_time") == end)
    kept, status = parsed.feed_cutoff().where(in_window), parsed.feed_status().where(in_window)
    feeds = (configs.where(F.col("page_id").isNotNull()).select("page_id")
             .unionByName(status.join(pending["weibo"], "uid", "left_semi").select("page_id")).distinct())
    cards = (parsed.window_cards(start, end).join(pending["weibo"], "uid", "left_semi")
             .join(kept.select("capture_id"), "capture_id", "left_semi").select("mid").distinct())

    new_posts, _, _ = IN.post_rows(inputs, store, start, end, parsed)
    posts = IN.posts_of_window(inputs, store, start, end, new_posts)
    roots = IN.known_comments(inputs, store).unionByName(
        parsed.root_comments().select(F.col("parent").alias("mid"), "comment_id", "reply_count"))
    replied = (roots.join(posts.join(pending["second_comment"], "uid", "left_semi").select("mid").distinct(),
                          "mid", "left_semi")
               .groupBy(F.col("comment_id").alias("parent"))
               .agg(F.bool_and(F.coalesce(F.col("reply_count") == 0, F.lit(False))).alias("no_replies"))
               .where(F.col("parent").isNotNull() & ~F.col("no_replies")))
    commented = posts.join(pending["first_comment"], "uid", "left_semi").select(F.col("mid").alias("parent")).distinct()

    return reduce(DataFrame.unionByName, [
        _requests(configs.where(F.col("page_id").isNull()), "home", "uid"),
        next_feed_parts(feeds, kept, status),
        _requests(cards.join(parsed.ok_longtext_mids(), "mid", "left_anti"), "longtext", "mid"),
        next_chain_pages(commented, parsed.root_chains(), "comments"),
        next_chain_pages(replied, parsed.reply_chains(), "replies")])


_PENDING = {stage: ST.PENDING_ACCOUNTS_SQL.replace("${stage}", stage)
            for stage in ("weibo", "first_comment", "second_comment")}
_CLEAN_ID = "nullif(trim(split_part(trim({c}), '.', 1)), '')"

# DuckDB SQL stating the plan of a first run, before anything was appended.
CRAWL_PLAN_SQL = f"""
WITH weibo AS ({_PENDING["weibo"]}), first_comment AS ({_PENDING["first_comment"]}),
second_comment AS ({_PENDING["second_comment"]}),
config AS (SELECT w.uid, c.page_id FROM weibo w LEFT JOIN ({PF.PAGE_CONFIG_SQL}) c USING (uid)),
cards AS MATERIALIZED (
  SELECT f.*, CASE WHEN regexp_full_match(page_id, '\\d{{7,}}') THEN try_cast(substr(page_id, 7) AS BIGINT) END AS uid
  FROM ({PS.FEED_CARDS_SQL}) f WHERE start_time = '${{start}}' AND end_time = '${{end}}'),
landed AS MATERIALIZED (
  SELECT DISTINCT page_id, page, part FROM ({PS.FEED_PARTS_LANDED_SQL})
  WHERE start_time = '${{start}}' AND end_time = '${{end}}'),
kept AS MATERIALIZED (SELECT * FROM ({PS.FEED_CUTOFF_SQL}) WHERE start_time = '${{start}}' AND end_time = '${{end}}'),
feeds AS (
  SELECT page_id FROM config WHERE page_id IS NOT NULL
  UNION SELECT page_id FROM landed WHERE page >= 1 AND regexp_full_match(page_id, '\\d{{7,}}')
    AND try_cast(substr(page_id, 7) AS BIGINT) IN (SELECT uid FROM weibo)),
walks AS (
  SELECT f.page_id, (SELECT count(*) FROM kept k WHERE k.page_id = f.page_id) AS n,
         EXISTS (SELECT 1 FROM kept k WHERE k.page_id = f.page_id AND k.ended) AS ended,
         EXISTS (SELECT 1 FROM landed l WHERE l.page_id = f.page_id AND l.page = 1 AND l.part = 0) AS has_first
  FROM feeds f),
wanted_texts AS (
  SELECT DISTINCT c.mid FROM ({PS.DROP_PINNED_CARDS_SQL}) c JOIN cards USING (capture_id, position)
  WHERE cards.uid IN (SELECT uid FROM weibo) AND capture_id IN (SELECT capture_id FROM kept)),
ok_texts AS ({PS.OK_LONGTEXT_MIDS_SQL}),
posts AS MATERIALIZED (
  SELECT uid, mid FROM (${{new_posts}})
  UNION SELECT uid, {_CLEAN_ID.format(c="mid")} FROM ({ST.POSTS_IN_WINDOW_SQL})),
chains AS MATERIALIZED ({PG.COMMENT_CURSOR_CHAIN_SQL}),
roots AS (
  SELECT mid, comment_id, reply_count FROM ({CM.ROOT_COMMENTS_SQL})
  UNION ALL SELECT {_CLEAN_ID.format(c="mid")}, {_CLEAN_ID.format(c="comment_id")}, {legacy_count_sql("reply_count")}
  FROM comment_dump),
replied AS (
  SELECT comment_id FROM roots
  WHERE comment_id IS NOT NULL AND mid IN (SELECT mid FROM posts WHERE uid IN (SELECT uid FROM second_comment))
  GROUP BY comment_id HAVING NOT bool_and(coalesce(reply_count = 0, false)))
SELECT 'home' AS kind, CAST(uid AS VARCHAR) AS target, NULL::INT AS page, NULL::INT AS part, NULL::VARCHAR AS cursor
FROM config WHERE page_id IS NULL
UNION ALL SELECT 'feed', page_id, CAST(n // 3 + 1 AS INT), CAST(n % 3 AS INT), NULL FROM walks
WHERE NOT ended AND NOT (n = 0 AND has_first)
UNION ALL SELECT 'longtext', mid, NULL, NULL, NULL FROM wanted_texts WHERE mid NOT IN (SELECT mid FROM ok_texts)
UNION ALL SELECT 'comments', p.mid, NULL, NULL, nullif(c.next_cursor, '0')
FROM (SELECT DISTINCT mid FROM posts WHERE uid IN (SELECT uid FROM first_comment)) p
LEFT JOIN chains c ON c.level = 'root' AND c.parent = p.mid WHERE NOT coalesce(c.complete, false)
UNION ALL SELECT 'replies', r.comment_id, NULL, NULL, nullif(c.next_cursor, '0')
FROM replied r LEFT JOIN chains c ON c.level = 'reply' AND c.parent = r.comment_id WHERE NOT coalesce(c.complete, false)
""".replace("${new_posts}", IN.post_ingest_sql(PS.assemble_posts_sql, PS.FEED_CUTOFF_SQL, _PENDING["weibo"]))
