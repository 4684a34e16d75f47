"""Order-dependent paging rules: comment cursor chains, follow-list page caps, missing pages.

Each rule depends on page order; here each is a table job: cursor chains are resolved
by pointer jumping (each round doubles the distance every page has looked ahead, so a chain of n
pages needs about log2(n) join rounds, whatever the length of the hottest thread), and page caps
are running aggregates over one account's few pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.text import json_field, whole_json
from feedlake.operators.comments import LEVELS, response_label
from feedlake.session import cut_lineage
from feedlake.sources.captures import of_kind, request_keys

# Pointer jumps per written round. Each jump reads the previous state twice (pending rows and
# targets), so every extra jump before a write doubles the joins of the round (their shuffles of
# the written input are reused). Two jumps halve the number of written rounds for one repeated join.
JUMPS_PER_ROUND = 2
START = "\u0000start"
EDGE_PAGE_SIZE = 20


def chain_nodes(captures: DataFrame, level: str) -> DataFrame:
    """Every comment or reply response of a ``level``: its label, request cursor and returned cursor."""
    kind, parent_key = LEVELS[level]
    caps = request_keys(of_kind(captures, kind)).withColumn("_json", whole_json("body"))
    cursor_path = "data.max_id" if level == "root" else "max_id"
    is_start = F.col("max_id").isNull() if level == "root" else (F.col("max_id") == "0")
    nodes = caps.select(
        F.lit(level).alias("level"), F.col(parent_key).alias("parent"),
        F.when(is_start, F.lit(START)).otherwise(F.col("max_id")).alias("key"),
        F.col("max_id").alias("cursor_in"), response_label(F.col("_json")).alias("label"),
        json_field("_json", cursor_path, "string").alias("cursor_out"),
        F.struct((F.col("status") == 200).alias("good"), "fetched_at", "capture_id").alias("rank"))
    return nodes.where(F.col("parent").isNotNull() & F.col("key").isNotNull())


def picked_nodes(nodes: DataFrame) -> DataFrame:
    """One node per comment or reply request.

    Per request (level, parent, request cursor) the latest status-200 capture is used (then the
    highest capture_id); a request seen only with failures is an error node.
    """
    picked = (nodes.groupBy("level", "parent", "key")
              .agg(F.max_by(F.struct("cursor_in", "label", "cursor_out"), "rank").alias("n")))
    return picked.select("level", "parent", "key", "n.cursor_in", "n.label", "n.cursor_out")


def _jump(state: DataFrame) -> DataFrame:
    """One pointer-jumping step: every pending node takes over its target's distance and pointer."""
    target = state.select("level", "parent", F.col("key").alias("ptr"),
                          F.col("acc").alias("t_acc"), F.col("ptr").alias("t_ptr"),
                          F.col("term").alias("t_term"), F.col("next_cursor").alias("t_next"),
                          F.lit(True).alias("found"))
    pending = state.where(F.col("term").isNull())
    done = state.where(F.col("term").isNotNull())
    stepped = pending.drop("next_cursor").join(target, ["level", "parent", "ptr"], "left")
    missing = F.col("found").isNull()
    stepped = stepped.select(
        "level", "parent", "key",
        F.when(missing, F.col("acc")).otherwise(F.col("acc") + F.col("t_acc")).alias("acc"),
        F.when(missing | F.col("t_term").isNotNull(), F.lit(None).cast("string"))
         .otherwise(F.col("t_ptr")).alias("ptr"),
        F.when(missing, F.lit("missing")).otherwise(F.col("t_term")).alias("term"),
        F.when(missing, F.col("ptr")).otherwise(F.col("t_next")).alias("next_cursor"))
    return done.unionByName(stepped)


def _follow(state: DataFrame, longest: int) -> DataFrame:
    """Jump until every chain has ended. Nodes still pending after ``longest`` steps are on a loop."""
    reach = 1
    state = cut_lineage(state, "chain-round")
    while reach <= longest and state.where(F.col("term").isNull()).limit(1).count():
        for _ in range(JUMPS_PER_ROUND):
            state = _jump(state)
        reach *= 2 ** JUMPS_PER_ROUND
        state = cut_lineage(state, "chain-round")
    return state


def _looped_starts(begin: DataFrame, pending: DataFrame, longest: int) -> DataFrame:
    """Chains from page 1 that run into a loop: each page counted once, and the repeated cursor.

    Far enough along, every pointer is on a loop, and together they name all its pages. Chains are
    followed again up to the loop, and once round it.
    """
    node = ["level", "parent", "key"]
    on_loop = pending.select("level", "parent", F.col("ptr").alias("key")).distinct()
    own = begin.join(on_loop.select("level", "parent").distinct(), ["level", "parent"], "left_semi")

    def ending_at(marks: DataFrame) -> DataFrame:
        marked = own.join(marks.withColumn("stop", F.lit(True)), node, "left")
        stop = F.coalesce("stop", F.lit(False))
        none = F.lit(None).cast("string")
        return marked.select(*node, F.when(stop, F.lit(0).cast("bigint")).otherwise(F.col("acc")).alias("acc"),
                             F.when(stop, none).otherwise(F.col("ptr")).alias("ptr"),
                             F.when(stop, F.lit("loop")).otherwise(F.col("term")).alias("term"),
                             F.when(stop, F.col("key")).otherwise(F.col("next_cursor")).alias("next_cursor"))

    tails = (_follow(ending_at(on_loop), longest).where((F.col("key") == START) & (F.col("term") == "loop"))
             .select("level", "parent", F.col("acc").alias("tail"), F.col("next_cursor").alias("entry")))
    entries = tails.select("level", "parent", F.col("entry").alias("key"))
    second = own.join(entries, node, "left_semi").select("level", "parent", F.col("ptr").alias("key"))
    around = _follow(ending_at(entries), longest).join(second, node, "left_semi")
    return tails.join(around.select("level", "parent", "acc"), ["level", "parent"]).select(
        "level", "parent", (F.col("tail") + 1 + F.col("acc")).alias("pages"), F.lit("loop").alias("term"),
        F.col("entry").alias("next_cursor"))


def resolve_chains(nodes: DataFrame) -> DataFrame:
    """Follow the cursors from each parent's page 1 to the end of its chain by pointer jumping.

    Returns, per parent with a page 1: ``pages`` (distinct ok pages), ``term`` ('complete', 'error',
    'missing' or 'loop') and ``next_cursor`` (where an incomplete chain must resume).
    """
    ok = F.col("label") == "ok"
    begin = cut_lineage(nodes.select(
        "level", "parent", "key",
        F.when(ok, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("acc"),
        F.when(ok & F.col("cursor_out").isNotNull() & (F.col("cursor_out") != "0"),
               F.col("cursor_out")).alias("ptr"),
        (F.when(F.col("label") == "end", F.lit("complete"))
         .when(F.col("label") == "error", F.lit("error"))
         .when(ok & (F.col("cursor_out") == "0"), F.lit("complete"))
         .when(ok & F.col("cursor_out").isNull(), F.lit("error"))).alias("term"),
        F.when(F.col("label") == "error", F.col("cursor_in")).alias("next_cursor")), "chain-round")
    # No chain without a loop has more steps than its parent has pages.
    longest = begin.groupBy("level", "parent").count().agg(F.max("count")).first()[0] or 0
    state = _follow(begin, longest)
    columns = ["level", "parent", F.col("acc").alias("pages"), "term", "next_cursor"]
    ended = state.where((F.col("key") == START) & F.col("term").isNotNull()).select(*columns)
    pending = state.where(F.col("term").isNull())
    if not pending.limit(1).count():
        return ended
    return ended.unionByName(_looped_starts(begin, pending, longest))


def comment_cursor_chain(captures: DataFrame) -> DataFrame:
    """Per post (root) or root comment (reply): pages reached from page 1, completeness, next cursor."""
    return chains_of(chain_nodes(captures, "root").unionByName(chain_nodes(captures, "reply")))


def chains_of(nodes: DataFrame) -> DataFrame:
    complete = F.col("term") == "complete"
    return resolve_chains(picked_nodes(nodes)).select(
        "level", "parent", "pages", complete.alias("complete"),
        F.when(~complete, F.col("next_cursor")).alias("next_cursor"))


# ---------------------------------------------------------------------------------------------
# Follow-list pages


def edge_pages(captures: DataFrame) -> DataFrame:
    """First good follow-list JSON page per (uid, friendship, page), labelled, with total_number."""
    caps = request_keys(of_kind(captures, "edges_json"))
    good = caps.where((F.col("status") == 200) & F.col("body").isNotNull())
    parsed = good.withColumn("_json", whole_json("body"))
    rows = parsed.select("uid", "friendship", "page", "capture_id", "attempt", "fetched_at",
                         "url", "request_body", response_label(F.col("_json")).alias("label"),
                         json_field("_json", "total_number", "bigint").alias("total_number"))
    order = F.struct("attempt", "fetched_at", "capture_id")
    first = (rows.groupBy("url", "request_body")
             .agg(F.min_by(F.struct("uid", "friendship", "page", "capture_id", "label",
                                    "total_number"), order).alias("r"), F.min(order).alias("o"))
             .select("r.*", "o"))
    # Two urls can name the same page (parameter order); keep the first of them.
    return (first.groupBy("uid", "friendship", "page")
            .agg(F.min_by(F.struct("capture_id", "label", "total_number"), "o").alias("r"))
            .select("uid", "friendship", "page", "r.*"))


def edge_page_cap(captures: DataFrame, cap: int = 2000) -> DataFrame:
    """Pages kept per (uid, friendship): 1..ceil(target/20) up to the first missing or bad page.

    target = min(cap, total_number of page 1); an account without page-1 JSON keeps nothing.
    """
    pages = edge_pages(captures).where(F.col("uid").isNotNull() & F.col("page").isNotNull())
    targets = (pages.where((F.col("page") == 1) & F.col("total_number").isNotNull())
               .select("uid", "friendship",
                       F.ceil(F.least(F.lit(cap).cast("bigint"), F.col("total_number"))
                              / EDGE_PAGE_SIZE).alias("max_page")))
    inrange = (pages.join(targets, ["uid", "friendship"])
               .where((F.col("page") >= 1) & (F.col("page") <= F.col("max_page"))))
    w = Window.partitionBy("uid", "friendship").orderBy("page").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    run = F.sum(F.when(F.col("label") == "ok", 1).otherwise(0)).over(w)
    kept = inrange.withColumn("_run", run).where(F.col("_run") == F.col("page"))
    return kept.select("uid", "friendship", "page", "capture_id")


def missing_edge_pages(quota: DataFrame) -> DataFrame:
    """Pages still to fetch: floor(stored/20)+1 .. ceil(target/20) for accounts below target."""
    lo = (F.floor(F.col("stored") / EDGE_PAGE_SIZE) + 1).cast("int")
    hi = F.ceil(F.col("target") / EDGE_PAGE_SIZE).cast("int")
    short = quota.where(F.col("stored") < F.col("target"))
    return short.select("uid", "friendship",
                        F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias("page"))


# DuckDB SQL stating the cursor chains: a recursive walk from each parent's page-1 request.
_PATH_SQL = "regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1)"
_QS_SQL = "regexp_extract(url, '^[^?#]*\\?([^#]*)', 1)"


def _param_sql(key: str) -> str:
    return (f"CASE WHEN regexp_matches({_QS_SQL}, '(^|&){key}=') "
            f"THEN regexp_extract({_QS_SQL}, '(^|&){key}=([^&]*)', 2) END")


COMMENT_CURSOR_CHAIN_SQL = f"""
WITH RECURSIVE caps AS (
  SELECT CASE WHEN regexp_matches({_PATH_SQL}, '^/comments/hotflow$') THEN 'root' ELSE 'reply' END AS level,
         CASE WHEN regexp_matches({_PATH_SQL}, '^/comments/hotflow$') THEN {_param_sql('mid')}
              ELSE {_param_sql('cid')} END AS parent,
         {_param_sql('max_id')} AS cursor_in, status, body, fetched_at, capture_id,
         coalesce(json_valid(body), false) AS is_json
  FROM captures
  WHERE regexp_matches({_PATH_SQL}, '^/comments/hotflow$') OR regexp_matches({_PATH_SQL}, '^/comments/hotFlowChild$')),
keyed AS (
  SELECT *, CASE WHEN (level = 'root' AND cursor_in IS NULL) OR (level = 'reply' AND cursor_in = '0')
                 THEN '<start>' ELSE cursor_in END AS key,
         CASE WHEN is_json THEN try_cast(json_extract_string(body, '$.ok') AS INTEGER) END AS ok,
         CASE WHEN is_json THEN json_extract_string(body, '$.msg') END AS msg,
         CASE WHEN is_json THEN json_extract_string(body, CASE WHEN level = 'root' THEN '$.data.max_id'
                                                              ELSE '$.max_id' END) END AS cursor_out
  FROM caps),
nodes AS (
  SELECT level, parent, key, cursor_in, cursor_out,
         CASE WHEN status IS DISTINCT FROM 200 OR body IS NULL THEN 'error'
              WHEN level = 'root' THEN CASE WHEN NOT is_json OR coalesce(ok, 1) = 0 THEN 'error' ELSE 'ok' END
              WHEN is_json AND ok = 0 AND coalesce(msg, '') = '暂无数据' THEN 'end'
              WHEN NOT is_json OR ok = 0 THEN 'error' ELSE 'ok' END AS label
  FROM (SELECT *, row_number() OVER (PARTITION BY level, parent, key
                                     ORDER BY (status = 200) DESC NULLS LAST, fetched_at DESC, capture_id DESC) AS rn
        FROM keyed WHERE parent IS NOT NULL AND key IS NOT NULL)
  WHERE rn = 1),
steps AS (
  SELECT *, CASE WHEN label = 'ok' THEN 1 ELSE 0 END AS okc,
         CASE WHEN label = 'end' THEN 'complete' WHEN label = 'error' THEN 'error'
              WHEN cursor_out = '0' THEN 'complete' WHEN cursor_out IS NULL THEN 'error'
              ELSE 'continue' END AS state
  FROM nodes),
walk(level, parent, depth, pages, state, nxt, stop_cursor) AS (
  SELECT level, parent, 1, okc, state, cursor_out, CASE WHEN label = 'error' THEN cursor_in END
  FROM steps WHERE key = '<start>'
  UNION ALL
  SELECT w.level, w.parent, w.depth + 1, w.pages + s.okc, s.state, s.cursor_out,
         CASE WHEN s.label = 'error' THEN s.cursor_in END
  FROM walk w JOIN steps s ON s.level = w.level AND s.parent = w.parent AND s.key = w.nxt
  WHERE w.state = 'continue' AND w.depth < 100000),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY level, parent ORDER BY depth DESC) AS r
                        FROM walk) WHERE r = 1)
SELECT level, parent, CAST(pages AS BIGINT) AS pages, state = 'complete' AS complete,
       CASE WHEN state = 'complete' THEN NULL WHEN state = 'continue' THEN nxt ELSE stop_cursor END AS next_cursor
FROM last
"""
