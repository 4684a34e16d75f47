"""The landed-response input: each row is one HTTP response captured by a crawl.

The kind of response and its request keys are derived from the url (and, for the ranking JSON
endpoint, from the form body). Everything here is a per-row Column expression, so a kind filter
plus the key columns costs one map-side pass over the table.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import first_match

# Path patterns of each response kind, checked in this order; anything else is 'other'.
KIND_PATTERNS = [
    ("rank_html", r"^/czv/\d+$"),
    ("rank_json", r"^/aj/newczv/rank$"),
    ("edges_json", r"^/ajax/friendships/friends$"),
    ("edges_html", r"^/p/[^/]+/follow$"),
    ("feed", r"^/p/[^/]+/home$|^/p/aj/v6/mblog/mbloglist$"),
    ("longtext", r"^/p/aj/mblog/getlongtext$"),
    ("comments", r"^/comments/hotflow$"),
    ("replies", r"^/comments/hotFlowChild$"),
    ("info", r"^/p/[^/]+/info$"),
    ("about", r"^/\d+/about$"),
    ("home", r"^/\d+$"),
]

# A literal piece of the url every capture of the kind contains. Used as an extra, cheaper
# predicate that Parquet can evaluate during the scan before the exact path test.
KIND_HINTS = {
    "rank_html": "/czv/",
    "rank_json": "/aj/newczv/rank",
    "edges_json": "/ajax/friendships/friends",
    "edges_html": "/follow",
    "longtext": "/getlongtext",
    "comments": "/comments/hotflow",
    "replies": "/comments/hotFlowChild",
    "info": "/info",
    "about": "/about",
}

# The column that names the kind where captures are stored by it.
STORED_KIND = "stored_kind"

KEY_COLUMNS = ["capture_id", "kind", "uid", "page_id", "field_id", "date", "period_type", "page",
               "part", "friendship", "start_time", "end_time", "mid", "cid", "max_id",
               "max_id_type", "attempt", "status", "fetched_at"]


def url_path(url: Column | str = "url") -> Column:
    url = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def _query(url: Column) -> Column:
    return F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)


def param(text: Column, key: str) -> Column:
    """Value of ``key`` in an ``a=1&b=2`` string (the first occurrence); NULL if absent."""
    return first_match(text, r"(?:^|&)" + key + r"=([^&]*)")


def url_param(key: str, url: Column | str = "url") -> Column:
    url = F.col(url) if isinstance(url, str) else url
    return param(_query(url), key)


def form_param(key: str, body: Column | str = "request_body") -> Column:
    body = F.col(body) if isinstance(body, str) else body
    return param(body, key)


def kind_of(url: Column | str = "url") -> Column:
    path = url_path(url)
    expr = None
    for kind, pattern in KIND_PATTERNS:
        expr = F.when(path.rlike(pattern), F.lit(kind)) if expr is None else expr.when(
            path.rlike(pattern), F.lit(kind))
    return expr.otherwise(F.lit("other"))


def is_kind(kind: str, url: Column | str = "url") -> Column:
    """Predicate for one kind: an optional literal hint (pushed to the scan) and the exact path."""
    url_col = F.col(url) if isinstance(url, str) else url
    pattern = dict(KIND_PATTERNS)[kind]
    cond = url_path(url_col).rlike(pattern)
    hint = KIND_HINTS.get(kind)
    return url_col.contains(hint) & cond if hint else cond


def good(captures: DataFrame) -> DataFrame:
    """Captures that returned a response: status 200 and a body."""
    return captures.where((F.col("status") == 200) & F.col("body").isNotNull())


def of_kind(captures: DataFrame, *kinds: str) -> DataFrame:
    """The captures of the given kinds. Where they are stored by kind, only those folders are read."""
    if STORED_KIND in captures.columns:
        return captures.where(F.col(STORED_KIND).isin(*kinds))
    return captures.where(reduce(or_, map(is_kind, kinds)))


def store_by_kind(captures: DataFrame, path: str) -> DataFrame:
    """Append the captures to a table with one folder for each kind, without a shuffle; return the table.

    Every job reads it in the place of the plain captures and skips the folders it does not need.
    """
    captures.withColumn(STORED_KIND, kind_of("url")).write.mode("append").partitionBy(STORED_KIND).parquet(path)
    return captures.sparkSession.read.parquet(path)


def feeds_of_window(captures: DataFrame, start: str, end: str) -> DataFrame:
    """Feed pages requested for one window. Only urls are read, so other pages are never parsed."""
    return of_kind(captures, "feed").where((url_param("start_time") == start) & (url_param("end_time") == end))


def pages_of_board(captures: DataFrame, date: str, period_type: str) -> DataFrame:
    """Ranking pages requested for one date and period type, told by url and form body alone."""
    html = is_kind("rank_html") & (url_param("date") == date) & (url_param("period_type") == period_type)
    json = is_kind("rank_json") & (form_param("dt") == date) & (form_param("period_type") == period_type)
    return of_kind(captures, "rank_html", "rank_json").where(html | json)


def owner_uid(page_id: Column | str) -> Column:
    """Account id of a page id: the page id without its 6-digit domain."""
    page_id = F.col(page_id) if isinstance(page_id, str) else page_id
    return F.when(page_id.rlike(r"^\d{7,}$"), F.substring(page_id, 7, 64).try_cast("bigint"))


def request_keys(df: DataFrame) -> DataFrame:
    """Add ``kind`` and every request key column to a captures DataFrame."""
    url = F.col("url")
    kind = F.col("kind")
    path = url_path(url)
    is_rank_json = kind == "rank_json"
    feed_home = path.rlike(r"^/p/[^/]+/home$")
    pagebar = url_param("pagebar").try_cast("int")
    relate = url_param("relate")
    out = df.withColumn("kind", kind_of(url))
    cols = {
        "uid": (F.when(kind.isin("home", "about"), F.regexp_extract(path, r"^/(\d+)", 1))
                .when(kind == "edges_json", url_param("uid"))).try_cast("bigint"),
        "page_id": (F.when(kind.isin("edges_html", "info") | ((kind == "feed") & feed_home),
                           F.regexp_extract(path, r"^/p/([^/]+)/", 1))
                    .when(kind == "feed", url_param("id"))),
        "field_id": F.when(kind == "rank_html", F.regexp_extract(path, r"^/czv/(\d+)$", 1))
                     .when(is_rank_json, form_param("field_id")).try_cast("int"),
        "date": F.when(kind == "rank_html", url_param("date")).when(is_rank_json, form_param("dt")),
        "period_type": F.when(kind == "rank_html", url_param("period_type"))
                        .when(is_rank_json, form_param("period_type")),
        "page": F.when(is_rank_json, form_param("page")).otherwise(url_param("page")).try_cast("int"),
        "part": F.when((kind == "feed") & feed_home, F.lit(0))
                 .when(kind == "feed", pagebar + 1),
        "friendship": F.when(kind.isin("edges_json", "edges_html"),
                             F.when(relate == "fans", F.lit("fans")).otherwise(F.lit("followers"))),
        "start_time": F.when(kind == "feed", url_param("start_time")),
        "end_time": F.when(kind == "feed", url_param("end_time")),
        "mid": F.when(kind.isin("longtext", "comments"), url_param("mid")),
        "cid": F.when(kind == "replies", url_param("cid")),
        "max_id": F.when(kind.isin("comments", "replies"), url_param("max_id")),
        "max_id_type": F.when(kind.isin("comments", "replies"), url_param("max_id_type")).try_cast("int"),
    }
    return out.withColumns(cols)


def capture_scan(captures: DataFrame) -> DataFrame:
    """One row per distinct capture with its kind and request keys (no body)."""
    keyed = request_keys(captures.drop("body"))
    return keyed.select(*KEY_COLUMNS).dropDuplicates(["capture_id"])


def first_good_capture(captures: DataFrame) -> DataFrame:
    """Per request (url, request_body), its first attempt that returned a usable response.

    Lowest attempt, then earliest fetched_at, then lowest capture_id among status-200 rows with a
    body. The grouped ``min`` of a struct is combined map-side, and the body never leaves the scan.
    """
    winners = (good(captures).select("url", "request_body", "attempt", "fetched_at", "capture_id")
               .groupBy("url", "request_body")
               .agg(F.min(F.struct("attempt", "fetched_at", "capture_id")).alias("w")))
    return winners.select("url", "request_body", "w.capture_id", "w.attempt", "w.fetched_at")


# ---------------------------------------------------------------------------------------------
# DuckDB SQL stating what the capture scan and the first-good pick return.


def _param_sql(text: str, key: str) -> str:
    return (f"CASE WHEN regexp_matches({text}, '(^|&){key}=') "
            f"THEN regexp_extract({text}, '(^|&){key}=([^&]*)', 2) END")


def _kind_sql() -> str:
    whens = " ".join(f"WHEN regexp_matches(path, '{p}') THEN '{k}'" for k, p in KIND_PATTERNS)
    return f"CASE {whens} ELSE 'other' END"


CAPTURE_SCAN_SQL = f"""
WITH c AS (SELECT DISTINCT ON (capture_id) * FROM captures),
p AS (SELECT *, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1) AS path,
             regexp_extract(url, '^[^?#]*\\?([^#]*)', 1) AS q FROM c),
k AS (SELECT *, {_kind_sql()} AS kind FROM p)
SELECT capture_id, kind,
  try_cast(CASE WHEN kind IN ('home', 'about') THEN regexp_extract(path, '^/(\\d+)', 1)
                WHEN kind = 'edges_json' THEN {_param_sql('q', 'uid')} END AS BIGINT) AS uid,
  CASE WHEN kind IN ('edges_html', 'info') OR (kind = 'feed' AND regexp_matches(path, '^/p/[^/]+/home$'))
         THEN regexp_extract(path, '^/p/([^/]+)/', 1)
       WHEN kind = 'feed' THEN {_param_sql('q', 'id')} END AS page_id,
  try_cast(CASE WHEN kind = 'rank_html' THEN regexp_extract(path, '^/czv/(\\d+)$', 1)
                WHEN kind = 'rank_json' THEN {_param_sql('request_body', 'field_id')} END AS INTEGER) AS field_id,
  CASE WHEN kind = 'rank_html' THEN {_param_sql('q', 'date')}
       WHEN kind = 'rank_json' THEN {_param_sql('request_body', 'dt')} END AS "date",
  CASE WHEN kind = 'rank_html' THEN {_param_sql('q', 'period_type')}
       WHEN kind = 'rank_json' THEN {_param_sql('request_body', 'period_type')} END AS period_type,
  try_cast(CASE WHEN kind = 'rank_json' THEN {_param_sql('request_body', 'page')}
                ELSE {_param_sql('q', 'page')} END AS INTEGER) AS page,
  CASE WHEN kind = 'feed' AND regexp_matches(path, '^/p/[^/]+/home$') THEN 0
       WHEN kind = 'feed' THEN try_cast({_param_sql('q', 'pagebar')} AS INTEGER) + 1 END AS part,
  CASE WHEN kind IN ('edges_json', 'edges_html')
       THEN CASE WHEN {_param_sql('q', 'relate')} = 'fans' THEN 'fans' ELSE 'followers' END END AS friendship,
  CASE WHEN kind = 'feed' THEN {_param_sql('q', 'start_time')} END AS start_time,
  CASE WHEN kind = 'feed' THEN {_param_sql('q', 'end_time')} END AS end_time,
  CASE WHEN kind IN ('longtext', 'comments') THEN {_param_sql('q', 'mid')} END AS mid,
  CASE WHEN kind = 'replies' THEN {_param_sql('q', 'cid')} END AS cid,
  CASE WHEN kind IN ('comments', 'replies') THEN {_param_sql('q', 'max_id')} END AS max_id,
  try_cast(CASE WHEN kind IN ('comments', 'replies') THEN {_param_sql('q', 'max_id_type')} END AS INTEGER) AS max_id_type,
  attempt, status, fetched_at
FROM k
"""

FIRST_GOOD_CAPTURE_SQL = """
SELECT url, request_body, capture_id, attempt, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY url, request_body
                               ORDER BY attempt, fetched_at, capture_id) AS rn
  FROM captures WHERE status = 200 AND body IS NOT NULL)
WHERE rn = 1
"""
