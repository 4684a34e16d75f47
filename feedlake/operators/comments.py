"""Root comments and replies from landed comment pages, and response classification.

Comment pages are JSON. They are parsed map-side into one narrow row per list element; the only
shuffle picks, per (parent, comment_id), the element from the earliest fetch. A viral post's
pages spread over many (parent, comment_id) keys, so that shuffle is not skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.picks import pick_one
from feedlake.functions.text import is_whole, json_field, normalize_api_time, normalize_counts, strip_markup, whole_json
from feedlake.operators.stored import stored_comment_keys
from feedlake.sources.captures import good, of_kind, request_keys

_USER = ("id: string, screen_name: string, profile_url: string, gender: string, "
         "statuses_count: string, verified: string, verified_type: string, "
         "verified_type_ext: string, verified_reason: string, description: string, "
         "mbtype: string, urank: string, mbrank: string, follow_count: string, "
         "followers_count: string")
_ELEMENT = (f"struct<id: string, created_at: string, floor_number: string, text: string, "
            f"source: string, comment_badge: array<struct<name: string>>, total_number: string, "
            f"like_count: string, user: struct<{_USER}>>")
ROOT_PAGE_SCHEMA = (f"ok string, msg string, data struct<max_id: string, max_id_type: string, "
                    f"data: array<{_ELEMENT}>>")
REPLY_PAGE_SCHEMA = f"ok string, msg string, max_id string, max_id_type string, data array<{_ELEMENT}>"

COMMENT_FIELDS = ["created_at", "floor_number", "content", "source", "comment_badge",
                  "reply_count", "like_count"]
AUTHOR_FIELDS = ["uid", "screen_name", "home_url", "gender", "weibo_count", "verified",
                 "verified_type", "verified_type_ext", "verified_reason", "description", "mbtype",
                 "urank", "mbrank", "followers_count", "fans_count"]

# Reply pages say this when a root comment has no (more) replies.
NO_DATA_MSG = "暂无数据"

LEVELS = {"root": ("comments", "mid"), "reply": ("replies", "cid")}


def _falsy_zero(c: Column) -> Column:
    """normalize_counts, with 0 for falsy values (absent, null, '', 0, false)."""
    return F.when(c.isNull() | (c == "false"), F.lit(0).cast("bigint")).otherwise(normalize_counts(c))


def element_columns(e: Column) -> dict[str, Column]:
    """Typed comment and author columns of one parsed list element."""
    u = e["user"]
    return {
        "comment_id": e["id"],
        "created_at": normalize_api_time(e["created_at"]),
        "floor_number": e["floor_number"].try_cast("int"),
        "content": strip_markup(e["text"]),
        "source": e["source"],
        "comment_badge": F.get(e["comment_badge"], 0)["name"],
        "reply_count": normalize_counts(e["total_number"]),
        "like_count": _falsy_zero(e["like_count"]),
        "uid": u["id"].try_cast("bigint"),
        "screen_name": u["screen_name"],
        "home_url": u["profile_url"],
        "gender": u["gender"],
        "weibo_count": u["statuses_count"].try_cast("bigint"),
        "verified": u["verified"].try_cast("boolean"),
        "verified_type": u["verified_type"].try_cast("int"),
        "verified_type_ext": u["verified_type_ext"].try_cast("int"),
        "verified_reason": u["verified_reason"],
        "description": u["description"],
        "mbtype": u["mbtype"].try_cast("int"),
        "urank": u["urank"].try_cast("int"),
        "mbrank": u["mbrank"].try_cast("int"),
        "followers_count": _falsy_zero(u["follow_count"]),
        "fans_count": _falsy_zero(u["followers_count"]),
    }


def parsed_pages(captures: DataFrame, level: str) -> DataFrame:
    """Good comment (level 'root') or reply (level 'reply') pages with the parsed envelope.

    Columns: capture_id, fetched_at, parent, max_id (request cursor), ok, msg, cursor_out, items.
    """
    kind, parent_key = LEVELS[level]
    pages = request_keys(good(of_kind(captures, kind)))
    schema = ROOT_PAGE_SCHEMA if level == "root" else REPLY_PAGE_SCHEMA
    # Parse once in its own projection; the fields below read the parsed struct.
    parsed = pages.select("capture_id", "fetched_at", F.col(parent_key).alias("parent"), "max_id",
                          F.from_json("body", schema).alias("env"))
    env = F.col("env")
    if level == "root":
        cursor_out, items = env["data"]["max_id"], env["data"]["data"]
    else:
        cursor_out, items = env["max_id"], env["data"]
    return parsed.select("capture_id", "fetched_at", "parent", "max_id",
                         env["ok"].try_cast("int").alias("ok"), env["msg"].alias("msg"),
                         cursor_out.alias("cursor_out"), items.alias("items"))


def comment_elements(captures: DataFrame, level: str) -> DataFrame:
    """Every element of every good page with ok = 1 (all fetches), before de-duplication."""
    pages = parsed_pages(captures, level).where(F.col("ok") == 1)
    rows = pages.select("capture_id", "fetched_at", "parent",
                        F.posexplode("items").alias("position", "e"))
    return rows.select("capture_id", "fetched_at", "position", "parent",
                       *[v.alias(k) for k, v in element_columns(F.col("e")).items()])


def comments_with_authors(captures: DataFrame, level: str,
                          columns: list[str] | None = None) -> DataFrame:
    """One row per (parent, comment_id): the element from the earliest fetch, then lowest id.

    ``columns`` limits the fields carried through the pick's shuffle to those a caller needs.
    """
    return picked_comments(comment_elements(captures, level), columns)


def picked_comments(elements: DataFrame, columns: list[str] | None = None) -> DataFrame:
    rows = elements.where(F.col("comment_id").isNotNull())
    if columns is not None:
        rows = rows.select("parent", "comment_id", "fetched_at", "capture_id", "position", *columns)
    picked = pick_one(rows, ["parent", "comment_id"], ["fetched_at", "capture_id", "position"])
    return picked.drop("fetched_at", "capture_id", "position")


def comment_keys(captures: DataFrame, level: str) -> DataFrame:
    """Distinct (parent, comment_id) of every landed comment or reply; no fields are picked."""
    rows = comment_elements(captures, level).where(F.col("comment_id").isNotNull())
    return rows.select("parent", "comment_id").distinct()


def root_comments(captures: DataFrame) -> DataFrame:
    out = comments_with_authors(captures, "root", COMMENT_FIELDS)
    return out.select(F.col("parent").alias("mid"), "comment_id", *COMMENT_FIELDS)


def reply_comments(captures: DataFrame) -> DataFrame:
    out = comments_with_authors(captures, "reply", COMMENT_FIELDS)
    return out.select(F.col("parent").alias("first_comment_id"), "comment_id", *COMMENT_FIELDS)


def comment_authors(captures: DataFrame) -> DataFrame:
    """The author block of every root comment and reply, flattened."""
    parts = []
    for level in ("root", "reply"):
        out = comments_with_authors(captures, level, AUTHOR_FIELDS)
        parts.append(out.select(F.lit(level).alias("level"), "parent", "comment_id", *AUTHOR_FIELDS))
    return parts[0].unionByName(parts[1])


def normalize_api_times(captures: DataFrame) -> DataFrame:
    """Each distinct created_at text of parsed comment and reply elements, as a timestamp."""
    raws = None
    for level in ("root", "reply"):
        pages = parsed_pages(captures, level)
        part = pages.select(F.explode("items").alias("e")).select(F.col("e.created_at").alias("raw"))
        raws = part if raws is None else raws.unionByName(part)
    raws = raws.where(F.col("raw").isNotNull()).distinct()
    return raws.withColumn("created_at", normalize_api_time("raw"))


# ---------------------------------------------------------------------------------------------
# Classification


def classify_responses(captures: DataFrame) -> DataFrame:
    """Label each comment, reply, follow-list and long-text capture as ok, end or error."""
    kinds = ["comments", "replies", "edges_json", "longtext"]
    caps = with_label(request_keys(of_kind(captures, *kinds)))
    return caps.select("capture_id", "kind", "label").dropDuplicates(["capture_id"])


def with_label(df: DataFrame) -> DataFrame:
    """Add ``label`` to keyed capture rows (kind, status, body, page), parsing each body once."""
    parsed = df.withColumn("_json", whole_json("body"))
    return parsed.withColumn("label", response_label(F.col("_json"))).drop("_json")


def response_label(v: Column) -> Column:
    """Label expression over a keyed capture row (columns kind, status, body, page).

    ``v`` is a column that holds the body parsed with ``whole_json``, so that it is parsed once per row.
    """
    kind, body = F.col("kind"), F.col("body")
    is_json = is_whole(v)
    ok = json_field(v, "ok", "int")
    msg = json_field(v, "msg", "string")
    users = json_field(v, "users", "array<variant>")
    html_type = F.schema_of_variant(json_field(v, "data.html", "variant"))
    failed = F.coalesce(F.col("status") != 200, F.lit(True)) | body.isNull()
    comments = F.when(~is_json | (F.coalesce(ok, F.lit(1)) == 0), "error").otherwise("ok")
    replies = (F.when(is_json & (ok == 0) & (F.coalesce(msg, F.lit("")) == NO_DATA_MSG), "end")
               .when(~is_json | (ok == 0), "error").otherwise("ok"))
    edges = (F.when(~is_json & (F.col("page") == 1) & body.contains("200 OK"), "end")
             .when(~is_json, "error")
             .when(users.isNull() | (F.size(users) == 0), "error").otherwise("ok"))
    longtext = F.when(is_json & (F.coalesce(html_type, F.lit("")) == "STRING"), "ok").otherwise("error")
    return (F.when(failed, "error")
            .when(kind == "comments", comments)
            .when(kind == "replies", replies)
            .when(kind == "edges_json", edges)
            .when(kind == "longtext", longtext))


# ---------------------------------------------------------------------------------------------
# Stored-comment checks


def new_comments(root: DataFrame, replies: DataFrame, comment_dump: DataFrame,
                 reply_store: DataFrame) -> DataFrame:
    """Landed root comments and replies not yet stored under the same parent.

    ``root`` needs (mid, comment_id) and ``replies`` (first_comment_id, comment_id) only.
    """
    stored_root = stored_comment_keys(comment_dump).distinct()
    new_root = root.select("mid", "comment_id").join(stored_root, ["mid", "comment_id"], "left_anti")
    new_reply = replies.select("first_comment_id", "comment_id").join(
        reply_store.select("first_comment_id", "comment_id").distinct(),
        ["first_comment_id", "comment_id"], "left_anti")
    return (new_root.select(F.lit("root").alias("level"), F.col("mid").alias("parent"), "comment_id")
            .unionByName(new_reply.select(F.lit("reply").alias("level"),
                                          F.col("first_comment_id").alias("parent"), "comment_id")))


def stored_comment_pages(captures: DataFrame, comment_dump: DataFrame,
                         reply_store: DataFrame) -> DataFrame:
    """Flag pages whose first and last comments are both stored under the parent (report only)."""
    stored = (stored_comment_keys(comment_dump)
              .select(F.lit("root").alias("level"), F.col("mid").alias("parent"), "comment_id")
              .unionByName(reply_store.select(F.lit("reply").alias("level"),
                                              F.col("first_comment_id").alias("parent"),
                                              "comment_id"))
              .distinct())
    pages = None
    for level in ("root", "reply"):
        p = parsed_pages(captures, level).where((F.col("ok") == 1) & (F.size("items") > 0))
        ids = F.transform("items", lambda e: e["id"])
        p = p.select("capture_id", F.lit(level).alias("level"), "parent",
                     F.get(ids, 0).alias("first_id"), F.try_element_at(ids, F.lit(-1)).alias("last_id"))
        pages = p if pages is None else pages.unionByName(p)
    pages = pages.dropDuplicates(["capture_id"])
    first = stored.select("level", "parent", F.col("comment_id").alias("first_id"),
                          F.lit(True).alias("first_stored"))
    last = stored.select("level", "parent", F.col("comment_id").alias("last_id"),
                         F.lit(True).alias("last_stored"))
    out = (pages.join(first, ["level", "parent", "first_id"], "left")
           .join(last, ["level", "parent", "last_id"], "left"))
    return out.select("capture_id", "level", "parent", "first_id", "last_id",
                      (F.coalesce("first_stored", F.lit(False))
                       & F.coalesce("last_stored", F.lit(False))).alias("skip"))


def approx_post_commenters(root_with_authors: DataFrame) -> DataFrame:
    """Distinct commenting accounts and comments per post.

    Counted in two steps, first per (post, account), so a post with a third of all comments is
    spread over many tasks. The count is exact and needs no buffer for each post.
    """
    pairs = root_with_authors.groupBy(F.col("parent").alias("mid"), "uid").agg(F.count("*").alias("n"))
    return pairs.groupBy("mid").agg(F.count("uid").cast("double").alias("commenters"),
                                    F.sum("n").alias("comments"))


# ---------------------------------------------------------------------------------------------
# DuckDB SQL stating what the comment extractors return.


def _count_sql(c: str) -> str:
    t = f"regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\+$', '')"
    num = "(\\d+(\\.\\d*)?|\\.\\d+)"
    unit = (f"CAST(trunc(CAST(regexp_extract({t}, '^{num}', 1) AS DOUBLE) * "
            f"CASE right({t}, 1) WHEN '千' THEN 1000 WHEN '万' THEN 10000 ELSE 100000000 END) AS BIGINT)")
    return (f"CASE WHEN {t} = '' THEN 0 WHEN regexp_full_match({t}, '\\d+') THEN try_cast({t} AS BIGINT) "
            f"WHEN regexp_full_match({t}, '{num}') THEN CAST(round(CAST({t} AS DECIMAL(38,10)), 0) AS BIGINT) "
            f"WHEN regexp_full_match({t}, '{num}[千万亿]') THEN {unit} END")


def _falsy_zero_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = 'false' THEN 0 ELSE {_count_sql(c)} END"


_API_TIME_SQL = (
    "CASE WHEN regexp_full_match(t, '\\S+ [A-Z][a-z]{2} \\d{1,2} \\d{2}:\\d{2}:\\d{2} [+-]\\d{4} \\d{4}') "
    "THEN try_strptime(regexp_replace(t, '^\\S+ (\\S+ \\d+ \\d+:\\d+:\\d+) [+-]\\d{4} (\\d{4})$', '\\1 \\2'), "
    "'%b %d %H:%M:%S %Y') END")
_STRIP_SQL = ("CASE WHEN x IS NOT NULL THEN concat(array_to_string(regexp_extract_all(x, 'alt=\"(.*?)\"', 1), ''), "
              "regexp_replace(replace(regexp_replace(x, '<[^>]*>', '', 'g'), '☞', '<'), '<[^>]*>', '', 'g')) END")


def _elements_sql(path_re: str, parent_key: str, items_path: str) -> str:
    q = "regexp_extract(url, '^[^?#]*\\?([^#]*)', 1)"
    parent = (f"CASE WHEN regexp_matches({q}, '(^|&){parent_key}=') "
              f"THEN regexp_extract({q}, '(^|&){parent_key}=([^&]*)', 2) END")
    return f"""
WITH c AS (SELECT DISTINCT ON (capture_id) * FROM captures),
pages AS (
  SELECT capture_id, fetched_at, {parent} AS parent, body FROM c
  WHERE regexp_matches(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1), '{path_re}')
    AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND try_cast(json_extract_string(body, '$.ok') AS INTEGER) = 1
    AND json_type(json_extract(body, '{items_path}')) = 'ARRAY'),
items AS (
  SELECT capture_id, fetched_at, parent, pos,
         json_extract(body, '{items_path}[' || pos || ']') AS e
  FROM pages, range(CAST(json_array_length(json_extract(body, '{items_path}')) AS BIGINT)) AS r(pos)),
fields AS (
  SELECT *, json_extract_string(e, '$.id') AS comment_id,
         json_extract_string(e, '$.created_at') AS t, json_extract_string(e, '$.text') AS x,
         json_extract_string(e, '$.like_count') AS lk,
         json_extract_string(e, '$.user.follow_count') AS fo,
         json_extract_string(e, '$.user.followers_count') AS fa
  FROM items),
picked AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parent, comment_id
                                              ORDER BY fetched_at, capture_id, pos) AS rn
                 FROM fields WHERE comment_id IS NOT NULL) WHERE rn = 1)
"""


def _comment_select_sql(parent_name: str) -> str:
    return f"""
SELECT parent AS {parent_name}, comment_id, {_API_TIME_SQL} AS created_at,
       try_cast(json_extract_string(e, '$.floor_number') AS INTEGER) AS floor_number,
       {_STRIP_SQL} AS content, json_extract_string(e, '$.source') AS source,
       json_extract_string(e, '$.comment_badge[0].name') AS comment_badge,
       {_count_sql("json_extract_string(e, '$.total_number')")} AS reply_count,
       {_falsy_zero_sql('lk')} AS like_count
FROM picked
"""


def _authors_select_sql(level: str) -> str:
    u = "json_extract_string(e, '$.user.{}')"
    return f"""
SELECT '{level}' AS level, parent, comment_id, try_cast({u.format('id')} AS BIGINT) AS uid,
       {u.format('screen_name')} AS screen_name, {u.format('profile_url')} AS home_url,
       {u.format('gender')} AS gender, try_cast({u.format('statuses_count')} AS BIGINT) AS weibo_count,
       try_cast({u.format('verified')} AS BOOLEAN) AS verified,
       try_cast({u.format('verified_type')} AS INTEGER) AS verified_type,
       try_cast({u.format('verified_type_ext')} AS INTEGER) AS verified_type_ext,
       {u.format('verified_reason')} AS verified_reason, {u.format('description')} AS description,
       try_cast({u.format('mbtype')} AS INTEGER) AS mbtype, try_cast({u.format('urank')} AS INTEGER) AS urank,
       try_cast({u.format('mbrank')} AS INTEGER) AS mbrank,
       {_falsy_zero_sql('fo')} AS followers_count, {_falsy_zero_sql('fa')} AS fans_count
FROM picked
"""


_ROOT_ELEMENTS = _elements_sql("^/comments/hotflow$", "mid", "$.data.data")
_REPLY_ELEMENTS = _elements_sql("^/comments/hotFlowChild$", "cid", "$.data")

ROOT_COMMENTS_SQL = _ROOT_ELEMENTS + _comment_select_sql("mid")
REPLY_COMMENTS_SQL = _REPLY_ELEMENTS + _comment_select_sql("first_comment_id")
COMMENT_AUTHORS_SQL = (f"SELECT * FROM ({_ROOT_ELEMENTS + _authors_select_sql('root')}) "
                       f"UNION ALL SELECT * FROM ({_REPLY_ELEMENTS + _authors_select_sql('reply')})")

_PATH_SQL = "regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1)"
_QUERY_SQL = "regexp_extract(url, '^[^?#]*\\?([^#]*)', 1)"

CLASSIFY_RESPONSES_SQL = f"""
WITH c AS (SELECT DISTINCT ON (capture_id) * FROM captures),
k AS (
  SELECT capture_id, status, body,
         CASE WHEN regexp_matches({_PATH_SQL}, '^/comments/hotflow$') THEN 'comments'
              WHEN regexp_matches({_PATH_SQL}, '^/comments/hotFlowChild$') THEN 'replies'
              WHEN regexp_matches({_PATH_SQL}, '^/ajax/friendships/friends$') THEN 'edges_json'
              WHEN regexp_matches({_PATH_SQL}, '^/p/aj/mblog/getlongtext$') THEN 'longtext' END AS kind,
         CASE WHEN regexp_matches({_QUERY_SQL}, '(^|&)page=')
              THEN try_cast(regexp_extract({_QUERY_SQL}, '(^|&)page=([^&]*)', 2) AS INTEGER) END AS page,
         coalesce(json_valid(body), false) AS is_json
  FROM c),
j AS (
  SELECT *, CASE WHEN is_json THEN try_cast(json_extract_string(body, '$.ok') AS INTEGER) END AS ok,
         CASE WHEN is_json THEN json_extract_string(body, '$.msg') END AS msg,
         CASE WHEN is_json THEN json_extract(body, '$.users') END AS users,
         CASE WHEN is_json THEN json_type(json_extract(body, '$.data.html')) END AS html_type
  FROM k WHERE kind IS NOT NULL)
SELECT capture_id, kind,
  CASE WHEN status IS DISTINCT FROM 200 OR body IS NULL THEN 'error'
       WHEN kind = 'comments' THEN CASE WHEN NOT is_json OR coalesce(ok, 1) = 0 THEN 'error' ELSE 'ok' END
       WHEN kind = 'replies' THEN CASE WHEN is_json AND ok = 0 AND coalesce(msg, '') = '暂无数据' THEN 'end'
                                       WHEN NOT is_json OR ok = 0 THEN 'error' ELSE 'ok' END
       WHEN kind = 'edges_json' THEN CASE WHEN NOT is_json AND page = 1 AND contains(body, '200 OK') THEN 'end'
                                          WHEN NOT is_json THEN 'error'
                                          WHEN users IS NULL OR json_type(users) <> 'ARRAY'
                                               OR json_array_length(users) = 0 THEN 'error'
                                          ELSE 'ok' END
       ELSE CASE WHEN is_json AND coalesce(html_type, '') = 'VARCHAR' THEN 'ok' ELSE 'error' END
  END AS label
FROM j
"""

# Stored comment keys: trimmed, cut at the first '.'.
_STORED_ROOT_SQL = ("SELECT DISTINCT trim(split_part(trim(mid), '.', 1)) AS mid, "
                    "trim(split_part(trim(comment_id), '.', 1)) AS comment_id FROM comment_dump")

NEW_COMMENTS_SQL = f"""
SELECT 'root' AS level, r.mid AS parent, r.comment_id FROM ({ROOT_COMMENTS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM ({_STORED_ROOT_SQL}) s WHERE s.mid = r.mid AND s.comment_id = r.comment_id)
UNION ALL
SELECT 'reply' AS level, r.first_comment_id AS parent, r.comment_id FROM ({REPLY_COMMENTS_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM reply_store s
                  WHERE s.first_comment_id = r.first_comment_id AND s.comment_id = r.comment_id)
"""

NORMALIZE_API_TIMES_SQL = f"""
WITH pages AS (
  SELECT body, CASE WHEN regexp_matches({_PATH_SQL}, '^/comments/hotflow$') THEN '$.data.data'
                    ELSE '$.data' END AS items
  FROM captures
  WHERE (regexp_matches({_PATH_SQL}, '^/comments/hotflow$') OR regexp_matches({_PATH_SQL}, '^/comments/hotFlowChild$'))
    AND status = 200 AND body IS NOT NULL AND json_valid(body)),
arrays AS (SELECT json_extract(body, items) AS a FROM pages WHERE json_type(json_extract(body, items)) = 'ARRAY'),
raws AS (SELECT DISTINCT json_extract_string(a, '$[' || pos || '].created_at') AS t
         FROM arrays, range(CAST(json_array_length(a) AS BIGINT)) AS r(pos))
SELECT t AS raw, {_API_TIME_SQL} AS created_at FROM raws WHERE t IS NOT NULL
"""


def stored_comment_pages_sql() -> str:
    """DuckDB SQL: first and last ids of every non-empty ok page, and whether both are stored."""
    pages = []
    for level, path, key, items in (("root", "^/comments/hotflow$", "mid", "$.data.data"),
                                    ("reply", "^/comments/hotFlowChild$", "cid", "$.data")):
        parent = (f"CASE WHEN regexp_matches({_QUERY_SQL}, '(^|&){key}=') "
                  f"THEN regexp_extract({_QUERY_SQL}, '(^|&){key}=([^&]*)', 2) END")
        pages.append(f"""
  SELECT DISTINCT capture_id, '{level}' AS level, {parent} AS parent,
         json_extract_string(body, '{items}[0].id') AS first_id,
         json_extract_string(body, '{items}[' || (json_array_length(json_extract(body, '{items}')) - 1) || '].id') AS last_id
  FROM captures
  WHERE regexp_matches({_PATH_SQL}, '{path}') AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND try_cast(json_extract_string(body, '$.ok') AS INTEGER) = 1
    AND json_type(json_extract(body, '{items}')) = 'ARRAY'
    AND json_array_length(json_extract(body, '{items}')) > 0""")
    return f"""
WITH pages AS ({' UNION ALL '.join(pages)}),
stored AS (SELECT 'root' AS level, mid AS parent, comment_id FROM ({_STORED_ROOT_SQL})
           UNION SELECT 'reply', first_comment_id, comment_id FROM reply_store)
SELECT capture_id, level, parent, first_id, last_id,
       EXISTS (SELECT 1 FROM stored s WHERE s.level = p.level AND s.parent = p.parent AND s.comment_id = p.first_id)
       AND EXISTS (SELECT 1 FROM stored s WHERE s.level = p.level AND s.parent = p.parent AND s.comment_id = p.last_id)
       AS skip
FROM pages p
"""


STORED_COMMENT_PAGES_SQL = stored_comment_pages_sql()

ROOT_AUTHORS_SQL = _ROOT_ELEMENTS + _authors_select_sql("root")
REPLY_AUTHORS_SQL = _REPLY_ELEMENTS + _authors_select_sql("reply")
