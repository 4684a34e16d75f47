"""Posts from landed feed pages and long-text responses.

A feed page (or one of its lazily loaded parts) holds post cards as escaped HTML. Card fields are
cut out map-side with regular expressions; the shuffles that follow (first good capture per
request, one card per post) carry only those narrow fields, never the page body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.markup import element
from feedlake.functions.picks import keep_first_good, pick_one
from feedlake.functions.text import (ESCAPED_CRLF, all_matches, first_match, is_whole, json_field, normalize_counts,
                                     null_if_empty, parse_minute, strip_markup, unescape_slashes,
                                     unescape_text, whole_json)
from feedlake.operators.comments import with_label
from feedlake.operators.stored import check_window, stored_posts
from feedlake.sources.captures import feeds_of_window, good, of_kind, owner_uid, request_keys

# Card boundaries in escaped page text: the opening marker (three spaces included) and the
# marker of the element that follows every card.
CARD_PATTERN = (r'(?s)<div action-data=\\"cur_visible=0\\"   (.*?)'
                r'<div node-type=\\"feed_list_repeat\\"')
PINNED_MARK = 'feedtype=\\"top\\"'
# A displayed count inside an em element: digits, optional decimals, optional unit, optional '+'.
COUNT_EM = r'<em\b[^>]*>(\d+(?:\.\d+)?[千万亿]?\+?)<\\/em>'
PARTS_PER_PAGE = 3

POST_COLUMNS = ["mid", "uid", "screen_name", "created_at", "app_source", "pictures", "content",
                "content_topics", "urls", "forward_count", "comment_count", "like_count"]
FEED_KEYS = ["page_id", "start_time", "end_time"]


def _segment_count(card: Column, start_mark: str, end_mark: str | None) -> Column:
    """First count em after ``start_mark`` (and before ``end_mark``), through normalize_counts; 0 if none."""
    if end_mark is None:
        seg = first_match(card, r"(?s)" + start_mark + r"(.*)$")
    else:
        seg = first_match(card, r"(?s)" + start_mark + r"(.*?)" + end_mark)
    return F.coalesce(normalize_counts(first_match(seg, r"(?s)" + COUNT_EM)), F.lit(0).cast("bigint"))


def card_fields(card: Column) -> dict[str, Column]:
    """Post fields of one card's escaped HTML."""
    pics = F.transform(all_matches(card, r'(?s)<img\b[^>]*?\bsrc=\\"(.*?)\\"'), unescape_slashes)
    return {
        "mid": first_match(card, r'(?s)mid=\\"(.*?)\\"'),
        "screen_name": unescape_text(first_match(card, r'(?s)nick-name=\\"(.*?)\\"')),
        "created_at": parse_minute(first_match(card, r'(?s)WB_from S_txt2.*?title=\\"(.*?)\\"')),
        "app_source": unescape_text(element(card, "a", {"action-type": "app_source"})),
        "pictures": F.when(F.size(pics) >= 2, F.slice(pics, 2, 1 << 30)),
        "pinned": card.contains(PINNED_MARK),
        "forward_count": _segment_count(card, r'node-type=\\"forward_btn_text\\"', "comment_btn_text"),
        "comment_count": _segment_count(card, r'node-type=\\"comment_btn_text\\"', "like_status"),
        "like_count": _segment_count(card, r'node-type=\\"like_status\\"', None),
    }


def _feed_pages(captures: DataFrame) -> DataFrame:
    return request_keys(good(of_kind(captures, "feed")))


def card_rows(captures: DataFrame) -> DataFrame:
    """Cards of every good feed response, with their fields; responses without cards have NULL card."""
    pages = _feed_pages(captures)
    rows = pages.select("url", "request_body", "attempt", "fetched_at", "capture_id", *FEED_KEYS,
                        "page", "part",
                        F.posexplode_outer(F.regexp_extract_all("body", F.lit(CARD_PATTERN), 1))
                        .alias("position", "card"))
    return rows.withColumns(card_fields(F.col("card")))


def first_good_cards(rows: DataFrame) -> DataFrame:
    return keep_first_good(rows, "position").withColumn("uid", owner_uid("page_id"))


def feed_card_rows(captures: DataFrame) -> DataFrame:
    """Cards of every first-good feed part, with their fields; parts without cards have NULL card."""
    return first_good_cards(card_rows(captures))


def feed_cards(captures: DataFrame) -> DataFrame:
    rows = feed_card_rows(captures).where(F.col("card").isNotNull())
    return rows.select("capture_id", *FEED_KEYS, "page", "part", "position", "card")


def post_headers(cards: DataFrame) -> DataFrame:
    return cards.select("capture_id", "position", "mid", "uid", "screen_name", "created_at",
                        "app_source")


def post_pictures(cards: DataFrame) -> DataFrame:
    return cards.select("capture_id", "position", "pictures")


def post_engagement(cards: DataFrame) -> DataFrame:
    return cards.select("capture_id", "position", "forward_count", "comment_count", "like_count")


def drop_pinned_cards(cards: DataFrame) -> DataFrame:
    """Cards that are real, unpinned posts: not marked pinned and with a post id."""
    return cards.where(~F.col("pinned") & F.col("mid").isNotNull())


# ---------------------------------------------------------------------------------------------
# Long text


def longtext_pages(captures: DataFrame) -> DataFrame:
    """Per mid, the first good long-text page and its ``data.html`` when that is a JSON string."""
    pages = request_keys(good(of_kind(captures, "longtext")))
    parsed = pages.select("url", "request_body", "attempt", "fetched_at", "capture_id", "mid",
                          whole_json("body").alias("_json"))
    html = json_field("_json", "data.html", "variant")
    rows = parsed.select("url", "request_body", "attempt", "fetched_at", "capture_id", "mid",
                         is_whole("_json").alias("parses"),
                         F.when(F.schema_of_variant(html) == "STRING",
                                json_field("_json", "data.html", "string")).alias("html"))
    rows = keep_first_good(rows)
    return pick_one(rows.where(F.col("mid").isNotNull()).drop("url", "request_body"), ["mid"],
                    ["attempt", "fetched_at", "capture_id"])


def post_texts(captures: DataFrame) -> DataFrame:
    """mid, raw html and cleaned content of every usable long-text page."""
    rows = longtext_pages(captures).where(F.col("html").isNotNull())
    squeezed = F.replace(F.replace("html", F.lit(" "), F.lit("")), F.lit(ESCAPED_CRLF), F.lit(""))
    content = strip_markup(squeezed)
    return rows.select("mid", "html", F.when(content != "", content).alias("content"))


def post_bodies(texts: DataFrame) -> DataFrame:
    return texts.select("mid", "content")


def post_topics(texts: DataFrame) -> DataFrame:
    """Shortest '#...#' spans of the cleaned text, in order, repeats kept; none gives NULL."""
    return texts.select("mid", null_if_empty(all_matches("content", r"(?d)(#.*?#)")).alias("content_topics"))


def post_links(texts: DataFrame) -> DataFrame:
    """href of every anchor whose content begins with an i element, read from the raw html."""
    hrefs = all_matches("html", r'(?s)<a\b[^>]*?\bhref="([^"]*)"[^>]*><i\b')
    return texts.select("mid", null_if_empty(F.transform(hrefs, unescape_slashes)).alias("urls"))


def strip_markup_texts(captures: DataFrame) -> DataFrame:
    """Plain text of the data.html of every long-text page whose body parses (NULL html, NULL text)."""
    rows = longtext_pages(captures).where(F.col("parses"))
    return rows.select("mid", strip_markup("html").alias("text"))


def ok_longtext_mids(captures: DataFrame) -> DataFrame:
    """mids with at least one long-text capture labelled ok."""
    caps = with_label(request_keys(of_kind(captures, "longtext")))
    return caps.where(F.col("label") == "ok").select("mid").distinct()


# ---------------------------------------------------------------------------------------------
# Assembly


def text_rows(captures: DataFrame) -> DataFrame:
    """Every good long-text response with its cleaned text, topics and links.

    ``ok`` tells whether it is usable, ``has_html`` whether it holds a text at all.
    """
    keys = ["url", "request_body", "attempt", "fetched_at", "capture_id", "mid"]
    pages = request_keys(good(of_kind(captures, "longtext"))).select(*keys, whole_json("body").alias("_json"))
    is_text = F.schema_of_variant(json_field("_json", "data.html", "variant")) == "STRING"
    rows = pages.select(*keys, is_whole("_json").alias("whole"), F.when(is_text, json_field("_json", "data.html", "string"))
                        .alias("html"))
    hrefs = all_matches("html", r'(?s)<a\b[^>]*?\bhref="([^"]*)"[^>]*><i\b')
    rows = rows.select(*keys, "whole", F.col("html").isNotNull().alias("has_html"),
                       null_if_empty(F.transform(hrefs, unescape_slashes)).alias("urls"),
                       strip_markup(F.replace(F.replace("html", F.lit(" "), F.lit("")), F.lit(ESCAPED_CRLF), F.lit("")))
                       .alias("content"))
    return rows.select(*keys, (F.col("whole") & F.col("has_html")).alias("ok"), "has_html",
                       F.when(F.col("content") != "", F.col("content")).alias("content"),
                       null_if_empty(all_matches("content", r"(?d)(#.*?#)")).alias("content_topics"), "urls")


def picked_texts(rows: DataFrame) -> DataFrame:
    """mid, content, content_topics and urls of the first good long text of each post."""
    first = pick_one(keep_first_good(rows).where(F.col("mid").isNotNull()).drop("url", "request_body"), ["mid"],
                     ["attempt", "fetched_at", "capture_id"])
    return first.where("has_html").select("mid", "content", "content_topics", "urls")


def enriched_texts(captures: DataFrame) -> DataFrame:
    return picked_texts(text_rows(captures))


def assemble_posts(captures: DataFrame, cards: DataFrame | None = None,
                   ok_mids: DataFrame | None = None, enriched: DataFrame | None = None) -> DataFrame:
    """Card fields plus long text as the twelve-column post, one row per mid.

    Each mid takes its card from the earliest fetch (then lowest capture_id, then position); a mid
    with no usable long text, or whose card has no creation time, gives no row. Already parsed
    cards, ok long-text mids and texts can be passed in to avoid parsing the bodies again.
    """
    if cards is None:
        cards = drop_pinned_cards(feed_card_rows(captures))
    ok_mids = ok_longtext_mids(captures) if ok_mids is None else ok_mids
    enriched = enriched_texts(captures) if enriched is None else enriched
    card_cols = ["mid", "uid", "screen_name", "created_at", "app_source", "pictures",
                 "forward_count", "comment_count", "like_count", "fetched_at", "capture_id",
                 "position"]
    chosen = pick_one(cards.select(*card_cols), ["mid"], ["fetched_at", "capture_id", "position"])
    chosen = chosen.where(F.col("created_at").isNotNull())
    chosen = chosen.join(ok_mids, "mid", "left_semi")
    return chosen.join(enriched, "mid", "left").select(*POST_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Feed walk


def feed_parts(captures: DataFrame, post_dump: DataFrame, cards: DataFrame | None = None) -> DataFrame:
    """One row per first-good feed part with its card count and effective leading post.

    Built from the parsed cards (parts without cards carry one row with a NULL position). The
    leading card is neither compared nor remembered when it is pinned, has no mid, or is already
    stored for the feed's account and window.
    """
    cards = feed_card_rows(captures) if cards is None else cards
    lead = F.col("position") == 0
    rows = (cards.groupBy("capture_id", *FEED_KEYS, "page", "part", "attempt", "fetched_at")
            .agg(F.count("position").alias("n_cards"),
                 F.max(F.when(lead, F.col("mid"))).alias("lead_mid"),
                 F.coalesce(F.max(F.when(lead, F.col("pinned"))), F.lit(False)).alias("lead_pinned")))
    parts = pick_one(rows, FEED_KEYS + ["page", "part"], ["attempt", "fetched_at", "capture_id"])
    parts = parts.withColumn("uid", owner_uid("page_id"))
    stored = stored_posts(post_dump).select("uid", F.col("mid").alias("lead_mid"),
                                            F.to_date("created_at").alias("day"))
    hits = (parts.select(*FEED_KEYS, "page", "part", "uid", "lead_mid")
            .join(stored, ["uid", "lead_mid"])
            .where(F.col("day").between(F.try_to_date("start_time"), F.try_to_date("end_time")))
            .select(*FEED_KEYS, "page", "part").distinct().withColumn("lead_stored", F.lit(True)))
    parts = parts.join(hits, FEED_KEYS + ["page", "part"], "left")
    eff = F.when(~F.col("lead_pinned") & F.col("lead_mid").isNotNull()
                 & ~F.coalesce("lead_stored", F.lit(False)), F.col("lead_mid"))
    return parts.withColumn("lead_eff", eff)


def feed_cutoff(captures: DataFrame, post_dump: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """Feed parts that count, walking page 1 parts 0-2, then page 2, and so on.

    The walk stops at a missing part (ended false), an empty part, or a part whose effective
    leading mid repeats the one remembered on the same page (ended true).
    """
    parts = feed_parts(captures, post_dump) if parts is None else parts
    parts = parts.where((F.col("page") >= 1) & F.col("part").between(0, PARTS_PER_PAGE - 1))
    parts = parts.withColumn("idx", (F.col("page") - 1) * PARTS_PER_PAGE + F.col("part"))
    same_page = (Window.partitionBy(*FEED_KEYS, "page").orderBy("part")
                 .rowsBetween(Window.unboundedPreceding, -1))
    prev = F.last("lead_eff", ignorenulls=True).over(same_page)
    repeat = F.coalesce(F.col("lead_eff") == prev, F.lit(False))
    feed = Window.partitionBy(*FEED_KEYS)
    ordered = Window.partitionBy(*FEED_KEYS).orderBy("idx")
    parts = (parts.withColumn("bad", (F.col("n_cards") == 0) | repeat)
             .withColumn("rn", F.row_number().over(ordered) - 1))
    parts = (parts.withColumn("gap_at", F.coalesce(F.min(F.when(F.col("idx") != F.col("rn"), F.col("rn"))).over(feed),
                                                   F.count("*").over(feed)))
             .withColumn("bad_at", F.min(F.when(F.col("bad"), F.col("idx"))).over(feed)))
    stop = F.least(F.col("gap_at"), F.coalesce(F.col("bad_at"), F.col("gap_at")))
    ended = F.coalesce(F.col("bad_at") < F.col("gap_at"), F.lit(False))
    return (parts.where(F.col("idx") < stop)
            .select(*FEED_KEYS, "page", "part", "capture_id", ended.alias("ended")))


def feed_status(captures: DataFrame, post_dump: DataFrame, parts: DataFrame | None = None,
                kept: DataFrame | None = None) -> DataFrame:
    """Per feed: whether its walk ended, including feeds whose walk kept no part."""
    parts = feed_parts(captures, post_dump) if parts is None else parts
    kept = feed_cutoff(captures, post_dump, parts) if kept is None else kept
    parts = parts.where(F.col("page") >= 1)
    ended = kept.groupBy(*FEED_KEYS).agg(F.max("ended").alias("ended"))
    feeds = parts.select(*FEED_KEYS, "uid").distinct()
    # A feed whose first part is empty keeps no part but did end.
    first_empty = (parts.where((F.col("page") == 1) & (F.col("part") == 0) & (F.col("n_cards") == 0))
                   .select(*FEED_KEYS).withColumn("first_empty", F.lit(True)))
    out = feeds.join(ended, FEED_KEYS, "left").join(first_empty, FEED_KEYS, "left")
    return out.select(*FEED_KEYS, "uid", F.coalesce("ended", "first_empty", F.lit(False)).alias("ended"))


def window_cards(cards: DataFrame, start: str, end: str) -> DataFrame:
    check_window(start, end)
    return cards.where((F.col("start_time") == start) & (F.col("end_time") == end))


def new_posts(captures: DataFrame, post_dump: DataFrame, start: str, end: str) -> DataFrame:
    """Unpinned cards of the window's feeds whose post is not stored for that account and window."""
    s, e = check_window(start, end)
    cards = drop_pinned_cards(feed_card_rows(feeds_of_window(captures, start, end)))
    stored = (stored_posts(post_dump)
              .where(F.to_date("created_at").between(F.lit(s), F.lit(e)) & F.col("mid").isNotNull())
              .select("uid", "mid"))
    fresh = cards.select("capture_id", "position", "uid", "mid").join(stored, ["uid", "mid"], "left_anti")
    return fresh.select("capture_id", "position", "uid", "mid")


# ---------------------------------------------------------------------------------------------
# DuckDB SQL stating what the long-text and card queries return.

_FIRST_GOOD_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url, request_body
                                            ORDER BY attempt, fetched_at, capture_id) AS rn
               FROM captures WHERE status = 200 AND body IS NOT NULL) WHERE rn = 1
"""
_PATH = "regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)', 1)"
_QS = "regexp_extract(url, '^[^?#]*\\?([^#]*)', 1)"


def _param(key: str) -> str:
    return f"CASE WHEN regexp_matches({_QS}, '(^|&){key}=') THEN regexp_extract({_QS}, '(^|&){key}=([^&]*)', 2) END"


_STRIP = ("CASE WHEN {x} IS NOT NULL THEN concat(array_to_string(regexp_extract_all({x}, 'alt=\"(.*?)\"', 1), ''), "
          "regexp_replace(replace(regexp_replace({x}, '<[^>]*>', '', 'g'), '☞', '<'), '<[^>]*>', '', 'g')) END")

LONGTEXT_SQL = f"""
WITH fg AS ({_FIRST_GOOD_SQL}),
pages AS (
  SELECT {_param('mid')} AS mid, attempt, fetched_at, capture_id, coalesce(json_valid(body), false) AS parses,
         CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.data.html')) = 'VARCHAR'
              THEN json_extract_string(body, '$.data.html') END AS html
  FROM fg WHERE regexp_matches({_PATH}, '^/p/aj/mblog/getlongtext$')),
lt AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY attempt, fetched_at, capture_id) AS k
                      FROM pages WHERE mid IS NOT NULL) WHERE k = 1),
texts AS (SELECT mid, html, nullif({_STRIP.format(x="replace(replace(html, ' ', ''), '\\r\\n', '')")}, '') AS content
          FROM lt WHERE html IS NOT NULL)
"""

STRIP_MARKUP_SQL = LONGTEXT_SQL + f"SELECT mid, {_STRIP.format(x='html')} AS text FROM lt WHERE parses"
POST_BODIES_SQL = LONGTEXT_SQL + "SELECT mid, content FROM texts"
POST_TOPICS_SQL = LONGTEXT_SQL + """
SELECT mid, CASE WHEN len(regexp_extract_all(content, '(#.*?#)', 1)) > 0
                 THEN regexp_extract_all(content, '(#.*?#)', 1) END AS content_topics
FROM texts
"""
POST_LINKS_SQL = LONGTEXT_SQL + """
SELECT mid, CASE WHEN len(regexp_extract_all(html, '<a\\b[^>]*?\\bhref="([^"]*)"[^>]*><i\\b', 1)) > 0
                 THEN list_transform(regexp_extract_all(html, '<a\\b[^>]*?\\bhref="([^"]*)"[^>]*><i\\b', 1),
                                     lambda x: replace(x, '\\/', '/')) END AS urls
FROM texts
"""

FEED_CARDS_SQL = f"""
WITH fg AS ({_FIRST_GOOD_SQL}),
pages AS (
  SELECT capture_id,
         CASE WHEN regexp_matches({_PATH}, '^/p/[^/]+/home$') THEN regexp_extract({_PATH}, '^/p/([^/]+)/', 1)
              ELSE {_param('id')} END AS page_id,
         {_param('start_time')} AS start_time, {_param('end_time')} AS end_time,
         try_cast({_param('page')} AS INTEGER) AS page,
         CASE WHEN regexp_matches({_PATH}, '^/p/[^/]+/home$') THEN 0
              ELSE try_cast({_param('pagebar')} AS INTEGER) + 1 END AS part,
         regexp_extract_all(body, '<div action-data=\\\\"cur_visible=0\\\\"   (.*?)<div node-type=\\\\"feed_list_repeat\\\\"', 1, 's') AS cards
  FROM fg WHERE regexp_matches({_PATH}, '^/p/[^/]+/home$') OR regexp_matches({_PATH}, '^/p/aj/v6/mblog/mbloglist$'))
SELECT capture_id, page_id, start_time, end_time, page, part, CAST(position AS INTEGER) AS position, card
FROM (SELECT *, unnest(cards) AS card, unnest(range(len(cards))) AS position FROM pages)
"""

DROP_PINNED_CARDS_SQL = f"""
SELECT capture_id, position, regexp_extract(card, 'mid=\\\\"(.*?)\\\\"', 1, 's') AS mid
FROM ({FEED_CARDS_SQL})
WHERE NOT contains(card, 'feedtype=\\"top\\"') AND regexp_matches(card, 'mid=\\\\"(.*?)\\\\"', 's')
"""


def _first_sql(text: str, pattern: str, group: int = 1) -> str:
    return f"CASE WHEN regexp_matches({text}, '{pattern}', 's') THEN regexp_extract({text}, '{pattern}', {group}, 's') END"


def _unescape_sql(x: str) -> str:
    wrapped = f"'[\"' || {x} || '\"]'"
    return f"CASE WHEN {x} IS NULL THEN NULL WHEN json_valid({wrapped}) THEN json_extract_string({wrapped}, '$[0]') ELSE {x} END"


def _count_sql(c: str) -> str:
    t = f"regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\+$', '')"
    num = "(\\d+(\\.\\d*)?|\\.\\d+)"
    unit = (f"CAST(trunc(CAST(regexp_extract({t}, '^{num}', 1) AS DOUBLE) * "
            f"CASE right({t}, 1) WHEN '千' THEN 1000 WHEN '万' THEN 10000 ELSE 100000000 END) AS BIGINT)")
    return (f"CASE WHEN {t} = '' THEN 0 WHEN regexp_full_match({t}, '\\d+') THEN try_cast({t} AS BIGINT) "
            f"WHEN regexp_full_match({t}, '{num}') THEN CAST(round(CAST({t} AS DECIMAL(38,10)), 0) AS BIGINT) "
            f"WHEN regexp_full_match({t}, '{num}[千万亿]') THEN {unit} END")


_COUNT_EM_SQL = '<em\\b[^>]*>(\\d+(?:\\.\\d+)?[千万亿]?\\+?)<\\\\/em>'


def _segment_sql(start: str, end: str | None) -> str:
    seg = (_first_sql("card", start + "(.*?)" + end) if end else _first_sql("card", start + "(.*)$"))
    return f"coalesce({_count_sql(_first_sql(seg, _COUNT_EM_SQL))}, 0)"


_CARD_FIELDS_SQL = f"""
SELECT capture_id, position, page_id,
  {_first_sql('card', 'mid=\\\\"(.*?)\\\\"')} AS mid,
  try_cast(CASE WHEN regexp_full_match(page_id, '\\d{{7,}}') THEN substr(page_id, 7) END AS BIGINT) AS uid,
  {_unescape_sql(_first_sql('card', 'nick-name=\\\\"(.*?)\\\\"'))} AS screen_name,
  CASE WHEN regexp_full_match(ts, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}') THEN try_strptime(ts, '%Y-%m-%d %H:%M') END AS created_at,
  {_unescape_sql(_first_sql('card', 'app_source.*?>(.*?)<\\\\/a>'))} AS app_source,
  list_transform(regexp_extract_all(card, '<img\\b[^>]*?\\bsrc=\\\\"(.*?)\\\\"', 1, 's'),
                 lambda x: replace(x, '\\/', '/')) AS pics,
  {_segment_sql('node-type=\\\\"forward_btn_text\\\\"', 'comment_btn_text')} AS forward_count,
  {_segment_sql('node-type=\\\\"comment_btn_text\\\\"', 'like_status')} AS comment_count,
  {_segment_sql('node-type=\\\\"like_status\\\\"', None)} AS like_count
FROM (SELECT *, {_first_sql('card', 'WB_from S_txt2.*?title=\\\\"(.*?)\\\\"')} AS ts FROM ({FEED_CARDS_SQL}))
"""

POST_HEADERS_SQL = f"""
SELECT capture_id, position, mid, uid, screen_name, created_at, app_source FROM ({_CARD_FIELDS_SQL})
"""
POST_PICTURES_SQL = f"""
SELECT capture_id, position, CASE WHEN len(pics) >= 2 THEN pics[2:] END AS pictures FROM ({_CARD_FIELDS_SQL})
"""
POST_ENGAGEMENT_SQL = f"""
SELECT capture_id, position, forward_count, comment_count, like_count FROM ({_CARD_FIELDS_SQL})
"""
UNESCAPE_TEXT_SQL = f"""
SELECT DISTINCT raw, {_unescape_sql('raw')} AS text
FROM (SELECT unnest(regexp_extract_all(card, 'nick-name=\\\\"(.*?)\\\\"', 1, 's')) AS raw FROM ({FEED_CARDS_SQL}))
"""

NEW_POSTS_SQL = f"""
WITH cards AS (
  SELECT d.capture_id, d.position, d.mid,
         try_cast(CASE WHEN regexp_full_match(f.page_id, '\\d{{7,}}') THEN substr(f.page_id, 7) END AS BIGINT) AS uid
  FROM ({DROP_PINNED_CARDS_SQL}) d JOIN ({FEED_CARDS_SQL}) f USING (capture_id, position)
  WHERE f.start_time = '${{start}}' AND f.end_time = '${{end}}'),
stored AS (
  SELECT trim(mid) AS mid,
         CASE WHEN regexp_full_match(trim(uid), '-?\\d+') THEN try_cast(trim(uid) AS BIGINT) END AS uid
  FROM post_dump
  WHERE trim(mid) IS NOT NULL
    AND CAST(CASE WHEN regexp_full_match("date", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}(:\\d{{2}})?')
             THEN try_strptime("date", ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS DATE)
        BETWEEN DATE '${{start}}' AND DATE '${{end}}')
SELECT capture_id, position, uid, mid FROM cards c
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.uid = c.uid AND s.mid = c.mid)
"""

OK_LONGTEXT_MIDS_SQL = f"""
SELECT DISTINCT {_param('mid')} AS mid FROM captures
WHERE regexp_matches({_PATH}, '^/p/aj/mblog/getlongtext$') AND status = 200 AND body IS NOT NULL
  AND json_valid(body) AND json_type(json_extract(body, '$.data.html')) = 'VARCHAR'
"""


def assemble_posts_sql(card_filter: str = "true") -> str:
    """DuckDB SQL for assembled posts over the cards that pass ``card_filter`` (SQL on ``cf``)."""
    return LONGTEXT_SQL + f""",
cf AS (
  SELECT f.*, c.fetched_at, contains(k.card, 'feedtype=\\"top\\"') AS pinned
  FROM ({_CARD_FIELDS_SQL}) f JOIN ({FEED_CARDS_SQL}) k USING (capture_id, position)
  JOIN (SELECT DISTINCT ON (capture_id) capture_id, fetched_at FROM captures) c USING (capture_id)),
chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY fetched_at, capture_id, position) AS r
                 FROM cf WHERE NOT pinned AND mid IS NOT NULL AND ({card_filter})) WHERE r = 1),
ok_mids AS ({OK_LONGTEXT_MIDS_SQL}),
enriched AS (
  SELECT mid, content,
         CASE WHEN len(regexp_extract_all(content, '(#.*?#)', 1)) > 0 THEN regexp_extract_all(content, '(#.*?#)', 1) END
           AS content_topics,
         CASE WHEN len(regexp_extract_all(html, '<a\\b[^>]*?\\bhref="([^"]*)"[^>]*><i\\b', 1)) > 0
              THEN list_transform(regexp_extract_all(html, '<a\\b[^>]*?\\bhref="([^"]*)"[^>]*><i\\b', 1),
                                  lambda x: replace(x, '\\/', '/')) END AS urls
  FROM texts)
SELECT c.mid, c.uid, c.screen_name, c.created_at, c.app_source,
       CASE WHEN len(c.pics) >= 2 THEN c.pics[2:] END AS pictures, e.content, e.content_topics, e.urls,
       c.forward_count, c.comment_count, c.like_count
FROM chosen c LEFT JOIN enriched e USING (mid)
WHERE c.created_at IS NOT NULL AND c.mid IN (SELECT mid FROM ok_mids)
"""


ASSEMBLE_POSTS_SQL = assemble_posts_sql()

FEED_PARTS_LANDED_SQL = f"""
SELECT CASE WHEN regexp_matches({_PATH}, '^/p/[^/]+/home$') THEN regexp_extract({_PATH}, '^/p/([^/]+)/', 1)
            ELSE {_param('id')} END AS page_id,
       {_param('start_time')} AS start_time, {_param('end_time')} AS end_time,
       try_cast({_param('page')} AS INTEGER) AS page,
       CASE WHEN regexp_matches({_PATH}, '^/p/[^/]+/home$') THEN 0
            ELSE try_cast({_param('pagebar')} AS INTEGER) + 1 END AS part
FROM captures WHERE status = 200 AND body IS NOT NULL
  AND (regexp_matches({_PATH}, '^/p/[^/]+/home$') OR regexp_matches({_PATH}, '^/p/aj/v6/mblog/mbloglist$'))
"""

FEED_CUTOFF_SQL = f"""
WITH fg AS ({_FIRST_GOOD_SQL}),
pages AS (
  SELECT capture_id, attempt, fetched_at,
         CASE WHEN regexp_matches({_PATH}, '^/p/[^/]+/home$') THEN regexp_extract({_PATH}, '^/p/([^/]+)/', 1)
              ELSE {_param('id')} END AS page_id,
         {_param('start_time')} AS start_time, {_param('end_time')} AS end_time,
         try_cast({_param('page')} AS INTEGER) AS page,
         CASE WHEN regexp_matches({_PATH}, '^/p/[^/]+/home$') THEN 0
              ELSE try_cast({_param('pagebar')} AS INTEGER) + 1 END AS part,
         regexp_extract_all(body, '<div action-data=\\\\"cur_visible=0\\\\"   (.*?)<div node-type=\\\\"feed_list_repeat\\\\"', 1, 's') AS cards
  FROM fg WHERE regexp_matches({_PATH}, '^/p/[^/]+/home$') OR regexp_matches({_PATH}, '^/p/aj/v6/mblog/mbloglist$')),
parts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_id, start_time, end_time, page, part
                                              ORDER BY attempt, fetched_at, capture_id) AS k FROM pages)
  WHERE k = 1),
leads AS (
  SELECT *, len(cards) AS n_cards,
         CASE WHEN len(cards) > 0 THEN {_first_sql('cards[1]', 'mid=\\\\"(.*?)\\\\"')} END AS lead_mid,
         coalesce(contains(cards[1], 'feedtype=\\"top\\"'), false) AS lead_pinned,
         try_cast(CASE WHEN regexp_full_match(page_id, '\\d{{7,}}') THEN substr(page_id, 7) END AS BIGINT) AS uid
  FROM parts),
stored AS (
  SELECT trim(mid) AS mid,
         CASE WHEN regexp_full_match(trim(uid), '-?\\d+') THEN try_cast(trim(uid) AS BIGINT) END AS uid,
         CAST(CASE WHEN regexp_full_match("date", '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}(:\\d{{2}})?')
              THEN try_strptime("date", ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS DATE) AS day
  FROM post_dump),
eff AS (
  SELECT l.*, CASE WHEN NOT l.lead_pinned AND l.lead_mid IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM stored s WHERE s.uid = l.uid AND s.mid = l.lead_mid
                  AND s.day BETWEEN try_cast(l.start_time AS DATE) AND try_cast(l.end_time AS DATE))
              THEN l.lead_mid END AS lead_eff,
         (l.page - 1) * 3 + l.part AS idx
  FROM leads l WHERE l.page >= 1 AND l.part BETWEEN 0 AND 2),
walk AS (
  SELECT *, (n_cards = 0) OR coalesce(lead_eff = last_value(lead_eff IGNORE NULLS) OVER (
              PARTITION BY page_id, start_time, end_time, page ORDER BY part
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS bad,
         row_number() OVER (PARTITION BY page_id, start_time, end_time ORDER BY idx) - 1 AS rn
  FROM eff),
stops AS (
  SELECT *, coalesce(min(CASE WHEN idx <> rn THEN rn END) OVER f, count(*) OVER f) AS gap_at,
         min(CASE WHEN bad THEN idx END) OVER f AS bad_at
  FROM walk WINDOW f AS (PARTITION BY page_id, start_time, end_time))
SELECT page_id, start_time, end_time, page, part, capture_id, coalesce(bad_at < gap_at, false) AS ended
FROM stops WHERE idx < least(gap_at, coalesce(bad_at, gap_at))
"""
