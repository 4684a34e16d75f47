"""Cleaning the older CSV dumps (profiles, fan/following edges, posts, root comments).

Every dump column arrives as text. The cleaners rename, fill, convert counts by the legacy rules
(-1 for missing or junk, booleans as 1/0), drop invalid rows and stamp the snapshot date read from
the dump's file name. All of it is per-row Column work: no shuffle. Columns named in
``keep`` stay beside the cleaned ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import (is_strict_timestamp, normalize_counts_legacy, repair_id,
                                     snapshot_date)

# Profile dump columns by position (the dump's own header names differ).
PROFILE_COLUMNS = ["uid", "authentication_grade", "screen_name", "location", "sex",
                   "sexual_orientation", "marriage", "birthday", "blood_type", "blog",
                   "style_domain", "intro", "regist_time", "ip_region", "authentication",
                   "company", "university", "tags", "growth_value", "vip_rank", "follower_num",
                   "fans_num", "post_num"]
PROFILE_COUNTS = ["growth_value", "vip_rank", "follower_num", "fans_num", "post_num"]
PROFILE_OUTPUT = ["uid", "screen_name", "authentication_grade", "location", "sex",
                  "sexual_orientation", "marriage", "birthday", "blood_type", "blog",
                  "style_domain", "intro", "regist_time", "ip_region", "authentication",
                  "company", "university", "tags", "growth_value", "vip_rank", "follower_num",
                  "fans_num", "post_num", "spider_time"]

# Edge dump: columns converted by the legacy count rules, and columns kept as text.
EDGE_COUNTS = ["followers_count", "friends_count", "statuses_count", "favourites_count",
               "bi_followers_count", "verified", "verified_type", "mbrank", "status_total_cnt"]
EDGE_TEXT = ["id", "idstr", "name", "gender", "location", "province", "city", "description",
             "created_at", "followers_count_str", "verified_reason"]
EDGE_OUTPUT = ["friendship", "uid", "id", "idstr", "name", "gender", "location", "province",
               "city", "description", "created_at", "followers_count", "followers_count_str",
               "friends_count", "statuses_count", "favourites_count", "bi_followers_count",
               "verified", "verified_type", "verified_reason", "mbrank", "status_total_cnt",
               "spider_time"]

POST_COUNTS = ["forward_count", "comment_count", "like_count"]
POST_OUTPUT = ["mid", "uid", "screen_name", "created_at", "app_source", "pictures", "content",
               "content_topics", "urls", "forward_count", "comment_count", "like_count",
               "spider_time"]

COMMENT_COUNTS = ["floor_number", "reply_count", "like_count", "weibo_count", "verified_type",
                  "verified_type_ext", "mbtype", "urank", "mbrank", "followers_count", "fans_count"]
COMMENT_OUTPUT = ["mid", "comment_id", "created_at", "floor_number", "content", "source",
                  "comment_badge", "reply_count", "like_count", "uid", "screen_name", "home_url",
                  "gender", "weibo_count", "verified", "verified_type", "verified_type_ext",
                  "verified_reason", "description", "mbtype", "urank", "mbrank",
                  "followers_count", "fans_count", "spider_time"]


def _blank_nulls(df: DataFrame, columns) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in columns})


def dump_direction(source_file="source_file"):
    """'fans' for fans-* files and 'followers' for followers-* files, from the file name."""
    name = F.substring_index(F.col(source_file), "/", -1)
    return (F.when(name.startswith("fans-"), F.lit("fans"))
            .when(name.startswith("followers-"), F.lit("followers")))


def edge_dump_owner(friendship="friendship"):
    """The owner id column of an edge dump row: followers_id in fans dumps, fans_id otherwise."""
    return F.when(F.col(friendship) == "fans", F.col("followers_id")).otherwise(F.col("fans_id"))


def drop_invalid_uids(profile_dump: DataFrame) -> DataFrame:
    """Profile dump rows whose uid, read by the legacy count rules, is not -1."""
    out = profile_dump.select(normalize_counts_legacy("uid").alias("uid"), "source_file")
    return out.where(F.col("uid") != -1)


def clean_profile_dump(profile_dump: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Positional names, blanks for missing text, legacy counts, invalid ids dropped, date added."""
    positional = profile_dump.toDF(*PROFILE_COLUMNS, "source_file")
    text_cols = [c for c in PROFILE_COLUMNS if c not in PROFILE_COUNTS and c != "uid"]
    out = _blank_nulls(positional, text_cols)
    out = out.withColumns({c: normalize_counts_legacy(c) for c in ["uid"] + PROFILE_COUNTS})
    out = out.where(F.col("uid") != -1).withColumn("spider_time", snapshot_date("source_file"))
    return out.select(*PROFILE_OUTPUT, *keep)


def clean_edge_dump(edge_dump: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Direction from the file name, owner id, legacy counts, invalid ids dropped, date added."""
    out = edge_dump.withColumn("friendship", dump_direction())
    out = out.withColumn("uid", normalize_counts_legacy(edge_dump_owner()))
    out = _blank_nulls(out, EDGE_TEXT)
    out = out.withColumns({c: normalize_counts_legacy(c) for c in EDGE_COUNTS})
    out = out.where(F.col("uid") != -1).withColumn("spider_time", snapshot_date("source_file"))
    return out.select(*EDGE_OUTPUT, *keep)


def clean_post_dump(post_dump: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Link column dropped, author and date renamed, legacy counts, date added. No row filter."""
    out = (post_dump.drop("content_link")
           .withColumnsRenamed({"nick": "screen_name", "date": "created_at"}))
    out = out.withColumns({c: normalize_counts_legacy(c) for c in POST_COUNTS})
    return out.withColumn("spider_time", snapshot_date("source_file")).select(*POST_OUTPUT, *keep)


def clean_comment_dump(comment_dump: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Repaired ids, renames, strict timestamps only, legacy counts, date added."""
    out = (comment_dump.drop("comment_grade")
           .withColumnsRenamed({"nick": "screen_name", "date": "created_at"}))
    text_cols = [c for c in COMMENT_OUTPUT if c not in COMMENT_COUNTS and c != "spider_time"]
    out = _blank_nulls(out, text_cols)
    out = out.withColumn("comment_id", repair_id("comment_id"))
    out = out.where(F.coalesce(is_strict_timestamp("created_at"), F.lit(False)))
    out = out.withColumns({c: normalize_counts_legacy(c) for c in COMMENT_COUNTS})
    return out.withColumn("spider_time", snapshot_date("source_file")).select(*COMMENT_OUTPUT, *keep)


def valid_timestamps(comment_dump: DataFrame) -> DataFrame:
    """Each distinct comment dump date text and whether it is a strict yyyy-MM-dd HH:mm:ss."""
    raw = comment_dump.select(F.col("date").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.withColumn("valid", is_strict_timestamp("raw"))


def stamp_snapshot_date(*dumps: DataFrame) -> DataFrame:
    """Each distinct dump file path with the snapshot date read from its file name."""
    files = None
    for d in dumps:
        part = d.select("source_file")
        files = part if files is None else files.unionByName(part)
    return files.distinct().withColumn("spider_time", snapshot_date("source_file"))


def repair_ids(comment_dump: DataFrame) -> DataFrame:
    """Each distinct mid or comment_id text with the id cut at its first '.'."""
    raw = (comment_dump.select(F.col("mid").alias("raw"))
           .unionByName(comment_dump.select(F.col("comment_id").alias("raw")))
           .where(F.col("raw").isNotNull()).distinct())
    return raw.withColumn("id", repair_id("raw"))


def count_texts(df: DataFrame, columns, keep_null: bool) -> DataFrame:
    """Distinct texts found in the given columns (NULL included when ``keep_null``)."""
    raw = None
    for c in columns:
        part = df.select(F.col(c).alias("raw"))
        raw = part if raw is None else raw.unionByName(part)
    if not keep_null:
        raw = raw.where(F.col("raw").isNotNull())
    return raw.distinct()


# ---------------------------------------------------------------------------------------------
# DuckDB SQL stating what the cleaning queries return.

_NUM_SQL = "(\\d+(\\.\\d*)?|\\.\\d+)"


def _trimmed_sql(c: str) -> str:
    return f"regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\+$', '')"


def _unit_value_sql(t: str) -> str:
    return (f"CAST(trunc(CAST(regexp_extract({t}, '^{_NUM_SQL}', 1) AS DOUBLE) * "
            f"CASE right({t}, 1) WHEN '千' THEN 1000 WHEN '万' THEN 10000 ELSE 100000000 END) AS BIGINT)")


def count_sql(c: str) -> str:
    """SQL for the live-page count rules of one text column."""
    t = _trimmed_sql(c)
    return (f"CASE WHEN {t} = '' THEN 0 "
            f"WHEN regexp_full_match({t}, '\\d+') THEN try_cast({t} AS BIGINT) "
            f"WHEN regexp_full_match({t}, '{_NUM_SQL}') THEN CAST(round(CAST({t} AS DECIMAL(38,10)), 0) AS BIGINT) "
            f"WHEN regexp_full_match({t}, '{_NUM_SQL}[千万亿]') THEN {_unit_value_sql(t)} END")


def legacy_count_sql(c: str) -> str:
    """SQL for the legacy count rules of one text column."""
    t = _trimmed_sql(c)
    return (f"coalesce(CASE WHEN {t} = 'True' THEN 1 WHEN {t} = 'False' THEN 0 "
            f"WHEN regexp_full_match({t}, '-?\\d+') THEN try_cast({t} AS BIGINT) "
            f"WHEN regexp_full_match({t}, '-?(\\d+\\.\\d*|\\.\\d+)') THEN CAST(trunc(CAST({t} AS DECIMAL(38,10))) AS BIGINT) "
            f"WHEN regexp_full_match({t}, '{_NUM_SQL}[千万亿]') THEN {_unit_value_sql(t)} END, -1)")


_SNAPSHOT_NAME = "regexp_extract(source_file, '[^/]*$')"
SNAPSHOT_DATE_SQL = (
    f"CASE WHEN regexp_full_match(substr({_SNAPSHOT_NAME}, strpos({_SNAPSHOT_NAME}, '-') + 1, "
    f"strpos({_SNAPSHOT_NAME}, '.') - strpos({_SNAPSHOT_NAME}, '-') - 1), '\\d{{8}}') "
    f"AND strpos({_SNAPSHOT_NAME}, '-') > 0 AND strpos({_SNAPSHOT_NAME}, '.') > strpos({_SNAPSHOT_NAME}, '-') "
    f"THEN CAST(try_strptime(substr({_SNAPSHOT_NAME}, strpos({_SNAPSHOT_NAME}, '-') + 1, "
    f"strpos({_SNAPSHOT_NAME}, '.') - strpos({_SNAPSHOT_NAME}, '-') - 1), '%Y%m%d') AS DATE) END")

NORMALIZE_COUNTS_SQL = f"""
SELECT raw, {count_sql('raw')} AS value FROM (
  SELECT forward_count AS raw FROM post_dump UNION SELECT comment_count FROM post_dump
  UNION SELECT like_count FROM post_dump) WHERE raw IS NOT NULL
"""

NORMALIZE_COUNTS_LEGACY_SQL = f"""
SELECT raw, {legacy_count_sql('raw')} AS value FROM (
  SELECT growth_value AS raw FROM profile_dump UNION SELECT vip_rank FROM profile_dump
  UNION SELECT _c20 FROM profile_dump UNION SELECT _c21 FROM profile_dump
  UNION SELECT _c22 FROM profile_dump)
"""

VALID_TIMESTAMPS_SQL = """
SELECT DISTINCT "date" AS raw,
  coalesce(regexp_full_match("date", '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
           AND try_strptime("date", '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS valid
FROM comment_dump WHERE "date" IS NOT NULL
"""

REPAIR_IDS_SQL = """
SELECT DISTINCT raw, split_part(raw, '.', 1) AS id
FROM (SELECT mid AS raw FROM comment_dump UNION ALL SELECT comment_id FROM comment_dump)
WHERE raw IS NOT NULL
"""

STAMP_SNAPSHOT_DATE_SQL = f"""
SELECT source_file, {SNAPSHOT_DATE_SQL} AS spider_time FROM (
  SELECT source_file FROM profile_dump UNION SELECT source_file FROM edge_dump
  UNION SELECT source_file FROM post_dump UNION SELECT source_file FROM comment_dump)
"""

DROP_INVALID_UIDS_SQL = f"""
SELECT uid, source_file FROM (SELECT {legacy_count_sql('uid')} AS uid, source_file FROM profile_dump)
WHERE uid <> -1
"""

CLEAN_POST_DUMP_SQL = f"""
SELECT mid, uid, nick AS screen_name, "date" AS created_at, app_source, pictures, content,
       content_topics, urls, {legacy_count_sql('forward_count')} AS forward_count,
       {legacy_count_sql('comment_count')} AS comment_count,
       {legacy_count_sql('like_count')} AS like_count, {SNAPSHOT_DATE_SQL} AS spider_time
FROM post_dump
"""

_TEXT_OR_BLANK = "coalesce({c}, '')"
_STRICT_TS_SQL = ("coalesce(regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
                  "AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)")

CLEAN_PROFILE_DUMP_SQL = f"""
SELECT * FROM (
  SELECT {legacy_count_sql('uid')} AS uid, coalesce(nick, '') AS screen_name,
         {', '.join(f"coalesce({c}, '') AS {c}" for c in ['authentication_grade', 'location', 'sex', 'sexual_orientation', 'marriage', 'birthday', 'blood_type', 'blog', 'style_domain', 'intro', 'regist_time', 'ip_region', 'authentication', 'company', 'university', 'tags'])},
         {legacy_count_sql('growth_value')} AS growth_value, {legacy_count_sql('vip_rank')} AS vip_rank,
         {legacy_count_sql('_c20')} AS follower_num, {legacy_count_sql('_c21')} AS fans_num,
         {legacy_count_sql('_c22')} AS post_num, {SNAPSHOT_DATE_SQL} AS spider_time
  FROM profile_dump)
WHERE uid <> -1
"""

_EDGE_DIRECTION_SQL = ("CASE WHEN starts_with(regexp_extract(source_file, '[^/]*$'), 'fans-') THEN 'fans' "
                       "WHEN starts_with(regexp_extract(source_file, '[^/]*$'), 'followers-') THEN 'followers' END")

CLEAN_EDGE_DUMP_SQL = f"""
SELECT * FROM (
  SELECT {_EDGE_DIRECTION_SQL} AS friendship,
         {legacy_count_sql(f"CASE WHEN ({_EDGE_DIRECTION_SQL}) = 'fans' THEN followers_id ELSE fans_id END")} AS uid,
         {', '.join(f"coalesce({c}, '') AS {c}" for c in ['id', 'idstr', 'name', 'gender', 'location', 'province', 'city', 'description', 'created_at'])},
         {legacy_count_sql('followers_count')} AS followers_count,
         coalesce(followers_count_str, '') AS followers_count_str,
         {', '.join(f"{legacy_count_sql(c)} AS {c}" for c in ['friends_count', 'statuses_count', 'favourites_count', 'bi_followers_count', 'verified', 'verified_type'])},
         coalesce(verified_reason, '') AS verified_reason,
         {legacy_count_sql('mbrank')} AS mbrank, {legacy_count_sql('status_total_cnt')} AS status_total_cnt,
         {SNAPSHOT_DATE_SQL} AS spider_time
  FROM edge_dump)
WHERE uid <> -1
"""

CLEAN_COMMENT_DUMP_SQL = f"""
SELECT coalesce(mid, '') AS mid, split_part(coalesce(comment_id, ''), '.', 1) AS comment_id,
       coalesce("date", '') AS created_at, {legacy_count_sql('floor_number')} AS floor_number,
       coalesce(content, '') AS content, coalesce(source, '') AS source,
       coalesce(comment_badge, '') AS comment_badge, {legacy_count_sql('reply_count')} AS reply_count,
       {legacy_count_sql('like_count')} AS like_count, coalesce(uid, '') AS uid,
       coalesce(nick, '') AS screen_name, coalesce(home_url, '') AS home_url,
       coalesce(gender, '') AS gender, {legacy_count_sql('weibo_count')} AS weibo_count,
       coalesce(verified, '') AS verified, {legacy_count_sql('verified_type')} AS verified_type,
       {legacy_count_sql('verified_type_ext')} AS verified_type_ext,
       coalesce(verified_reason, '') AS verified_reason, coalesce(description, '') AS description,
       {', '.join(f"{legacy_count_sql(c)} AS {c}" for c in ['mbtype', 'urank', 'mbrank', 'followers_count', 'fans_count'])},
       {SNAPSHOT_DATE_SQL} AS spider_time
FROM comment_dump
WHERE {_STRICT_TS_SQL.format(c='coalesce("date", \'\')')}
"""
