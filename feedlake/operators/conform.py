"""Applying a stored table's declared types, required columns and text lengths.

Instead of letting one bad value abort a load, every row is kept with the list of reasons it
breaks the declared schema; accepted rows have an empty list. The check is a single projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import parse_minute_or_second


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # string, bigint, int, double, boolean, date, timestamp, list
    required: bool = False
    length: int | None = None


# Declared columns of the stored tables, in column order (lengths are character limits).
POSTS = [
    Field("mid", "string", True, 50), Field("uid", "bigint", True),
    Field("screen_name", "string", True, 120), Field("created_at", "timestamp", True),
    Field("app_source", "string", False, 200), Field("pictures", "list", False, 2000),
    Field("content", "string", False, 3000), Field("content_topics", "list", False, 1500),
    Field("urls", "list", False, 2000), Field("forward_count", "bigint"),
    Field("comment_count", "bigint"), Field("like_count", "bigint"),
]
PROFILES = [
    Field("uid", "bigint", True), Field("screen_name", "string", True, 120),
    Field("authentication_grade", "string", False, 20), Field("industry_category", "string", False, 400),
    Field("sex", "string", False, 20), Field("location", "string", False, 50),
    Field("sexual_orientation", "string", False, 50), Field("marriage", "string", False, 50),
    Field("birthday", "string", False, 50), Field("blood_type", "string", False, 20),
    Field("blog", "string", False, 200), Field("style_domain", "string", False, 200),
    Field("intro", "string", False, 400), Field("regist_time", "date"),
    Field("ip_region", "string", False, 50), Field("authentication", "string", False, 400),
    Field("company", "string", False, 400), Field("university", "string", False, 400),
    Field("tags", "list", False, 400), Field("follower_num", "bigint"), Field("fans_num", "bigint"),
    Field("post_num", "bigint"), Field("growth_value", "bigint"), Field("vip_rank", "int"),
]
EDGES = [
    Field("friendship", "string", True, 20), Field("uid", "bigint", True), Field("id", "bigint", True),
    Field("idstr", "string", True, 50), Field("name", "string", True, 120),
    Field("gender", "string", False, 20), Field("location", "string", False, 50),
    Field("province", "int"), Field("city", "int"), Field("description", "string", False, 400),
    Field("created_at", "string", False, 200), Field("followers_count", "bigint"),
    Field("followers_count_str", "string", False, 50), Field("friends_count", "int"),
    Field("statuses_count", "int"), Field("favourites_count", "int"),
    Field("bi_followers_count", "int"), Field("verified", "boolean"), Field("verified_type", "int"),
    Field("verified_reason", "string", False, 400), Field("mbrank", "int"),
    Field("status_total_cnt", "int"),
]
COMMENTS = [
    Field("mid", "string", True, 50), Field("comment_id", "string", True, 50),
    Field("created_at", "timestamp", True), Field("floor_number", "int", True),
    Field("content", "string", False, 3000), Field("source", "string", False, 200),
    Field("comment_badge", "string", False, 50), Field("reply_count", "int"),
    Field("like_count", "int"), Field("uid", "bigint", True),
    Field("screen_name", "string", True, 120), Field("home_url", "string", False, 200),
    Field("gender", "string", False, 20), Field("weibo_count", "int"), Field("verified", "boolean"),
    Field("verified_type", "int"), Field("verified_type_ext", "int"),
    Field("verified_reason", "string", False, 400), Field("description", "string", False, 400),
    Field("mbtype", "int"), Field("urank", "int"), Field("mbrank", "int"),
    Field("followers_count", "int"), Field("fans_count", "int"),
]
SCHEMAS = {"posts": POSTS, "profiles": PROFILES, "edges": EDGES, "comments": COMMENTS}


def _typed(c: Column, f: Field) -> Column:
    if f.kind == "string":
        return c.cast("string")
    if f.kind == "timestamp":
        return parse_minute_or_second(c.cast("string"))
    if f.kind == "date":
        text = c.cast("string")
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    if f.kind == "list":
        return F.split(c.cast("string"), ",")
    if f.kind == "boolean":
        # Legacy flags arrive as 1/0 with -1 for missing; text flags as True/False.
        text = F.lower(F.trim(c.cast("string")))
        return (F.when(text.isin("1", "true"), F.lit(True)).when(text.isin("0", "false"), F.lit(False)))
    return F.trim(c.cast("string")).try_cast(f.kind)


def _is_missing_flag(c: Column, f: Field) -> Column:
    """A boolean column's -1 means 'unknown', not a type error."""
    return (F.trim(c.cast("string")) == "-1") if f.kind == "boolean" else F.lit(False)


def conform(df: DataFrame, fields: list[Field], keep: list[str] | None = None) -> DataFrame:
    """Typed columns plus ``reasons``: 'COL:null', 'COL:type' and 'COL:length', in column order.

    A column that fails is NULL in the output; lists are measured by their joined text.
    """
    typed, reasons = {}, []
    for f in fields:
        raw = F.col(f.name) if f.name in df.columns else F.lit(None).cast("string")
        value = _typed(raw, f)
        bad_type = raw.isNotNull() & value.isNull() & ~_is_missing_flag(raw, f)
        too_long = (F.char_length(raw.cast("string")) > f.length) if f.length else F.lit(False)
        if f.required:
            reasons.append(F.when(raw.isNull(), F.lit(f"{f.name}:null")))
        reasons.append(F.when(bad_type, F.lit(f"{f.name}:type")))
        reasons.append(F.when(raw.isNotNull() & ~bad_type & too_long, F.lit(f"{f.name}:length")))
        typed[f.name] = F.when(~F.coalesce(too_long, F.lit(False)), value)
    extra = [F.col(k) for k in (keep or [])]
    return df.select(*[v.alias(k) for k, v in typed.items()], *extra,
                     F.array_compact(F.array(*reasons)).alias("reasons"))


def accepted(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.size("reasons") == 0).drop("reasons")


def rejected(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.size("reasons") > 0)


def write_apart(conformed: DataFrame, path: str) -> DataFrame:
    """Write accepted rows below ``path/accepted=true`` and rejected ones below ``path/accepted=false``.

    Both are written in one pass. Returns all rows, read back.
    """
    conformed.withColumn("accepted", F.size("reasons") == 0).write.partitionBy("accepted").parquet(path)
    return conformed.sparkSession.read.schema(conformed.schema).parquet(path).drop("accepted")


def conform_sql(source_sql: str, fields: list[Field], keep: list[str], absent: tuple = ()) -> str:
    """DuckDB SQL applying the declared columns to ``source_sql`` rows, with the reasons list.

    Columns named in ``absent`` are missing from the source and read as NULL.
    """
    cols, reasons = [], []
    if absent:
        nulls = ", ".join(f"CAST(NULL AS VARCHAR) AS {c}" for c in absent)
        source_sql = f"SELECT *, {nulls} FROM ({source_sql})"
    for f in fields:
        raw = f"CAST({f.name} AS VARCHAR)"
        if f.kind == "string":
            value = raw
        elif f.kind == "timestamp":
            value = (f"CASE WHEN regexp_full_match({raw}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}(:\\d{{2}})?') "
                     f"THEN try_strptime({raw}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END")
        elif f.kind == "list":
            value = f"string_split({raw}, ',')"
        elif f.kind == "date":
            value = (f"CASE WHEN regexp_full_match({raw}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
                     f"THEN CAST(try_strptime({raw}, '%Y-%m-%d') AS DATE) END")
        elif f.kind == "boolean":
            value = (f"CASE WHEN lower(trim({raw})) IN ('1', 'true') THEN true "
                     f"WHEN lower(trim({raw})) IN ('0', 'false') THEN false END")
        else:
            value = f"try_cast(trim({raw}) AS {'BIGINT' if f.kind == 'bigint' else f.kind.upper()})"
        unknown = f" AND trim({raw}) <> '-1'" if f.kind == "boolean" else ""
        bad = f"({f.name} IS NOT NULL AND ({value}) IS NULL{unknown})"
        long = f"(length({raw}) > {f.length})" if f.length else "false"
        if f.required:
            reasons.append(f"CASE WHEN {f.name} IS NULL THEN '{f.name}:null' END")
        reasons.append(f"CASE WHEN {bad} THEN '{f.name}:type' END")
        reasons.append(f"CASE WHEN {f.name} IS NOT NULL AND NOT {bad} AND {long} THEN '{f.name}:length' END")
        cols.append(f"CASE WHEN NOT coalesce({long}, false) THEN {value} END AS {f.name}")
    reason_list = f"list_filter([{', '.join(reasons)}], lambda r: r IS NOT NULL)"
    return f"SELECT {', '.join(cols)}, {', '.join(keep)}, {reason_list} AS reasons FROM ({source_sql})"
