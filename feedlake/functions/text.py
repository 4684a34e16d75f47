"""Column expressions shared by the extraction and cleaning jobs.

Every function here takes and returns ``pyspark.sql.Column`` objects built from built-in Spark
functions, so they stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# The literal four characters backslash, r, backslash, n that escaped pages use for a line break.
ESCAPED_CRLF = "\\r\\n"
# The literal two characters backslash, t.
ESCAPED_TAB = "\\t"
# The literal two characters backslash, slash.
ESCAPED_SLASH = "\\/"

# Unit suffixes of displayed counts and their multipliers (thousand, ten thousand, hundred million).
COUNT_UNITS = {"千": 1000, "万": 10000, "亿": 100000000}

# English month abbreviations as API times write them, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Tag pattern: from '<' to the next '>' (at least one character between them, across lines).
TAG_PATTERN = r"<[^>]*>"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match(c: Column | str, pattern: str, group: int = 1) -> Column:
    """The given group of the first match of ``pattern``; NULL when nothing matches."""
    c = col_of(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def all_matches(c: Column | str, pattern: str, group: int = 1) -> Column:
    """Every match of ``pattern`` (the given group), left to right, as an array."""
    return F.regexp_extract_all(col_of(c), F.lit(pattern), group)


def null_if_empty(arr: Column) -> Column:
    """An empty array becomes NULL."""
    return F.when(F.size(arr) > 0, arr)


_JSON_END = "end of the text"


def whole_json(c: Column | str) -> Column:
    """A text parsed as JSON, to be read with :func:`is_whole` and :func:`json_field` only.

    The parser stops after the first value, whatever follows. The text is therefore parsed as the first
    element of an array whose second one is a mark: any other text around the value moves the mark away.
    """
    return F.try_parse_json(F.concat(F.lit("["), col_of(c), F.lit(f', "{_JSON_END}"]')))


def is_whole(parsed: Column | str) -> Column:
    """Whether the text was one JSON value and nothing else."""
    return F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == _JSON_END, F.lit(False))


def json_field(parsed: Column | str, path: str, kind: str) -> Column:
    return F.try_variant_get(parsed, f"$[0].{path}", kind)


def unescape_slashes(c: Column | str) -> Column:
    return F.replace(col_of(c), F.lit(ESCAPED_SLASH), F.lit("/"))


def trim_ws(c: Column | str) -> Column:
    """Remove surrounding ASCII white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


# ---------------------------------------------------------------------------------------------
# Markup


def strip_markup(c: Column | str) -> Column:
    """Plain text of a markup fragment.

    All ``alt="..."`` values are concatenated and put in front; tags are removed; the pointing-hand
    sign becomes ``<``; tags are removed again. Entities, script text and spaces stay.
    """
    c = col_of(c)
    alts = F.array_join(all_matches(c, r'(?d)alt="(.*?)"'), "")
    once = F.regexp_replace(c, TAG_PATTERN, "")
    twice = F.regexp_replace(F.replace(once, F.lit("☞"), F.lit("<")), TAG_PATTERN, "")
    return F.concat(alts, twice)


def squeeze(c: Column | str) -> Column:
    """Remove ASCII spaces, then literal ``\\r\\n`` sequences."""
    return F.replace(F.replace(col_of(c), F.lit(" "), F.lit("")), F.lit(ESCAPED_CRLF), F.lit(""))


def squeeze_keep_spaces(c: Column | str) -> Column:
    """Remove literal ``\\r\\n`` sequences only (used for locations)."""
    return F.replace(col_of(c), F.lit(ESCAPED_CRLF), F.lit(""))


def squeeze_industry(c: Column | str) -> Column:
    """As :func:`squeeze`, and also remove literal ``\\t``."""
    return F.replace(squeeze(c), F.lit(ESCAPED_TAB), F.lit(""))


def squeeze_link(c: Column | str) -> Column:
    """As :func:`squeeze`, with ``\\/`` turned into ``/``."""
    return unescape_slashes(squeeze(c))


def unescape_text(c: Column | str) -> Column:
    """Decode JSON-style backslash escapes; a value with an invalid escape is returned unchanged.

    The value is wrapped as a one-element JSON string array and decoded by the JSON reader, so
    no code is ever evaluated.
    """
    c = col_of(c)
    values = F.from_json(F.concat(F.lit('["'), c, F.lit('"]')), "array<string>")
    # A bare quote in the text can end the string early and make several elements of it.
    decoded = F.when(F.size(values) == 1, F.get(values, 0))
    return F.when(c.isNotNull(), F.coalesce(decoded, c))


_ENTITY = r"&(?:#\d{1,7}|#[xX][0-9a-fA-F]{1,6}|[0-9A-Za-z]{1,32});"


def decode_entities(c: Column | str) -> Column:
    """Decode decimal, hexadecimal and all named HTML character references, each once.

    An unknown reference stays as it is.
    """
    c = col_of(c)
    names = F.from_json(F.lit(json.dumps({f"&{name}": char for name, char in html5.items()})),
                        "map<string,string>")

    def decoded(piece: Column) -> Column:
        digits = F.regexp_extract(piece, r"^&#(?:[xX])?([0-9a-fA-F]+);", 1)
        code = F.when(piece.rlike("^&#[xX]"), digits).otherwise(F.conv(digits, 10, 16))
        char = F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")
        return (F.when(~piece.rlike("^" + _ENTITY), piece)
                .when(piece.startswith("&#"), char)
                .otherwise(F.coalesce(F.try_element_at(names, piece), piece)))

    pieces = F.regexp_extract_all(c, F.lit(_ENTITY + r"|[^&]++|&"), 0)
    return F.when(c.contains("&"), F.array_join(F.transform(pieces, decoded), "")).otherwise(c)


# ---------------------------------------------------------------------------------------------
# Counts

_UNIT_SUFFIX = "(" + "|".join(COUNT_UNITS) + ")"
_NUM = r"(\d+(?:\.\d*)?|\.\d+)"


def _unit_multiplier(unit: Column) -> Column:
    expr = None
    for name, mult in COUNT_UNITS.items():
        expr = (F.when(unit == name, F.lit(float(mult))) if expr is None
                else expr.when(unit == name, F.lit(float(mult))))
    return expr


def normalize_counts(c: Column | str) -> Column:
    """Displayed count text to a whole number, live-page rules.

    White space around the text is ignored and one trailing ``+`` is allowed. ``''`` gives 0,
    digits their value, a plain decimal the nearest whole number (halves away from zero), a number
    with a unit is multiplied in double precision and truncated. Anything else gives NULL.
    """
    t = F.regexp_replace(trim_ws(c), r"\+$", "")
    unit_re = "^" + _NUM + _UNIT_SUFFIX + r"\z"
    unit_value = (F.regexp_extract(t, unit_re, 1).try_cast("double")
                  * _unit_multiplier(F.regexp_extract(t, unit_re, 2)))
    return (F.when(t == "", F.lit(0).cast("bigint"))
            .when(t.rlike(r"^\d+\z"), t.try_cast("bigint"))
            .when(t.rlike("^" + _NUM + r"\z"), F.round(t.try_cast("decimal(38,10)"), 0).try_cast("bigint"))
            .when(t.rlike(unit_re), unit_value.try_cast("bigint")))


def normalize_counts_legacy(c: Column | str) -> Column:
    """Count text of legacy dumps to a whole number.

    NULL, ``''``, ``nan`` (any case) and unreadable text give -1; ``True``/``False`` give 1/0;
    decimals truncate toward zero; unit suffixes multiply in double precision and truncate.
    """
    t = F.regexp_replace(trim_ws(c), r"\+$", "")
    unit_re = "^" + _NUM + _UNIT_SUFFIX + r"\z"
    unit_value = (F.regexp_extract(t, unit_re, 1).try_cast("double")
                  * _unit_multiplier(F.regexp_extract(t, unit_re, 2)))
    value = (F.when(t == "True", F.lit(1).cast("bigint"))
             .when(t == "False", F.lit(0).cast("bigint"))
             .when(t.rlike(r"^-?\d+\z"), t.try_cast("bigint"))
             .when(t.rlike(r"^-?(\d+\.\d*|\.\d+)\z"), t.try_cast("decimal(38,10)").try_cast("bigint"))
             .when(t.rlike(unit_re), unit_value.try_cast("bigint")))
    return F.coalesce(value, F.lit(-1).cast("bigint"))


# ---------------------------------------------------------------------------------------------
# Ids, dates and times


def repair_id(c: Column | str) -> Column:
    """Legacy id text up to (not including) its first '.'."""
    return F.substring_index(col_of(c), ".", 1)


def clean_id(c: Column | str) -> Column:
    """Legacy id as stored-key text: trimmed, then cut at the first '.'."""
    return F.trim(repair_id(F.trim(col_of(c))))


def read_int_id(c: Column | str) -> Column:
    """Trimmed digit text read as a bigint; anything else NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(r"^-?\d+\z"), t.try_cast("bigint"))


def _month_number(name: Column) -> Column:
    expr = None
    for i, m in enumerate(MONTHS, start=1):
        expr = F.when(name == m, F.lit(i)) if expr is None else expr.when(name == m, F.lit(i))
    return expr


def _valid_clock(h: Column, mi: Column, s: Column) -> Column:
    return (h <= 23) & (mi <= 59) & (s <= 59)


def wallclock(date_text: Column, h: Column, mi: Column, s: Column) -> Column:
    """Timestamp without zone from a yyyy-MM-dd date text and clock parts; NULL if impossible."""
    d = F.try_to_date(date_text, "yyyy-MM-dd")
    return F.when(d.isNotNull() & _valid_clock(h, mi, s),
                  F.try_make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), h, mi, s))


def normalize_api_time(c: Column | str) -> Column:
    """API time text ``'Fri Jan 24 00:19:02 +0800 2020'`` to a wall-clock timestamp.

    The offset is discarded, not applied; the weekday is not checked. One regex validates the
    shape; the parts are then cut with plain splits.
    """
    c = col_of(c)
    p = r"^\S+ [A-Z][a-z]{2} \d{1,2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}\z"
    parts = F.split(c, " ")
    clock = F.split(F.get(parts, 3), ":")
    month = _month_number(F.get(parts, 1))
    day = F.get(parts, 2).try_cast("int")
    year = F.get(parts, 5).try_cast("int")
    h, mi, s = (F.get(clock, i).try_cast("int") for i in range(3))
    valid = c.rlike(p) & month.isNotNull() & _valid_clock(h, mi, s)
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, h, mi, s))


def parse_minute_or_second(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` or ``yyyy-MM-dd HH:mm:ss`` text to a wall-clock timestamp, else NULL."""
    c = col_of(c)
    p = r"^(\d{4}-\d{2}-\d{2}) (\d{2}):(\d{2})(?::(\d{2}))?\z"
    secs = F.regexp_extract(c, p, 4)
    s = F.when(secs == "", F.lit(0)).otherwise(secs.try_cast("int"))
    return F.when(c.rlike(p), wallclock(F.regexp_extract(c, p, 1),
                                        F.regexp_extract(c, p, 2).try_cast("int"),
                                        F.regexp_extract(c, p, 3).try_cast("int"), s))


def parse_minute(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm`` text to a wall-clock timestamp with seconds 0, else NULL."""
    c = col_of(c)
    return F.when(col_of(c).rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}\z"), parse_minute_or_second(c))


def is_strict_timestamp(c: Column | str) -> Column:
    """True when the text is a zero-padded, real ``yyyy-MM-dd HH:mm:ss``; NULL input stays NULL."""
    c = col_of(c)
    p = r"^(\d{4}-\d{2}-\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
    parsed = wallclock(F.regexp_extract(c, p, 1), F.regexp_extract(c, p, 2).try_cast("int"),
                       F.regexp_extract(c, p, 3).try_cast("int"),
                       F.regexp_extract(c, p, 4).try_cast("int"))
    return F.when(c.isNotNull(), c.rlike(p) & parsed.isNotNull())


def period_key(date_text: Column | str, period_type: Column | str) -> Column:
    """Ranking date to period key: week ``yyyy-M-d`` to ``yyyyMMdd``, month ``yyyy-M`` to ``yyyyMM``."""
    d, p = col_of(date_text), col_of(period_type)
    week = F.date_format(F.when(d.rlike(r"^\d{4}-\d{1,2}-\d{1,2}\z"), F.try_to_date(d, "yyyy-M-d")),
                         "yyyyMMdd")
    month = F.date_format(F.when(d.rlike(r"^\d{4}-\d{1,2}\z"), F.try_to_date(d, "yyyy-M")), "yyyyMM")
    return F.when(p == "week", week).when(p == "month", month)


def snapshot_date(path: Column | str) -> Column:
    """Snapshot date of a dump file: the ``yyyyMMdd`` between the file name's first '-' and first '.'."""
    name = F.substring_index(col_of(path), "/", -1)
    dash = F.instr(name, "-")
    dot = F.instr(name, ".")
    middle = F.when((dash > 0) & (dot > dash), F.substring(name, dash + 1, dot - dash - 1))
    return F.when(middle.rlike(r"^\d{8}\z"), F.try_to_date(middle, "yyyyMMdd"))
