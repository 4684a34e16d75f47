"""One clean data set from many stored snapshots: the current row of every account, edge, post, comment and reply."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.text import clean_id

# What tells the items of each target apart.
ITEM_IDS = {
    "profiles": ["uid"],
    "edges": ["friendship", "uid", "id"],
    "posts": ["mid"],
    "comments": ["mid", "comment_id"],
    "replies": ["first_comment_id", "comment_id"],
}
COUNTS = ["read", "unusable", "items", "orphans"]


def _key(ids: list[str]) -> Column:
    """The cleaned ids of a row; NULL if one of them is missing."""
    cleaned = [F.nullif(clean_id(F.col(c).cast("string")), F.lit("")) for c in ids]
    return F.when(reduce(Column.__and__, [c.isNotNull() for c in cleaned]), F.array(*cleaned))


def current_rows(rows: DataFrame, ids: list[str]) -> DataFrame:
    """The latest whole row of each item. Rows are combined where they are read, before any shuffle."""
    dated = F.struct("spider_time") if "spider_time" in rows.columns else F.struct(F.lit(0))
    latest = rows.withColumn("_key", _key(ids)).where("_key IS NOT NULL").groupBy("_key").agg(
        F.max_by(F.struct(*rows.columns), dated).alias("row"))
    return latest.select("row.*")


def _with_parent(snapshots: dict[str, DataFrame], current: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per target, the keys of the items whose parent is an item; accounts have none."""
    def keys(rows: DataFrame, item: list[str], parent: list[str]) -> DataFrame:
        return rows.select(_key(item).alias("key"), _key(parent).alias("parent")).where("key IS NOT NULL").distinct()

    def known(target: str, ids: list[str]) -> DataFrame:
        return current[target].select(_key(ids).alias("parent")).distinct()

    accounts = known("profiles", ["uid"])
    return {
        "edges": keys(current["edges"], ITEM_IDS["edges"], ["uid"]).join(accounts, "parent", "left_semi"),
        # A post may name its author in one snapshot only.
        "posts": keys(snapshots["posts"], ITEM_IDS["posts"], ["uid"]).join(accounts, "parent", "left_semi"),
        "comments": keys(current["comments"], ITEM_IDS["comments"], ["mid"])
        .join(known("posts", ["mid"]), "parent", "left_semi"),
        "replies": keys(current["replies"], ITEM_IDS["replies"], ["first_comment_id"])
        .join(known("comments", ["comment_id"]), "parent", "left_semi"),
    }


def current_dataset(snapshots: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the current rows of each target below ``path`` and report how the input was used.

    Items without their parent (an edge or post without the account's profile, a comment without its post, a
    reply without its comment) are counted as orphans and stay in the data set.
    """
    current = {}
    for target, ids in ITEM_IDS.items():
        rows = current_rows(snapshots[target], ids)
        rows.write.mode("errorifexists").parquet(f"{path}/{target}")
        current[target] = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/{target}")
    parents = _with_parent(snapshots, current)
    spark = current["profiles"].sparkSession
    parts = [spark.createDataFrame([(target, 0, 0, 0, 0) for target in ITEM_IDS],
                                   "target string, read long, unusable long, items long, orphans long")]

    def add(target: str, rows: DataFrame, **counts: Column) -> None:
        values = [counts.get(c, F.lit(0)).cast("long").alias(c) for c in COUNTS]
        parts.append(rows.agg(*values).select(F.lit(target).alias("target"), *COUNTS))

    for target, ids in ITEM_IDS.items():
        add(target, snapshots[target], read=F.count("*"), unusable=F.count_if(_key(ids).isNull()))
        if target in parents:
            add(target, current[target], items=F.count("*"), orphans=F.count("*"))
            add(target, parents[target].select("key").distinct(), orphans=-F.count("*"))
        else:
            add(target, current[target], items=F.count("*"))
    total = reduce(DataFrame.unionByName, parts).groupBy("target").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return total.select("target", "read", "unusable", (F.col("read") - F.col("unusable") - F.col("items")).alias("repeats"),
                        "items", "orphans")


def current_dataset_sql(profiles: str, edges: str, posts: str, comments: str) -> str:
    """DuckDB SQL stating the report; the arguments give the cleaned snapshots."""
    def clean(c: str) -> str:
        return f"nullif(trim(split_part(trim(CAST({c} AS VARCHAR)), '.', 1)), '')"

    sources = {"profiles": profiles, "edges": edges, "posts": posts, "comments": comments, "replies": "SELECT * FROM reply_store"}
    parent = {"profiles": "'-'", "edges": clean("uid"), "posts": clean("uid"), "comments": clean("mid"),
              "replies": clean("first_comment_id")}
    keyed = ", ".join(
        f"{t} AS (SELECT {' || chr(1) || '.join(map(clean, ids))} AS k, {clean(ids[-1])} AS own, {parent[t]} AS up FROM ({sources[t]}))"
        for t, ids in ITEM_IDS.items())
    above = {"edges": "profiles", "posts": "profiles", "comments": "posts", "replies": "comments"}
    reports = []
    for t in ITEM_IDS:
        held = f"count(DISTINCT k) FILTER (up IN (SELECT own FROM {above[t]} WHERE k IS NOT NULL))" if t in above else "count(DISTINCT k)"
        reports.append(f"SELECT '{t}' AS target, count(*) AS read, count(*) - count(k) AS unusable, count(k) - count(DISTINCT k) AS repeats, "
                       f"count(DISTINCT k) AS items, count(DISTINCT k) - {held} AS orphans FROM {t}")
    return f"WITH {keyed} " + " UNION ALL ".join(reports)
