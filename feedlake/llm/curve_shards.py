"""Shards along a Hilbert curve, so that a filter on any of several columns skips most files.

Each dimension is cut into bins holding about equally many rows. The bins are coordinates of a
Hilbert curve, which keeps rows that are near in every dimension near on the curve. Rows are
sorted by their place on the curve and cut into runs of equal row counts, so each shard covers a
small box of the dimensions and its minimum and maximum values prune it.

Defined results for odd input: nulls sort before every value; ties and repeated rows are ordered
by the tie-break columns and then by their place in the input; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from feedlake.llm.tables import read_table
from feedlake.session import cut_lineage

BITS = 6


def text_edges(rows: DataFrame, column: str, bins: int) -> list[str]:
    """Values of a text column, in byte order, that part its rows into at most ``bins`` about equal runs.

    Only distinct values with their counts are sorted, by many tasks, and whole values are compared, so
    texts that begin alike are told apart. At most ``bins`` values reach the driver.
    """
    counted = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    ordered = cut_lineage(counted.repartitionByRange("value").sortWithinPartitions("value")
                          .withColumn("place", F.monotonically_increasing_id()), "values-in-order")
    ordered = ordered.withColumn("block", F.shiftright("place", 33))
    sizes = ordered.groupBy("block").agg(F.sum("n").alias("rows"))
    starts = sizes.select("block", (F.sum("rows").over(Window.orderBy("block")) - F.col("rows")).alias("start"),
                          F.sum("rows").over(Window.partitionBy()).alias("all_rows"))
    before = F.sum("n").over(Window.partitionBy("block").orderBy("place")) - F.col("n") + F.col("start")
    binned = ordered.join(starts, "block").withColumn("bin", F.floor(before * bins / F.col("all_rows")))
    return sorted((r["edge"] for r in binned.groupBy("bin").agg(F.min("value").alias("edge")).collect()), key=str.encode)


def order_code(column: Column, edges: list[str]) -> Column:
    """The number of edges up to a text, so that text can be a dimension; null for null."""
    values = F.array(*[F.lit(e) for e in edges]).cast("array<string>")
    return F.when(column.isNotNull(), F.size(F.filter(values, lambda e: e <= column)))


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of integer points, one row of ``coordinates`` per dimension.

    The transform from coordinates to the curve's transposed index follows J. Skilling,
    "Programming the Hilbert curve" (2004), applied to whole columns at once.
    """
    x = coordinates.astype(np.int64).copy()
    dims = len(x)
    if dims == 1:
        return x[0]
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for d in range(dims):
            set_ = (x[d] & level) != 0
            swap = np.where(set_, 0, (x[0] ^ x[d]) & below)
            x[0] ^= np.where(set_, below, swap)
            x[d] ^= swap
        level >>= 1
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where((x[dims - 1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | ((x[d] >> bit) & 1)
    return index


def with_curve_index(rows: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """Add ``curve_index``. ``dimensions`` are numeric columns; their bin edges are quantiles.

    At most ``2 ** bits - 1`` edges per dimension reach the driver.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = rows.agg(*[F.percentile_approx(d, shares, 10_000).alias(f"d{i}")
                       for i, d in enumerate(dimensions)]).first()
    edges = [np.unique(np.array(e or [], dtype="float64")) for e in found]

    @F.pandas_udf("long")
    def curve_index(columns: pd.DataFrame) -> pd.Series:
        # A null is below every edge, in the first bin with the smallest values.
        bins = [np.searchsorted(e, columns.iloc[:, i].astype("float64").fillna(-np.inf), "right")
                for i, e in enumerate(edges)]
        return pd.Series(hilbert_index(np.stack(bins), bits))

    return rows.withColumn("curve_index", curve_index(F.struct(*dimensions)))


def number_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, the gapless position from 0 in the global order, and ``total``.

    The rows are sorted in ranges by many tasks and written with their position inside each range.
    Only the ranges' sizes, one number for each task, are summed up in order.
    """
    place = F.monotonically_increasing_id()
    ranged = rows.withColumn("input_place", place).repartitionByRange(*order, "input_place")
    ranged = ranged.sortWithinPartitions(*order, "input_place").drop("input_place")
    placed = cut_lineage(ranged.withColumn("place", place), "curve-order")
    block = F.shiftright("place", 33)
    sizes = placed.groupBy(block.alias("block")).agg(F.count("*").alias("rows"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.orderBy("block").rowsBetween(Window.unboundedPreceding,
                                                Window.unboundedFollowing)
    starts = sizes.select("block", (F.sum("rows").over(before) - F.col("rows")).alias("start"),
                          F.sum("rows").over(whole).alias("total"))
    return (placed.withColumn("block", block).join(starts, "block")
            .withColumn("rank", F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1))
            .drop("block", "place", "start"))


def curve_shards(rows: DataFrame, dimensions: list[str], tie_break: list[str], shards: int,
                 bits: int = BITS) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``; shard sizes differ by one row at most.

    Columns of these names are replaced; all others are kept, whatever their names.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("curve_index", "shard", "slot")])
    points = [F.col(f"`{c}`").alias(f"dimension{i}") for i, c in enumerate(dimensions)]
    ties = [F.col(f"`{c}`").alias(f"tie{i}") for i, c in enumerate(tie_break)]
    indexed = with_curve_index(rows.select(kept.alias("row"), *points, *ties), [f"dimension{i}" for i in range(len(points))],
                               bits)
    ranked = number_rows(indexed.drop(*[f"dimension{i}" for i in range(len(points))]),
                         ["curve_index", *[f"tie{i}" for i in range(len(ties))]])
    shard = F.expr(f"(rank * {shards}) div total")
    start = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", shard).withColumn("slot", F.col("rank") - start)
            .select("row.*", "curve_index", F.col("shard").cast("int").alias("shard"), "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in curve order.

    A shard larger than one task's share is split over several files, each a run of the curve.
    """
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Shard of every row of ``documents`` by language, source and size, with a text checksum."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents")
    lang, source = (order_code(F.col(c), text_edges(docs, c, 1 << BITS)) for c in ("lang", "source"))
    rows = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), lang.alias("lang_code"), source.alias("source_code")), "document-sizes")
    placed = curve_shards(rows, ["lang_code", "source_code", "size"], ["text_crc32", "doc_id"],
                          shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"), "curve_index")
