"""Near-duplicates by SimHash fingerprints that differ in at most two bits.

1. Every text gets a 64-bit fingerprint: a bit is set when it is set in more than half of the hashes
   of the text's word shingles, repeats included.
2. A fingerprint is cut into segments, and the numbers of set bits in them make it a point on a grid.
   One differing bit moves the point by one step, so the Manhattan distance of two points never
   exceeds the number of differing bits. Each point enters its own cell and all cells one step away;
   two points at distance two or less then share a cell.
3. Cells of two fingerprints are checked exactly. Fuller cells go on to a grid of single bits, where
   all that share a cell differ from it in one bit and from each other in two at most, so tying each
   to the least loses no link. No cell's pairs are ever spelled out, however many near copies it holds.

Equal fingerprints are one node throughout, so copies cost nothing beyond their own row.

Defined results for odd input: a text without words has fingerprint zero and links like any other;
one with fewer words than a shingle is one shingle as a whole; repeated rows share a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.components import connected_components
from feedlake.llm.tables import extended, join_by_hot_key, read_table
from feedlake.session import cut_lineage

HASH_SEED = 42
BLOCK_SHINGLES = 50_000
_LOW_BITS = 0x5555555555555555
_SPACE = 32


def fingerprint(text: bytes, width: int) -> int:
    """The signed 64-bit fingerprint of one text in UTF-8; A-Z count as lower case."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == _SPACE)
    size = min(width, len(words))
    starts = np.concatenate([[0], gaps + 1])[:len(words) - size + 1].tolist()
    ends = np.append(gaps, len(joined))[size - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), BLOCK_SHINGLES):
        block = zip(starts[at:at + BLOCK_SHINGLES], ends[at:at + BLOCK_SHINGLES])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in block], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts))
    return int(bits.view(">i8")[0])


def text_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5) -> DataFrame:
    """(doc_id, print) of every row."""
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("binary").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(value.as_py() or b"", width) for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())],
                                             names=["doc_id", "print"])

    return rows.mapInArrow(describe, extended(rows.schema.fields[:1], "print long"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _steps(moves: list[tuple[int, int, bool]]) -> Column:
    """Moves to next cells as (bits to flip, bits to look at, whether one of those must be set)."""
    return F.array(*[F.struct(F.lit(_signed(flip)).alias("flip"), F.lit(_signed(probe)).alias("probe"),
                              F.lit(needed).alias("needed")) for flip, probe, needed in [(0, 0, False), *moves]])


def pair_counts(bits: Column) -> Column:
    """The number of set bits, 0 to 2, in each of the 32 two-bit segments, packed like the bits."""
    both = bits.bitwiseAND(F.shiftleft(bits, 1)).bitwiseAND(F.lit(_signed(_LOW_BITS << 1)))
    either = bits.bitwiseXOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(_LOW_BITS))
    return both.bitwiseOR(either)


# A count of 0 or 1 changes to the other by its low bit, a count of 1 or 2 by both bits.
PAIR_STEPS = [move for i in range(0, 64, 2)
              for move in ((1 << i, 2 << i, False), (3 << i, 3 << i, True))]
BIT_STEPS = [(1 << i, 0, False) for i in range(64)]


def grid_cells(prints: DataFrame, point: Column, moves: list[tuple[int, int, bool]]) -> DataFrame:
    """(print, cell): every fingerprint in its own cell and in each one a step away."""
    return (prints.select("print", point.alias("point"), F.explode(_steps(moves)).alias("step"))
            .where((F.col("point").bitwiseAND(F.col("step.probe")) != 0) == F.col("step.needed"))
            .select("print", F.col("point").bitwiseXOR(F.col("step.flip")).alias("cell")))


def close_prints(prints: DataFrame) -> DataFrame:
    """Links (a, b) among distinct fingerprints that connect all that differ in at most two bits."""
    cells = grid_cells(prints, pair_counts(F.col("print")), PAIR_STEPS)
    filled = cut_lineage(cells.groupBy("cell").agg(
        F.count("*").alias("held"), F.min("print").alias("a"), F.max("print").alias("b")).where("held > 1"),
        "filled-cells")
    pairs = filled.where((F.col("held") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2))
    crowded = filled.where("held > 2").select("cell")
    again = cut_lineage(cells.join(crowded, "cell", "left_semi").select("print").distinct(), "crowded-prints")
    near = grid_cells(again, F.col("print"), BIT_STEPS)
    least = near.groupBy("cell").agg(F.count("*").alias("held"), F.min("print").alias("b")).where("held > 1")
    ties = near.join(least, "cell").where("print > b").select(F.col("print").alias("a"), "b")
    return pairs.select("a", "b").union(ties).distinct()


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5) -> DataFrame:
    """Per row: ``doc_id``, ``fingerprint`` as 16 hexadecimal digits, and ``component_id``.

    The component is named by the smallest document id that links reach.
    """
    rows = cut_lineage(text_fingerprints(docs, doc_id, text, width), "fingerprints")
    nodes = cut_lineage(rows.groupBy("print").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")),
                        "distinct-prints")
    groups = connected_components(close_prints(nodes.select("print")))
    joined = groups.join(nodes, F.col("node") == F.col("print"))
    named = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = groups.join(named, "component").select(F.col("node").alias("print"), "component_id")
    found = nodes.join(linked, "print", "left").select(
        "print", "copies", F.coalesce("component_id", "least").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return join_by_hot_key(rows, found, "print", "copies").select(
        "doc_id", digits.alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint groups of ``documents`` over three-word shingles."""
    return fingerprint_groups(read_table(spark, folder, "documents"), width=3)
