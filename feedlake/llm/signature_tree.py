"""Texts with nearly equal sets of word n-grams, joined through signature trees.

1. Every text becomes a set of hashed word n-grams. Texts with equal sets are one node from here.
2. Min-hash keys bring together the nodes that may be similar. A pair at the threshold misses all
   common keys with a chance below one in a billion. Nodes that share keys, directly or through
   others, form a block, so every node's text travels once.
3. Within a block the sets are leaves of a tree whose nodes hold the OR of their leaves' token
   bitmaps and the range of their sizes. Two trees are walked together, dropping node pairs whose
   largest possible overlap is too small, or whose leaves are already connected. Every pair that
   is left at the leaves is compared exactly.
4. Blocks larger than a task's share are cut into chunks, and each pair of chunks is one unit of work.

Defined results for odd input: a text without words is linked with nothing; one with fewer words
than an n-gram is a set of its whole word sequence; repeated rows have equal sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.components import connected_components
from feedlake.llm.decontaminate import text_slices
from feedlake.llm.hashed_words import HashedWords, mix
from feedlake.llm.tables import extended, read_table, whole_rows
from feedlake.session import cut_lineage

MISS_CHANCE = 1e-9
SLICE_CHARS = 1_000_000
CHUNK_TOKENS = 2_000_000
FAN_OUT = 8


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles."""
    words = HashedWords(texts)
    ends = np.cumsum(words.counts)
    end = np.repeat(ends, words.counts)
    at = np.arange(len(end))
    padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
    sums = np.zeros(len(end), dtype=np.uint64)
    for i in range(width):
        factor = np.uint64(2 * i + 3) * np.uint64(0x9E3779B97F4A7C15)
        sums += np.where(at + i < end, padded[i:i + len(end)] * factor, np.uint64(0))
    shingles = mix(sums)
    out = []
    for n, stop in zip(words.counts.tolist(), ends.tolist()):
        own = shingles[stop - n:stop - min(n, width) + 1] if n else shingles[:0]
        own = np.sort(own)
        out.append(own[np.diff(own, prepend=~own[:1]) != 0] if n else own)
    return out


class MinHash:
    """Keys of which two sets at the threshold share one almost surely, and others rarely."""

    def __init__(self, percent: int):
        self.percent = percent
        self.rows = 6 if percent >= 90 else 5
        agree = (percent / 100) ** self.rows
        self.bands = math.ceil(math.log(MISS_CHANCE) / math.log(1 - agree))
        rng = np.random.default_rng(17)
        size = self.rows * self.bands
        self.flips = rng.integers(0, 2 ** 32, size, dtype=np.uint32)
        self.factors = rng.integers(0, 2 ** 32, size, dtype=np.uint32) | np.uint32(1)

    def keys(self, tokens: np.ndarray) -> np.ndarray:
        # A smaller set can only be similar to one that equals it.
        if 100 * len(tokens) < self.percent * (len(tokens) + 1):
            return np.zeros(0, dtype=np.int64)
        least = np.full(len(self.flips), 2 ** 32 - 1, dtype=np.uint32)
        short = (tokens >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(short), 2048):
            part = short[start:start + 2048, None] ^ self.flips
            part *= self.factors
            np.minimum(least, part.min(axis=0), out=least)
        bands = least.astype(np.uint64).reshape(self.bands, self.rows)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in bands.T:
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
        return keys.view(np.int64)


class SignatureTree:
    """Sets in leaf order, with OR-combined bitmaps and size ranges on every level above them."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.sizes = np.array([len(s) for s in sets])
        # Twice to four times the mean size, so that all bitmaps together stay near the sets' size.
        bits = 1 << max(6, min(13, int(self.sizes.mean()).bit_length() + 1))
        bitmaps = np.zeros((len(sets), bits // 64), dtype=np.uint64)
        for row, tokens in zip(bitmaps, sets):
            place = tokens & np.uint64(bits - 1)
            np.bitwise_or.at(row, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
        # Tokens beyond one for each set bit; an overlap can exceed the common bits by these.
        spare = self.sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, self.sizes, self.sizes, spare)]
        while len(self.levels[-1][0]) > 1:
            bitmaps, low, high, spare = self.levels[-1]
            starts = np.arange(0, len(bitmaps), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(bitmaps, starts), np.minimum.reduceat(low, starts),
                                np.maximum.reduceat(high, starts), np.maximum.reduceat(spare, starts)))

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether leaves under nodes ``a`` and ``b`` of a level can overlap enough."""
        bitmaps, low, high, spare = self.levels[level]
        common = np.bitwise_count(bitmaps[a] & bitmaps[b]).sum(axis=1, dtype=np.int64)
        most = np.minimum(common + np.minimum(spare[a], spare[b]), np.minimum(high[a], high[b]))
        union = np.maximum(low[a], most) + np.maximum(low[b], most) - most
        return (100 * most >= percent * union) & (most > 0)

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Pairs of linked sets that connect all sets connected by any links."""
        group = np.arange(len(self.sets))
        found = []
        pairs = [(len(self.levels) - 1, 0, 0)]
        while pairs:
            level, a, b = pairs.pop()
            if level == 0:
                if group[a] != group[b] and self._similar(a, b, percent):
                    group[group == group[b]] = group[a]
                    found.append((a, b))
                continue
            span = FAN_OUT ** level
            if (group[a * span] == group[a * span:(a + 1) * span]).all() \
                    and (group[a * span] == group[b * span:(b + 1) * span]).all():
                continue
            below = len(self.levels[level - 1][0])
            left = np.arange(a * FAN_OUT, min((a + 1) * FAN_OUT, below))
            right = np.arange(b * FAN_OUT, min((b + 1) * FAN_OUT, below))
            x, y = (m.ravel() for m in np.meshgrid(left, right, indexing="ij"))
            wanted = (x < y) | ((x == y) & (level > 1))
            x, y = x[wanted], y[wanted]
            open_ = self.may_link(level - 1, x, y, percent)
            # Close pairs come off the stack first: they connect leaves that later pairs then skip.
            order = np.argsort(x[open_] - y[open_], kind="stable")
            pairs += [(level - 1, int(i), int(j)) for i, j in zip(x[open_][order], y[open_][order])]
        return found

    def _similar(self, a: int, b: int, percent: int) -> bool:
        small, large = sorted((self.sets[a], self.sets[b]), key=len)
        place = np.minimum(np.searchsorted(large, small), len(large) - 1)
        common = int((large[place] == small).sum())
        return 100 * common >= percent * (len(small) + len(large) - common)


def link_sets(nodes: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links among ``nodes`` through a signature tree with likely neighbours side by side."""
    order = sorted(range(len(nodes)), key=lambda i: (int(sets[i][0]), len(sets[i]), nodes[i]))
    tree = SignatureTree([sets[i] for i in order])
    return [(nodes[order[a]], nodes[order[b]]) for a, b in tree.links(percent)]


def text_sets(docs: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """One narrow row per document: text hash, set size, the set's node number and its keys."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       F.col(text).alias("text"))
    hasher = MinHash(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for part in text_slices(batch.column("text").to_pylist(), SLICE_CHARS):
                for tokens in shingle_sets(part, width):
                    sizes.append(len(tokens))
                    nodes.append(int(mix(mix(tokens).sum(keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0]))
                    keys.append(hasher.keys(tokens))
            offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(nodes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*keys, np.zeros(0, np.int64)])))],
                names=["doc_id", "text_hash", "n_shingles", "node", "keys"])

    return rows.mapInArrow(describe, extended(
        rows.schema.fields[:1], "text_hash long, n_shingles long, node long, keys array<long>"))


def units_of_work(sized: DataFrame) -> DataFrame:
    """Every node with the units (``bucket``, ``i``, ``j``) that compare it, none above a few chunks.

    ``sized`` has ``node``, ``row``, ``n_shingles`` and ``component``, which becomes the ``block``.
    """
    totals = sized.groupBy("component").agg(F.sum("n_shingles").alias("tokens"))
    tokens = totals.agg(F.sum("tokens")).first()[0] or 0
    chunks = F.ceil(F.col("tokens") / CHUNK_TOKENS).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    # A chunk meets every other chunk of its block once; a single chunk meets itself.
    pairs = F.when(F.col("chunks") == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: c != F.col("own")),
                    lambda c: F.struct(F.least(c, F.col("own")).alias("i"), F.greatest(c, F.col("own")).alias("j"))))
    # Blocks of one chunk share units; of larger ones, each pair of chunks is a unit by itself.
    bucket = F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("component"), F.lit(1 + tokens // CHUNK_TOKENS * 4))) \
        .otherwise(F.col("component"))
    return (sized.join(totals.withColumn("chunks", chunks), "component").withColumn("own", own)
            .select("node", "row", F.col("component").alias("block"), bucket.alias("bucket"), F.explode(pairs).alias("pair"))
            .select("node", "row", "block", "bucket", "pair.i", "pair.j"))


def similar_links(docs: DataFrame, sets: DataFrame, doc_id: str, text: str, width: int,
                  percent: int) -> DataFrame:
    """Links (a, b) between nodes with different, similar sets; enough to connect each group."""
    nodes = cut_lineage(sets.where(F.size("keys") > 0).groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("row"), F.first("n_shingles").alias("n_shingles"),
        F.first("keys").alias("keys")), "set-nodes")
    keyed = nodes.select(F.explode("keys").alias("key"), "node")
    shared = keyed.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")) \
        .where("least < most").select("key", "least")
    blocks = cut_lineage(connected_components(
        keyed.join(shared, "key").where("node > least").select("node", "least")), "set-blocks")

    work = units_of_work(nodes.select("node", "row", "n_shingles").join(blocks, "node"))
    texts = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_hash"), F.col(text).alias("text"))
    ready = texts.join(work, (F.col("_hash") == F.col("row.text_hash")) & F.col("_id").eqNullSafe(F.col("row.doc_id")))

    def link(part: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in part.groupby("block", sort=False):
            block = block.drop_duplicates("node")
            own_sets = [s for run in text_slices(block["text"].tolist(), SLICE_CHARS) for s in shingle_sets(run, width)]
            found += link_sets(block["node"].tolist(), own_sets, percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return (ready.select("bucket", "i", "j", "block", "node", "text")
            .groupBy("bucket", "i", "j").applyInPandas(link, "a long, b long"))


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                     percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles``, ``text_hash`` and ``component_id``.

    Two documents link when their shingle sets have at least ``percent`` percent of their union in
    common; the component is named by the smallest document id that links reach.
    """
    sets = cut_lineage(text_sets(docs, doc_id, text, width, percent), "shingle-sets")
    groups = cut_lineage(connected_components(similar_links(docs, sets, doc_id, text, width, percent)), "set-groups")
    named = (sets.drop("keys").join(groups, "node", "left")
             .withColumn("group", F.coalesce("component", "node")).drop("component", "node"))
    least = named.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return named.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least"))
        .otherwise(F.col("doc_id")).alias("component_id"), "text_hash")


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                           percent: int = 80) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id stays.

    Texts without words have no duplicates and all stay.
    """
    groups = duplicate_groups(docs, doc_id, text, width, percent)
    kept = groups.where("n_shingles > 0").groupBy("component_id").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first")
    rows = whole_rows(docs, text).select("row", F.xxhash64("text").alias("hash"), F.col(f"row.`{doc_id}`").alias("id"))
    same = (F.col("hash") == F.col("first.text_hash")) & F.col("id").eqNullSafe(F.col("first.doc_id"))
    wordless = ~F.coalesce(F.col(f"`{text}`"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return (rows.join(kept, same, "left_semi").dropDuplicates(["id", "hash"]).select("row.*")
            .unionByName(docs.where(wordless)))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share nine tenths of their three-word shingles."""
    return duplicate_groups(read_table(spark, folder, "documents"), width=3, percent=90)
