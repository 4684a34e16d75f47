"""How the tokens of two tokenizers lie over each other, and which pairs of tokens belong together.

Both tokenizers cut the same bytes. Mostly they agree, so the walk over the two lists of token ends keeps
a diagonal: as long as the ends at the current shift are equal, it compares runs of doubling length and
jumps over them. Where a run differs it is halved, down to the one place where the cuts part. There the
shorter side advances until both end together, and the walk goes on with the new shift.

Two tokens are linked where their bytes overlap. Each pair of token ids counts the texts that link it;
with these counts, every text is told how well its links agree with the rest of the corpus.

Defined results for odd input: null and empty texts, and texts that a tokenizer does not give back byte
for byte (it changes some characters), have no tokens; repeated rows count as texts of their own.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedlake.llm.byte_bpe import TreeCodec, read_ranks
from feedlake.llm.decontaminate import text_slices
from feedlake.llm.tables import extended, read_table
from feedlake.session import cut_lineage

SLICE_CHARS = 200_000
LONGEST_PROBE = 4096
# Pairs of token ids with more than one in this many of all links are looked up in a broadcast table.
HOT_PAIRS = 500_000


def aligned_groups(ends_a: list[int], ends_b: list[int]) -> Iterator[tuple[int, int, int, int, bool]]:
    """Cut two lists of token ends into (from_a, to_a, from_b, to_b, one_to_one), in order.

    Where ``one_to_one`` holds, the tokens in the two ranges pair off and each pair is a group; elsewhere
    the ranges are one group. Both lists must end at the same byte.
    """
    at, shift = 0, 0
    while at < len(ends_a):
        start, probe, growing = at, 1, True
        while probe:
            run = ends_a[at:at + probe]
            equal = bool(run) and run == ends_b[at + shift:at + shift + probe]
            growing = growing and equal
            at += len(run) if equal else 0
            probe = min(2 * probe, LONGEST_PROBE) if growing else probe // 2
        if at > start:
            yield start, at, start + shift, at + shift, True
        if at < len(ends_a):
            a, b = at, at + shift
            while ends_a[a] != ends_b[b]:
                if ends_a[a] < ends_b[b]:
                    a += 1
                else:
                    b += 1
            yield at, a + 1, at + shift, b + 1, False
            at, shift = a + 1, b - a


class TokenPairs:
    """Two tokenizers, with the bytes and the decimal name of every token."""

    def __init__(self, byte_ranks: bytes, piece_model: bytes):
        ranks = read_ranks(byte_ranks)
        self.a = TreeCodec(ranks)
        self.b = SentencePieceProcessor(model_proto=piece_model)
        by_rank = {rank: token for token, rank in ranks.items()}
        self.bytes_a = [by_rank.get(i, b"") for i in range(max(by_rank) + 1)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(self.b.id_to_piece(i) for i in range(self.b.get_piece_size()))]
        self.sizes_a, self.sizes_b = list(map(len, self.bytes_a)), list(map(len, self.bytes_b))
        self.names = [str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.openings = [name + "|" for name in self.names]

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """The token ids of each text after a space; none where a tokenizer changes the bytes."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            # Byte-level tokens always give back the bytes.
            same = text and b"".join(map(self.bytes_b.__getitem__, b)) == b" " + text.encode()
            yield (self.a.encode_list(" " + text), b) if same else ([], [])

    def align(self, a: list[int], b: list[int]) -> tuple[int, np.ndarray, str]:
        """The number of groups, the linked id pairs (``a << 32 | b``) and the groups written out."""
        if not a:
            return 0, np.zeros(0, np.int64), ""
        ends_a = list(accumulate(map(self.sizes_a.__getitem__, a)))
        ends_b = list(accumulate(map(self.sizes_b.__getitem__, b)))
        name, opening = self.names.__getitem__, self.openings.__getitem__
        groups, left, right = [], [], []
        for from_a, to_a, from_b, to_b, one_to_one in aligned_groups(ends_a, ends_b):
            if one_to_one:
                groups += map(add, map(opening, a[from_a:to_a]), map(name, b[from_b:to_b]))
                left += a[from_a:to_a]
                right += b[from_b:to_b]
                continue
            groups.append(",".join(map(name, a[from_a:to_a])) + "|" + ",".join(map(name, b[from_b:to_b])))
            i, j = from_a, from_b
            while i < to_a:
                left.append(a[i])
                right.append(b[j])
                end_a, end_b = ends_a[i], ends_b[j]
                i += end_a <= end_b
                j += end_b <= end_a
        links = (np.array(left, dtype=np.int64) << 32) | np.array(right, dtype=np.int64)
        return len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()


@lru_cache(maxsize=1)
def _token_pairs(byte_ranks: bytes, piece_model: bytes) -> TokenPairs:
    return TokenPairs(byte_ranks, piece_model)


def aligned_texts(docs: DataFrame, byte_ranks_path: str, piece_model_path: str, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256``, and its distinct linked
    ``pairs`` of token ids with how ``often`` each occurs.

    The driver reads the two vocabulary files, about 2 MB, and sends them to the workers once.
    """
    with open(byte_ranks_path, "rb") as a, open(piece_model_path, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    counts = "n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, often array<int>"
    schema = extended(rows.schema.fields[:1], counts)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = _token_pairs(*files.value)
        for batch in batches:
            done = 0
            for part in text_slices(batch.column("text").to_pylist(), SLICE_CHARS):
                found = []
                for a, b in coders.encode([t or "" for t in part]):
                    n_groups, links, digest = coders.align(a, b)
                    pairs, often = np.unique(links, return_counts=True)
                    found.append((len(a), len(b), n_groups, digest, pairs, often.astype(np.int32)))
                columns = [pa.array(column, field_type) for column, field_type in
                           zip(zip(*found), [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()),
                                             pa.list_(pa.int32())])]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, len(part)), *columns],
                                                 names=schema.names)
                done += len(part)

    return rows.mapInArrow(align, schema)


def pair_counts(linked: DataFrame) -> DataFrame:
    """(pair, texts, is_best): in how many texts a pair is linked, and whether no other pair of its
    first token is in more."""
    counts = linked.groupBy("pair").agg(F.count("*").alias("texts"))
    first = F.shiftright("pair", 32)
    # One row for each token of the first vocabulary.
    most = counts.groupBy(first.alias("token")).agg(F.max("texts").alias("most"))
    return counts.join(F.broadcast(most), first == F.col("token")).select(
        "pair", "texts", (F.col("texts") == F.col("most")).alias("is_best"))


def token_alignment(docs: DataFrame, byte_ranks_path: str, piece_model_path: str, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, counts of tokens, groups and links, and how common its links are.

    ``n_best`` counts the links that are the most common ones of their first token, ``count_sum`` adds up
    the number of texts that have each link.
    """
    # Rows are told apart by their place in the written table, so that repeated ids do not mix.
    aligned = cut_lineage(aligned_texts(docs, byte_ranks_path, piece_model_path, doc_id, text)
                          .withColumn("place", F.monotonically_increasing_id()), "aligned-texts")
    zipped = F.explode(F.arrays_zip("pairs", "often")).alias("link")
    linked = aligned.select("place", zipped).select("place", F.col("link.pairs").alias("pair"), "link.often")
    counts = cut_lineage(pair_counts(linked), "pair-counts")
    # Fewer than HOT_PAIRS pairs can have more than one in HOT_PAIRS of all links: a broadcast of fixed size.
    hot = F.col("texts") * HOT_PAIRS > F.lit(counts.agg(F.sum("texts")).first()[0] or 0)
    common = F.broadcast(counts.where(hot))
    rare = linked.join(common.select("pair"), "pair", "left_anti").join(counts.where(~hot), "pair")
    sums = [F.sum("often").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("often")).otherwise(0)).alias("n_best"),
            F.sum(F.col("often") * F.col("texts")).alias("count_sum")]
    known = linked.join(common, "pair").groupBy("place").agg(*sums)
    total = known.unionByName(rare.groupBy("place").agg(*sums)).groupBy("place").agg(
        *[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])
    return aligned.drop("pairs", "often").join(total, "place", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, F.lit(0)).alias(c) for c in
                                              ("n_links", "n_best", "count_sum")], "groups_sha256")


def document_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of byte-level and sentence-piece tokens over all ``documents``."""
    path = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment(read_table(spark, folder, "documents"), os.path.join(path, "byte_bpe_50k.tiktoken"),
                           os.path.join(path, "piece_bpe_32k.model"))
