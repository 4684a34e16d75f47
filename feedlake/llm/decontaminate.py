"""Benchmark texts found word for word in documents, with suffix arrays over the documents.

Every task sorts the word positions of its documents by the words that follow, a suffix array of
that shard, and binary-searches each benchmark suffix in it. Only positions from where enough
words continue as some benchmark text does can match, so only those enter the array.
A match is a window of consecutive benchmark words; overlapping windows add up to the longest
verbatim match.

Defined results for odd input: null texts and texts without words match nothing; an item shorter
than a window matches as a whole; repeated items and repeated documents are each judged alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.tables import extended, read_table, whole_rows

WINDOW = 13
MIN_HIT_PERCENT = 5
BLOCK_WORDS = 2_000_000
SLICE_BYTES = 4_000_000
PAIR_BITS = 22

# Bytes to words: A-Z in lower case; ASCII other than letters and digits parts words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
                    else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def _pair_slot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.astype(np.uint64)
    return (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - PAIR_BITS)


class BenchmarkBlock:
    """Benchmark items as word numbers, with the windows to look for. Number 0 is any other word."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.numbers: dict[bytes, int] = {}
        self.items = [name for name, _ in items]
        rows, sizes, owners = [], [], []
        self.pairs = np.zeros(1 << PAIR_BITS, dtype=bool)
        for owner, (_, words) in enumerate(items):
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words],
                           dtype=np.int64)
            size = min(window, len(ids))
            self.pairs[_pair_slot(ids[:-1], ids[1:])] = True
            for start in range(len(ids) - size + 1):
                rows.append(np.pad(ids[start:start + size], (0, window - size)))
                sizes.append(size)
                owners.append(owner)
        self.rows = np.array(rows, dtype=np.int64).reshape(-1, window)
        self.sizes, self.owners = np.array(sizes, dtype=np.int64), np.array(owners, dtype=np.int64)
        self.lengths = np.unique(self.sizes)
        self.opens = [np.isin(np.arange(len(self.numbers) + 1), self.rows[self.sizes == n, 0])
                      for n in self.lengths]
        low, high = self.rows.copy(), self.rows.copy()
        for n in self.lengths:
            high[self.sizes == n, n:] = 2 ** 32 - 1
        self.low, self.high = _sortable(low), _sortable(high)

    def matches(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, words, item) of every window of ``ids`` that an item holds."""
        padded = np.concatenate([ids, np.zeros(self.window, dtype=np.int64)])
        follows = self.pairs[_pair_slot(padded[:-1], padded[1:])] & (padded[:-1] > 0)
        run = np.concatenate([[0], np.cumsum(follows)])
        wanted = np.zeros(len(ids), dtype=bool)
        at = np.arange(len(ids))
        for size, opens in zip(self.lengths, self.opens):
            wanted |= opens[ids] & (run[at + size - 1] - run[at] == size - 1)
        starts = np.flatnonzero(wanted)
        windows = padded[starts[:, None] + np.arange(self.window)]
        keys = _sortable(windows)
        order = np.argsort(keys, kind="stable")
        first = np.searchsorted(keys, self.low, "left", sorter=order)
        counts = np.searchsorted(keys, self.high, "right", sorter=order) - first
        found = np.repeat(np.arange(len(counts)), counts)
        inside = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
        return starts[order[first[found] + inside]], self.sizes[found], self.owners[found]


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings of the same order."""
    width = 4 * rows.shape[1]
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{width}").reshape(-1)


def benchmark_blocks(benchmark: DataFrame, item_id: str, text: str,
                     window: int = WINDOW) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of at most ``BLOCK_WORDS`` words (one longer item is a block)."""
    items, words = [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        found = words_of(row[1])
        if not found:
            continue
        if items and words + len(found) > BLOCK_WORDS:
            yield BenchmarkBlock(items, window)
            items, words = [], 0
        items.append((row[0], found))
        words += len(found)
    if items:
        yield BenchmarkBlock(items, window)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                      text: str = "text", item_id: str = "item_id", item_text: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """Per document: its words, the words inside benchmark windows, the items and the matches.

    ``matches`` lists the longest verbatim stretches by first word and word count. Each block of
    the benchmark is a broadcast of bounded size; a larger benchmark makes more blocks, which
    every task goes through in turn.
    """
    spark = docs.sparkSession
    blocks = [spark.sparkContext.broadcast(b)
              for b in benchmark_blocks(benchmark, item_id, item_text, window)]

    def search(texts: list[str | None]) -> list[tuple]:
        words = [words_of(t) for t in texts]
        # A zero after each document keeps windows from crossing into the next one.
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = ends - [len(w) + 1 for w in words]
        hit = np.zeros(int(ends[-1]) + 1, dtype=np.int64)
        items: list[set] = [set() for _ in texts]
        for block in blocks:
            number = block.value.numbers.get
            ids = np.zeros(int(ends[-1]), dtype=np.int64)
            for start, ws in zip(starts, words):
                ids[start:start + len(ws)] = [number(w, 0) for w in ws]
            at, sizes, owners = block.value.matches(ids)
            np.add.at(hit, at, 1)
            np.add.at(hit, at + sizes, -1)
            documents = np.searchsorted(ends, at, "right")
            for d, owner in np.unique(np.stack([documents, owners]), axis=1).T:
                items[d].add(block.value.items[owner])
        covered = np.cumsum(hit) > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[False], covered])))
        firsts, lasts = edges[::2], edges[1::2]
        spans: list[list] = [[] for _ in texts]
        for d, first, last in zip(np.searchsorted(ends, firsts, "right"), firsts, lasts):
            spans[d].append({"word": int(first - starts[d]), "words": int(last - first)})
        return [(len(w), sum(s["words"] for s in found), sorted(i for i in own if i is not None), found)
                for w, own, found in zip(words, items, spans)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for part in text_slices(batch.column("text").to_pylist(), SLICE_BYTES):
                out += search(part)
            columns = list(zip(*out)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()),
                 pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.list_(pa.string())),
                 pa.array(columns[3], pa.list_(pa.struct([("word", pa.int64()), ("words", pa.int64())])))],
                names=["doc_id", "n_words", "n_hit", "items", "matches"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(judge, extended(rows.schema.fields[:1], (
        "n_words long, n_hit long, items array<string>, matches array<struct<word: long, words: long>>")))


def text_slices(texts: list[str | None], size: int) -> Iterator[list[str | None]]:
    """Consecutive runs of texts of about ``size`` characters; a longer text is a run alone."""
    run, chars = [], 0
    for text in texts:
        if run and chars + len(text or "") > size:
            yield run
            run, chars = [], 0
        run.append(text)
        chars += len(text or "")
    if run:
        yield run


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> Column:
    """True where benchmark words make up at least 5 percent of the document."""
    return (F.col(n_hit) > 0) & (100 * F.col(n_hit) >= MIN_HIT_PERCENT * F.col(n_words))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of which benchmark texts make up less than 5 percent."""
    found = benchmark_matches(whole_rows(docs, text), benchmark, doc_id="row")
    return found.where(~contaminated()).select("doc_id.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items in every row of ``documents``."""
    found = benchmark_matches(read_table(spark, folder, "documents"),
                              read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"), "matches")
