"""Log-probabilities of texts under a log-bilinear neural model and under word counts.

Words fall into classes: the commonest have one each, the others share one by their ending. The
log-bilinear model (A. Mnih and Y. W. Teh, "A fast and simple algorithm for training neural
probabilistic language models", 2012) predicts a word's class from the classes of the words
before it, and counts give the word within its class. Noise-contrastive estimation trains it in
numpy, each task on its own documents from the same start, and the tasks' parameters are averaged.
Scoring normalises over all classes with one matrix product for a batch of words.

Counts cover every training word. The commonest are sent to all tasks in a table of fixed size,
the others are joined. Defined results for odd input: a null or empty text is its end alone;
without training texts the base score is 0 for each word; repeated rows have equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.decontaminate import text_slices
from feedlake.llm.hashed_words import HashedWords
from feedlake.llm.tables import extended, id_bucket, read_table
from feedlake.session import cut_lineage

SLICE_CHARS = 1_000_000
SLOT_BITS = 19
OWN_CLASS = 63
ENDINGS = 64
CLASSES = OWN_CLASS + ENDINGS + 1
END_CLASS = CLASSES - 1
END = np.uint64(0x5DEECE66D)
CONTEXT = 3
DIMENSIONS = 16
NOISE = 32
BATCH = 8192
RATE = 0.05


class Tokens:
    """Word hashes of texts with one end after each text, and each word's class by its ending."""

    def __init__(self, texts: list[str | None]):
        words = HashedWords(texts)
        after = np.cumsum(words.counts)
        self.counts = words.counts + 1
        self.hashes = np.insert(words.hashes, after, END)
        self.endings = np.insert(OWN_CLASS + words.last_two * 40503 % 65521 % ENDINGS, after, END_CLASS)

    def context(self, classes: np.ndarray) -> np.ndarray:
        """The classes of the words before each word; an end stands before the text's first."""
        place = np.arange(len(classes)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        return np.stack([np.where(place >= back, np.roll(classes, back), END_CLASS)
                         for back in range(1, CONTEXT + 1)], axis=1)


class FrequentWords:
    """Counts of the most frequent word of each hash slot, and the words with their own class."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, own: np.ndarray):
        self.keys = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        self.counts = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        slots = self.slots(hashes)
        self.keys[slots], self.counts[slots] = hashes, counts
        self.own = np.sort(own)

    @staticmethod
    def slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of the words that are here, 0 for others."""
        slots = self.slots(hashes)
        return np.where(self.keys[slots] == hashes, self.counts[slots], 0)

    def classes(self, tokens: Tokens) -> np.ndarray:
        if not len(self.own):
            return tokens.endings
        place = np.minimum(np.searchsorted(self.own, tokens.hashes), len(self.own) - 1)
        return np.where(self.own[place] == tokens.hashes, place, tokens.endings)


class BilinearModel:
    """Class given the classes before it: context vectors, weighted by position, times targets."""

    def __init__(self, shares: np.ndarray):
        rng = np.random.default_rng(5)
        size = CLASSES * DIMENSIONS
        self.shares = np.maximum(shares, 1e-7) / np.maximum(shares, 1e-7).sum()
        start = [rng.normal(0, 0.1, 2 * size), np.full(CONTEXT * DIMENSIONS, 1.0), np.log(self.shares)]
        self.set(np.concatenate(start))

    def set(self, values: np.ndarray) -> None:
        self.values = values.astype(np.float32)
        size = CLASSES * DIMENSIONS
        parts = np.split(self.values, [size, 2 * size, 2 * size + CONTEXT * DIMENSIONS])
        self.before, self.target = (p.reshape(CLASSES, DIMENSIONS) for p in parts[:2])
        self.position, self.bias = parts[2].reshape(CONTEXT, DIMENSIONS), parts[3]

    def log_probabilities(self, context: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural logs, normalised over all classes."""
        out = np.empty(len(classes))
        for start in range(0, len(classes), BATCH):
            part = slice(start, start + BATCH)
            logits = np.einsum("bcd,cd->bd", self.before[context[part]], self.position) @ self.target.T
            logits += self.bias
            logits -= logits.max(axis=1, keepdims=True)
            own = logits[np.arange(len(logits)), classes[part]]
            out[part] = own - np.log(np.exp(logits).sum(axis=1))
        return out

    def trainer(self) -> Trainer:
        return Trainer(self)


class Trainer:
    """Noise-contrastive training with steps scaled by each parameter's past gradients."""

    def __init__(self, model: BilinearModel):
        self.model = model
        self.past = np.full(len(model.values), 1e-4, dtype=np.float32)
        self.rng = np.random.default_rng(6)
        self.noise_logs = np.log(NOISE * model.shares).astype(np.float32)

    def learn(self, context: np.ndarray, classes: np.ndarray) -> None:
        for start in range(0, len(classes), BATCH):
            self._step(context[start:start + BATCH], classes[start:start + BATCH])

    def _step(self, context: np.ndarray, classes: np.ndarray) -> None:
        m = self.model
        rows = m.before[context]
        query = np.einsum("bcd,cd->bd", rows, m.position)
        noise = self.rng.choice(CLASSES, NOISE, p=m.shares)
        seen = (query * m.target[classes]).sum(axis=1) + m.bias[classes] - self.noise_logs[classes]
        made = query @ m.target[noise].T + m.bias[noise] - self.noise_logs[noise]
        # How far each real word falls short of "real", and each noise word of "noise".
        real = 1 / (1 + np.exp(np.clip(seen, -30, 30)))
        fake = -1 / (1 + np.exp(np.clip(-made, -30, 30)))
        pull = real[:, None] * m.target[classes] + fake @ m.target[noise]
        target = _sum_by(classes, real[:, None] * query)
        np.add.at(target, noise, fake.T @ query)
        bias = np.bincount(classes, real, CLASSES)
        np.add.at(bias, noise, fake.sum(axis=0))
        before = sum(_sum_by(context[:, c], pull * m.position[c]) for c in range(CONTEXT))
        position = np.einsum("bd,bcd->cd", pull, rows)
        slope = np.concatenate([x.ravel() for x in (before, target, position, bias)]) / len(classes)
        self.past += slope.astype(np.float32) ** 2
        m.values += (RATE * slope / np.sqrt(self.past)).astype(np.float32)


def _sum_by(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of ``rows`` by class."""
    cells = classes[:, None] * DIMENSIONS + np.arange(DIMENSIONS)
    return np.bincount(cells.ravel(), rows.ravel(), CLASSES * DIMENSIONS).reshape(CLASSES, DIMENSIONS)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n) of every distinct word of the ``text`` column, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [Tokens(p) for p in text_slices(batch.column("text").to_pylist(), SLICE_CHARS)]
            if parts:
                hashes = np.concatenate([p.hashes for p in parts])
                words, first, n = np.unique(hashes, return_index=True, return_counts=True)
                endings = np.concatenate([p.endings for p in parts])[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(n)],
                    names=["word", "ending", "n"])

    counted = texts.select("text").mapInArrow(count, "word long, ending int, n long")
    return counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> FrequentWords:
    """At most one word for each of a fixed number of slots reaches the driver."""
    best = F.max(F.struct("n", "word")).alias("best")
    rows = (counts.groupBy(F.shiftrightunsigned("word", 64 - SLOT_BITS).alias("slot")).agg(best)
            .select("best.word", "best.n").toPandas())
    words, n = rows["word"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
    top = np.lexsort((words, -n))
    return FrequentWords(words, n, words[top[words[top] != END][:OWN_CLASS]])


def train_model(texts: DataFrame, frequent: FrequentWords, shares: np.ndarray) -> BilinearModel:
    """One pass over all training words; the driver gets one set of averaged parameters."""
    shared = texts.sparkSession.sparkContext.broadcast((frequent, shares))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = shared.value
        model, seen = BilinearModel(start), 0
        trainer = model.trainer()
        for batch in batches:
            for part in text_slices(batch.column("text").to_pylist(), SLICE_CHARS):
                tokens = Tokens(part)
                classes = known.classes(tokens)
                trainer.learn(tokens.context(classes), classes)
                seen += len(classes)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(model.values), dtype=np.int32)),
                 pa.array(model.values.astype(np.float64) * seen), pa.array(np.full(len(model.values), seen))],
                names=["place", "total", "seen"])

    rows = (texts.select("text").mapInArrow(train, "place int, total double, seen long").groupBy("place")
            .agg((F.sum("total") / F.sum("seen")).alias("value")).toPandas())
    model = BilinearModel(shares)
    values = model.values.copy()
    values[rows["place"].to_numpy()] = rows["value"].to_numpy()
    model.set(values)
    return model


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its words, how many are known, and log10 probabilities by counts and by model."""
    training = training.select(F.col(text).alias("text"))
    counts = cut_lineage(count_words(training), "word-counts")
    frequent = frequent_words(counts)
    own = docs.sparkSession.createDataFrame(
        [(int(w), i) for i, w in enumerate(frequent.own.view(np.int64))], "word long, own int")
    by_class = (counts.join(F.broadcast(own), "word", "left")
                .groupBy(F.coalesce("own", "ending").alias("class"))
                .agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas())
    class_counts, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    class_counts[by_class["class"]], class_words[by_class["class"]] = by_class["n"], by_class["words"]
    total, distinct = int(class_counts.sum()), int(class_words.sum())
    model = train_model(training, frequent, (class_counts + 1) / (total + CLASSES))
    within = np.log10(class_counts + class_words + 1)
    shared = docs.sparkSession.sparkContext.broadcast((frequent, model, within))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, trained, sizes = shared.value
        for batch in batches:
            columns: list[list] = [[] for _ in range(4)]
            rare_words, rare_counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
            for part in text_slices(batch.column("text").to_pylist(), SLICE_CHARS):
                tokens = Tokens(part)
                classes = known.classes(tokens)
                found = known.find(tokens.hashes)
                logs = trained.log_probabilities(tokens.context(classes), classes) / np.log(10) - sizes[classes]
                starts = np.cumsum(tokens.counts) - tokens.counts
                columns[0].append(tokens.counts)
                columns[1].append(np.add.reduceat((found > 0).astype(np.int64), starts))
                columns[2].append(np.add.reduceat(np.log10(found + 1.0), starts))
                columns[3].append(np.add.reduceat(logs, starts))
                rare_words.append(tokens.hashes[found == 0])
                rare_counts.append(tokens.counts - columns[1][-1])
            offsets = np.cumsum(np.concatenate(rare_counts)).astype(np.int32)
            rare = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rare_words).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(np.concatenate(c) if c else []) for c in columns], rare],
                schema=pa.schema([batch.schema.field("doc_id"), ("n_tokens", pa.int64()), ("known", pa.int64()),
                                  ("count_logs", pa.float64()), ("class_logs", pa.float64()),
                                  ("rare", pa.list_(pa.int64()))]))

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    scored = cut_lineage(rows.mapInArrow(
        score, extended(rows.schema.fields[:1], "n_tokens long, known long, count_logs double, "
                                                "class_logs double, rare array<long>"))
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").count()
            .join(counts, "word").groupBy("row").agg(
                F.sum("count").alias("rare_known"),
                F.sum(F.col("count") * F.log10(F.col("n") + 1)).alias("rare_logs")))
    logs = F.col("count_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (logs + F.col("class_logs")).alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """One document in seven is kept out of learning, to measure the scores on."""
    return id_bucket(doc_id, 7) == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every row of ``documents``, learned from those not held out."""
    docs = read_table(spark, folder, "documents")
    found = score_texts(docs, docs.where(~is_held_out(F.col("doc_id"))))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")
