"""Toxicity of texts whose words may be disguised, by a noisy-channel decoder and a word scorer.

Writers hide words from filters with digits for letters, stretched letters and split-up spelling.
Each disguised stretch becomes a lattice of the characters it may stand for. The Viterbi path
under a character trigram model picks the likeliest reading, and the restored text is scored.
In split-up spelling each separator is nothing or a word break, and the beginnings of known words
extend the trigrams, which alone cannot tell where words end.

The scorer weighs words and word beginnings by how much more often toxic texts hold them. All
labelled texts count, for the character model, the weights and the curve; while the curve is
fitted, no text counts towards the weights that judge it. Defined results for odd input: null and empty texts get the score of a text without
evidence; repeated texts get equal scores; without labels of both kinds the score is 0.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.decontaminate import text_slices
from feedlake.llm.language_spans import Words
from feedlake.llm.tables import extended, id_bucket, read_table, whole_rows
from feedlake.session import cut_lineage

SLOT_BITS = 22
SLICE_CHARS = 250_000
PREFIXES = (3, 4, 5)
SMOOTHING = 3.0
MIN_WEIGHT = 0.7
RIDGE = 0.1

# Letters that a character may stand for besides itself.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
LETTER = r"[^\W\d_]"
GAP = r"[ .\-_*]"
# One letter or stand-in, with no other beside it.
SINGLE = rf"(?<![^\W_])(?<![@$!|+€])(?:{LETTER}|[0134578@$!|+€9])(?![^\W_]|[@$!|+€])"
# Three or more of them parted by spaces or marks, at least two of them letters.
SPACED = rf"(?<![^\W_])(?=\S{GAP})(?=(?:[\W\d_]{{0,8}}{LETTER}){{2}}){SINGLE}(?:{GAP}{SINGLE}){{2,}}+"
DISGUISED = re.compile(
    # A stand-in before a letter, or a digit after one, within a word; it starts where the word does.
    rf"(?<![\w@$!|+€])(?:{LETTER}++)?(?:[0134578@$!|+€9]++{LETTER}|(?<={LETTER})[0134578])[\w@$!|+€]*+"
    # A letter stretched to three or more.
    rf"|(?<!\w)\w*?({LETTER})\1\1\w*+"
    rf"|(?P<spaced>{SPACED})")
# What a text with a disguised stretch holds, each after what is quick to look for.
STAND_IN = re.compile(r"[0134578@$!|+€9]")
IN_WORD = re.compile(rf"[0134578@$!|+€9]{LETTER}|{LETTER}[0134578]")
TRIPLE = re.compile(r"(\w)\1\1")
STRETCHED = re.compile(rf"({LETTER})\1\1")
PARTED = re.compile(rf"{GAP}\S{GAP}\S(?![^\W_])(?<=(?<![^\W_])\S{GAP}\S{GAP}\S)")
FRAGMENT = re.compile(rf"(?<![^\W_]){LETTER}+(?![^\W_])")
GAPS = frozenset(" .-_*")
MARKS = " .-_*,;:!?\"'()[]{}<>/\n\r\t#$%&|@+=~^"
# One letter several times, parted by separators.
REPEATED = re.compile(rf"((?!{GAP}).)(?:{GAP}\1)+", re.S)
# What a reading costs that keeps a stand-in as it is, or leaves out a mark or one of two equal letters.
UNLIKELY = -4.0
# What a word break costs between single characters, and what leaving one out costs between longer fragments.
BREAK = -1.0
JOIN = -2.0
# A word is known if the labelled texts hold it this often and it is at least one in so many of their words. The
# share keeps the word tree from growing with the texts.
KNOWN_FROM = 3
KNOWN_IN = 4_000_000
# Letter trigrams that are rarer than one in so many say nothing.
TRIGRAM_IN = 100_000_000
# The lattice's state where a word begins: the tree's root and the two characters before.
START = (1, "^^")


class CharacterModel:
    """Trigram model of the letters of words, with ``^`` before and ``$`` after each."""

    # Methods that remember their latest results. Each model has its own memory, which goes when the model does.
    REMEMBERED = {"score": 1 << 16, "restore": 1 << 16, "rejoin": 1 << 12, "opens": 1 << 14}

    def __init__(self, counts: dict[str, int], words: dict[str, int] | None = None):
        pairs: dict[str, int] = defaultdict(int)
        singles: dict[str, int] = defaultdict(int)
        for gram, n in counts.items():
            pairs[gram[:2]] += n
            singles[gram[2]] += n
        total = sum(singles.values()) + 1
        self.single = {c: n / total for c, n in singles.items()}
        self.pairs, self.counts = dict(pairs), counts
        # Known words as a tree: node and character, packed in one number, lead to a node. Each node counts the
        # words through it.
        self.words = frozenset(words or ())
        self.after: dict[int, int] = {}
        self.through = [0, sum((words or {}).values())]
        for word, n in (words or {}).items():
            node = START[0]
            for char in word + "$":
                node = self.after.setdefault(node << 21 | ord(char), len(self.through))
                if node == len(self.through):
                    self.through.append(0)
                self.through[node] += n
        self._remember()

    def _remember(self) -> None:
        for name, size in self.REMEMBERED.items():
            setattr(self, name, lru_cache(maxsize=size)(getattr(self, name)))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in self.REMEMBERED}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._remember()

    def score(self, before: str, char: str) -> float:
        prior = 0.95 * self.single.get(char, 0.0) + 1e-5
        return math.log((self.counts.get(before + char, 0) + 5 * prior) / (self.pairs.get(before, 0) + 5))

    def restore(self, disguised: str) -> str:
        """The likeliest word behind ``disguised``."""
        shown = re.sub(r"[ .\-_*]", "", disguised.lower())
        paths = {"^^": (0.0, "")}
        for run in re.finditer(r"(.)\1*", shown, re.S):
            char, length = run[1], len(run[0])
            readings = [(char, 0.0 if char.isalpha() else UNLIKELY)] + [(c, -0.7) for c in STANDS_FOR.get(char, "")]
            following: dict[str, tuple[float, str]] = {}
            for state, (score, text) in paths.items():
                for letter, cost in readings:
                    for copies in {1, min(length, 2)}:
                        now, ends = score + cost * copies, state
                        for _ in range(copies):
                            now += self.score(ends, letter)
                            ends = ends[1] + letter
                        if ends not in following or now > following[ends][0]:
                            following[ends] = (now, text + letter * copies)
            paths = following
        return max(((s + self.score(state, "$"), text) for state, (s, text) in paths.items()))[1]

    def follow(self, state: tuple[int, str], char: str) -> tuple[tuple[int, str], float]:
        """The state after ``char`` and its score.

        A state is the node of a known word's beginning (0 if there is none) and the last two characters.
        """
        node, last = state
        score, longer = self.score(last, char), 0
        if node:
            longer = self.after.get(node << 21 | ord(char), 0)
            score = math.log((self.through[longer] + 5 * math.exp(score)) / (self.through[node] + 5))
        return (longer, last[1] + char), score

    def begins(self, letters: str, node: int = START[0]) -> int:
        """The node that ``letters`` lead to from ``node``, 0 if no known word goes on like that."""
        after = self.after.get
        for char in letters:
            node = after(node << 21 | ord(char), 0)
            if not node:
                break
        return node

    def opens(self, letters: str) -> int:
        return self.begins(letters)

    def rejoin(self, spaced: str) -> str:
        """The likeliest words behind single characters or longer fragments parted by separators."""
        shown = spaced.lower()
        singles = not re.search(rf"{LETTER}{{2}}", shown)
        joined, parted = (0.0, BREAK) if singles else (JOIN, 0.0)
        spare = {at: 0.0 if len(run[0]) > 3 else UNLIKELY
                 for run in REPEATED.finditer(shown) for at in range(run.start() + 1, run.end())}
        # Per state the best score, and its text as a chain of pieces.
        paths: dict[tuple[int, str], tuple[float, tuple]] = {START: (0.0, ())}
        for at, char in enumerate(shown):
            following: dict[tuple[int, str], tuple[float, tuple]] = {}

            def reach(state: tuple[int, str], score: float, text: tuple) -> None:
                if state not in following or score > following[state][0]:
                    following[state] = (score, text)

            readings = [(char, 0.0 if char.isalpha() else UNLIKELY)] + [(c, -0.7) for c in STANDS_FOR.get(char, "")]
            for state, (score, text) in paths.items():
                if char in GAPS:
                    reach(state, score + joined, text)
                    reach(START, score + self.follow(state, "$")[1] + parted, (text, " "))
                    continue
                if at in spare and state != START:
                    reach(state, score + spare[at], text)
                if not char.isalnum():
                    reach(state, score + UNLIKELY, text)
                for letter, cost in readings:
                    ends, more = self.follow(state, letter)
                    reach(ends, score + cost + more, (text, letter))
            paths = following
        text = max(paths.items(), key=lambda path: path[1][0] + self.follow(path[0], "$")[1])[1][1]
        pieces = []
        while text:
            text, piece = text
            pieces.append(piece)
        found = "".join(reversed(pieces))
        # Three characters may be initials or list marks, and fragments may be rare words: only known words are
        # read from them.
        return found if singles and len(shown) > 5 or self.words.issuperset(found.split(" ")) else spaced

    def may_join(self, stretches: list[str], at: int, word: str) -> bool:
        """Whether the only ``word`` of a stretch may go on from the one before, or be gone on with."""
        shown = stretches[at]
        if shown.endswith(word) and self.begins(word):
            return True
        before = stretches[at - 1] if at and shown.startswith(word) else ""
        if before.isalpha():
            node = self.opens(before)
            return node > 0 and self.begins(word, node) > 0
        return before[-1:].isalnum()

    def mended(self, text: str) -> str:
        """``text`` with words put together again that separators cut into fragments.

        Fragments go to the lattice where one is no known word and, joined, they begin a known one.
        """
        words = self.words
        if not words:
            return text
        # Only fragments in and right before a strange stretch between spaces can begin a word to put together.
        stretches = text.lower().split(" ")
        strange = [(at, bare) for at, word in enumerate(stretches)
                   if word not in words and (bare := word.strip(MARKS)) and bare not in words]
        strange = [at for at, bare in strange if not bare.isalpha() or self.may_join(stretches, at, bare)]
        if not strange:
            return text
        ends = list(accumulate(map(len, text.split(" "))))
        pieces, done = [], 0
        for at in strange:
            # Each stretch before adds a space.
            start, stop = ends[at - 2] + at - 1 if at > 1 else 0, ends[at] + at
            for fragment in FRAGMENT.finditer(text, max(start, done), max(stop, done)):
                begin, end = fragment.span()
                if begin < done or text[end:end + 1] not in GAPS:
                    continue
                following = FRAGMENT.match(text, end + 1)
                first = fragment[0].lower()
                if not following or first in words and following[0].lower() in words:
                    continue
                node = self.opens(first)
                while node and following and (node := self.begins(following[0].lower(), node)):
                    end = following.end()
                    following = FRAGMENT.match(text, end + 1) if text[end:end + 1] in GAPS else None
                if end > fragment.end():
                    pieces += [text[done:begin], self.rejoin(text[begin:end])]
                    done = end
        return "".join([*pieces, text[done:]])

    def restored(self, text: str) -> str:
        """``text`` with each disguised stretch replaced by its likeliest reading."""
        if (STAND_IN.search(text) and IN_WORD.search(text) or TRIPLE.search(text) and STRETCHED.search(text)
                or PARTED.search(text)):
            text = DISGUISED.sub(lambda found: self.rejoin(found[0]) if found["spaced"] else self.restore(found[0]), text)
        return self.mended(text)


def word_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of each word and of its beginnings, as arrays."""
    words = Words(texts)
    document = np.repeat(np.arange(len(texts)), words.counts)
    if not len(words.first):
        return document, np.zeros(0, dtype=np.int64)
    place = np.arange(len(words.codes)) - np.repeat(words.first, words.letters)
    mixed = (words.codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
             ^ (place.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
    documents, slots = [], []
    for size in (0, *PREFIXES):
        long = words.letters > size
        first = words.first[long]
        last = first + (size or words.letters[long])
        hashes = (sums[last] - sums[first] + np.uint64(size)) * np.uint64(0x9FB21C651E98DF25)
        documents.append(document[long])
        slots.append((hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
    return np.concatenate(documents), np.concatenate(slots)


class Scorer:
    """Toxic weight of each feature slot and the logistic curve over a text's evidence."""

    def __init__(self, slots: np.ndarray, weights: np.ndarray):
        self.slots, self.values = slots, weights.astype(np.float32)
        self.curve = np.zeros(3)
        #: The character model that restores texts, as a broadcast variable of its own, so that tasks hold it once.
        self.model: Broadcast | None = None

    @property
    def weights(self) -> np.ndarray:
        if "_weights" not in self.__dict__:
            self._weights = np.zeros(1 << SLOT_BITS, dtype=np.float32)
            self._weights[self.slots] = self.values
        return self._weights

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_weights"} | {"model": None}

    def evidence(self, restored: list[str]) -> np.ndarray:
        """Per text: 1, the strongest feature's weight and all weights against the root of its length."""
        document, slots = word_features(restored)
        weights = self.weights[slots]
        telling = weights > 0
        most, total = np.zeros(len(restored)), np.zeros(len(restored))
        np.maximum.at(most, document[telling], weights[telling])
        np.add.at(total, document[telling], weights[telling])
        # Chance evidence adds up in long texts, about as the root of their length.
        length = np.sqrt(np.bincount(document, minlength=len(restored)) + 1)
        return np.stack([np.ones(len(restored)), most, total / length], axis=1)

    def scores(self, restored: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(restored) @ self.curve, -30, 30)))


def curve_sums(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """What texts add to the loss of ``curve``, to its slope and to its bend, in one row."""
    margin = evidence @ curve
    p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
    bend = (evidence * (weight * p * (1 - p))[:, None]).T @ evidence
    return np.concatenate([[weight @ np.logaddexp(0, (1 - 2 * toxic) * margin)], evidence.T @ (weight * (toxic - p)),
                           bend.ravel()])


def newton_curve(sums: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Logistic regression by Newton steps, each halved until it brings the fit forward.

    ``sums`` gives the :func:`curve_sums` of all texts. A small ridge keeps the curve finite where the
    evidence tells the two kinds apart completely.
    """
    def measured(curve: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        found = sums(curve)
        return (found[0] + 0.5 * RIDGE * curve @ curve, found[1:size + 1] - RIDGE * curve,
                found[size + 1:].reshape(size, size) + RIDGE * np.eye(size))

    curve = np.zeros(size)
    loss, slope, bend = measured(curve)
    for _ in range(100):
        step = np.linalg.solve(bend, slope)
        following = measured(curve + step)
        while following[0] > loss and np.abs(step).max() > 1e-6:
            step = step / 2
            following = measured(curve + step)
        curve, (loss, slope, bend) = curve + step, following
        if np.abs(step).max() <= 1e-6:
            break
    return curve


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The curve over evidence that is at hand as arrays."""
    return newton_curve(lambda curve: curve_sums(evidence, toxic, weight, curve), evidence.shape[1])


def fit_curve_to_table(seen: DataFrame) -> np.ndarray:
    """The curve over a table of ``most``, ``total`` and ``toxic``, of which only sums reach the driver."""
    def sums(curve: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros(1 + len(curve) + len(curve) ** 2)
            for batch in batches:
                most, total, toxic = (batch.column(n).to_numpy() for n in ("most", "total", "toxic"))
                ones = np.ones(len(most))
                found += curve_sums(np.column_stack([ones, most, total]), toxic, ones, curve)
            yield pa.RecordBatch.from_arrays([pa.array([found.tolist()], pa.list_(pa.float64()))], names=["sums"])

        return np.sum([r["sums"] for r in seen.mapInArrow(add, "sums array<double>").collect()], axis=0)

    return newton_curve(sums, 3)


def learn_characters(texts: DataFrame) -> CharacterModel:
    """The character model of all ``texts``: trigrams of the clean ones, known words of both kinds."""
    words = cut_lineage(texts.select("toxic", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
                        .where("word != ''").groupBy("word")
                        .agg(F.count("*").alias("count"), F.count_if(F.col("toxic") == 0).alias("clean")), "words")
    grams = (words.where("clean > 0").select("clean", F.concat(F.lit("^^"), "word", F.lit("$")).alias("w"))
             .select("clean", F.explode(F.transform(F.sequence(F.lit(1), F.length("w") - 2),
                                                    lambda i: F.substring("w", i, F.lit(3)))).alias("gram"))
             .groupBy("gram").agg(F.sum("clean").alias("count")))
    total, letters = words.agg(F.sum("count"), F.sum(F.col("clean") * (F.length("word") + 1))).first()
    known = words.where((F.col("count") >= KNOWN_FROM) & (F.col("count") * KNOWN_IN >= F.lit(total or 0)))
    telling = grams.where(F.col("count") * TRIGRAM_IN >= F.lit(letters or 0))
    return CharacterModel({r["gram"]: r["count"] for r in telling.collect()},
                          {r["word"]: r["count"] for r in known.select("word", "count").collect()})


def learn_scorer(docs: DataFrame, labels: DataFrame) -> Scorer | None:
    """Fit the scorer on all labelled texts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic`` (0 or 1). Texts are restored
    once and written to the shared folder. Features reach the driver only with evidence.
    """
    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    if marked.select("toxic").distinct().count() < 2:
        return None
    # The labels may be too many to send to every task.
    texts = cut_lineage(docs.select("doc_id", "text").join(marked.hint("shuffle_hash"), "doc_id").select("text", "toxic"),
                        "labelled-texts")
    model = docs.sparkSession.sparkContext.broadcast(learn_characters(texts))

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            restored = [model.value.restored(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(restored, pa.string()), batch.column("toxic")],
                                             names=["text", "toxic"])

    texts = cut_lineage(texts.mapInArrow(restore, "text string, toxic int"), "restored-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << SLOT_BITS), dtype=np.int32)
        read = np.zeros(2, dtype=np.int64)
        for batch in batches:
            toxic, done = batch.column("toxic").to_numpy(), 0
            for part in text_slices(batch.column("text").to_pylist(), SLICE_CHARS):
                document, slots = word_features(part)
                # Each text counts a feature once.
                found = np.sort(document << SLOT_BITS | slots)
                found = found[np.diff(found, prepend=-1) > 0]
                document, slots = found >> SLOT_BITS, found & (1 << SLOT_BITS) - 1
                kinds = toxic[done:done + len(part)]
                for kind in (0, 1):
                    np.add.at(totals[kind], slots[kinds[document] == kind], 1)
                read += np.bincount(kinds, minlength=2)
                done += len(part)
        slots = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(slots, -1).astype(np.int32)), pa.array(np.append(totals[0][slots], read[0]).astype(np.int64)),
             pa.array(np.append(totals[1][slots], read[1]).astype(np.int64))], names=["slot", "clean", "toxic"])

    counts = cut_lineage(texts.mapInArrow(count, "slot int, clean long, toxic long").groupBy("slot")
                         .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                         .where("slot = -1 or toxic > 2"), "feature-counts")
    read = counts.where("slot = -1").first()
    if not read or not read["clean"] or not read["toxic"]:
        return None
    ratio = read["toxic"] / read["clean"]
    telling = (F.col("toxic") + SMOOTHING) / (F.col("clean") * ratio + SMOOTHING) > math.exp(MIN_WEIGHT)
    found = counts.where((F.col("slot") >= 0) & telling).toPandas()

    def scorer(own: int | None = None) -> Scorer:
        """A scorer whose weights leave out one text of the kind ``own`` that holds the feature."""
        toxic, clean = found["toxic"] - (own == 1), (found["clean"] - (own == 0)).clip(lower=0)
        return Scorer(found["slot"].to_numpy(), np.log((toxic + SMOOTHING) / (clean * ratio + SMOOTHING)).to_numpy())

    judges = docs.sparkSession.sparkContext.broadcast([scorer(own) for own in (0, 1)])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, judge in enumerate(judges.value):
                own = batch.filter(pc.equal(batch.column("toxic"), kind))
                for part in text_slices(own.column("text").to_pylist(), SLICE_CHARS):
                    _, most, total = judge.evidence(part).T
                    yield pa.RecordBatch.from_arrays([pa.array(most), pa.array(total), pa.array([kind] * len(part), pa.int32())],
                                                     names=["most", "total", "toxic"])

    learned = scorer()
    learned.curve = fit_curve_to_table(cut_lineage(texts.mapInArrow(weigh, "most double, total double, toxic int"),
                                                   "evidence"))
    learned.model = model
    return learned


def score_toxicity(docs: DataFrame, scorer: Scorer | None, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns of every row with the ``score`` of its whole text."""
    shared, model = docs.sparkSession.sparkContext.broadcast(scorer), scorer and scorer.model
    rows = docs.select(F.col(text).alias("_text"), *keep)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0 if model else batch.num_rows)]
            if model:
                found += [shared.value.scores([model.value.restored(t or "") for t in part])
                          for part in text_slices(batch.column("_text").to_pylist(), SLICE_CHARS)]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in keep], pa.array(np.concatenate(found))],
                                             names=[*keep, "toxicity"])

    return rows.mapInArrow(score, extended(rows.schema.fields[1:], "toxicity double"))


def drop_toxic(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """The rows whose text scores below one half, after learning from the labels not held out."""
    learned = ~is_held_out(F.col("doc_id"))
    scorer = learn_scorer(docs.where(learned), labels.where(learned))
    found = score_toxicity(whole_rows(docs, text), scorer, ["row"])
    return found.where("toxicity < 0.5").select("row.*")


def is_held_out(doc_id: Column) -> Column:
    """One document in five is kept out of learning, to measure the scores on."""
    return id_bucket(doc_id, 5) == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from the labels of those not held out."""
    docs = read_table(spark, folder, "documents")
    learned = ~is_held_out(F.col("doc_id"))
    scorer = learn_scorer(docs.where(learned), read_table(spark, folder, "labels").where(learned))
    found = score_toxicity(docs, scorer, ["doc_id"])
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
