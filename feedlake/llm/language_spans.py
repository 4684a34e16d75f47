"""Language of texts, word by word: script ranges, letter trigrams and a Viterbi pass.

The script of a word's letters leaves only the languages written in it. Each remaining language
scores the word by its letter trigrams, and the best path through the languages, which pays a
penalty for every switch, labels the words. A text's language is the one with the most letters.

Profiles are learned from a bounded sample of labelled texts for each language; predictions use
the text alone. Defined results for odd input: a null text or one without letters is ``und`` with
score 0; ties go to the first language by name; with no labelled texts every result is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.decontaminate import text_slices
from feedlake.llm.tables import extended, id_bucket, read_table, whole_rows

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 4000
TRIGRAM_BITS = 16
SWITCH_PENALTY = 12.0
# The share of its letters that a text's main language has at least, unless the text counts as mixed.
MAIN_SHARE = 0.5
SLICE_CHARS = 1_000_000
RUN_CHARS = 2_000_000
SCRIPT_SHARE = 0.01

# Code point ranges of scripts; letters elsewhere count as one further script.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)], "Armenian": [(0x530, 0x58F)], "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)], "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)], "Tamil": [(0xB80, 0xBFF)], "Telugu": [(0xC00, 0xC7F)],
    "Thai": [(0xE00, 0xE7F)], "Georgian": [(0x10A0, 0x10FF)], "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)], "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: the lower-case letter (0 if it is no letter) and the number of its script."""
    letter = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x32000):  # no letters are assigned above
        char = chr(code)
        if char.isalpha():
            letter[code] = ord(char.lower()[0])
    script = np.zeros(0x110000, dtype=np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first:last + 1] = number
    return letter, script


class Words:
    """Words (runs of letters) of several texts with the trigram of each of their letters."""

    def __init__(self, texts: list[str | None]):
        letter, script = _characters()
        sizes = np.array([len(t or "") + 1 for t in texts])
        codes = np.frombuffer("".join((t or "") + "\n" for t in texts).encode("utf-32-le"),
                              dtype=np.uint32)
        lower = letter[codes]
        padded = np.concatenate([[0], lower, [0]]).astype(np.uint32)
        at = np.flatnonzero(lower)
        mixed = (padded[at] * np.uint32(0x9E3779B1) ^ padded[at + 1] * np.uint32(0x85EBCA6B)
                 ^ padded[at + 2] * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
        self.trigrams = mixed >> np.uint32(32 - TRIGRAM_BITS)
        self.codes = padded[at + 1]
        #: Place of each word's first letter among the letters, and its letters.
        self.first = np.flatnonzero(padded[at] == 0)
        self.letters = np.diff(np.append(self.first, len(at)))
        self.scripts = script[codes[at[self.first]]]
        ends = np.cumsum(sizes)
        document = np.searchsorted(ends, at[self.first], "right")
        self.counts = np.bincount(document, minlength=len(texts))
        self.starts = at[self.first] - (ends - sizes)[document]


class Profiles:
    """Trigram log-probabilities and scripts of each language."""

    def __init__(self, trigrams: dict[str, np.ndarray], scripts: dict[str, np.ndarray]):
        self.languages = sorted(trigrams)
        counts = np.stack([trigrams[x] for x in self.languages]) + 0.1
        self.scores = np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)
        share = np.stack([scripts[x] / max(scripts[x].sum(), 1) for x in self.languages]).T
        known = share >= SCRIPT_SHARE
        # A script that no language is written in leaves all of them.
        self.barred = np.where(known | ~known.any(axis=1, keepdims=True), 0, -1e4).astype(np.float32)

    def word_scores(self, words: Words) -> np.ndarray:
        if not len(words.first):
            return np.zeros((0, len(self.languages)), dtype=np.float32)
        return np.add.reduceat(self.scores[words.trigrams], words.first, axis=0) \
            + self.barred[words.scripts]


def best_paths(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Label of each word on its text's best path; ``counts`` are the texts' numbers of words.

    All texts advance together, one word a step, longest first, so that those still running are
    always the first ones.
    """
    order = np.argsort(-counts, kind="stable")
    offsets = (np.cumsum(counts) - counts)[order]
    running = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), "left")
    own = np.arange(scores.shape[1], dtype=np.int16)
    came_from = np.zeros(scores.shape, dtype=np.int16)
    total = np.zeros((len(counts), scores.shape[1]))
    for step, n in enumerate(running):
        at, now = offsets[:n] + step, total[:n]
        best = now.argmax(axis=1)
        switched = now[np.arange(n), best][:, None] - penalty
        stay = now >= switched
        came_from[at] = np.where(stay, own, best[:, None])
        total[:n] = np.where(stay, now, switched) + scores[at]
    labels = np.zeros(len(scores), dtype=np.int16)
    state = total.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        at = offsets[:n] + step
        labels[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return labels


def learn_profiles(docs: DataFrame, text: str = "text", language: str = "lang",
                   key: str = "doc_id", sample: int = SAMPLE_PER_LANGUAGE) -> Profiles | None:
    """Profiles from about ``sample`` whole labelled texts of each language, chosen by key hash.

    The tasks count trigrams; the driver gets one row of counts for each language and task group.
    """
    labelled = docs.where(F.col(language).isNotNull())
    found = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    if not found:
        return None
    shares = F.create_map(*[F.lit(x) for k, n in found.items() for x in (k, min(1.0, sample / n))])
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.where(draw < F.element_at(shares, F.col(language))).select(
        F.col(language).alias("lang"), F.col(text).alias("text"))
    scripts = len(SCRIPTS) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text_ in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words = Words([text_])
                both = totals.setdefault(lang, np.zeros((1 << TRIGRAM_BITS) + scripts, np.int64))
                np.add.at(both, words.trigrams, 1)
                np.add.at(both, (1 << TRIGRAM_BITS) + words.scripts.astype(np.int64), words.letters)
        for lang, both in totals.items():
            slots = np.flatnonzero(both)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slots), pa.string()), pa.array(slots.astype(np.int32)),
                 pa.array(both[slots])], names=["lang", "slot", "n"])

    rows = (chosen.mapInArrow(count, "lang string, slot int, n long").groupBy("lang", "slot")
            .agg(F.sum("n").alias("n")).toPandas())
    counts = {lang: np.zeros((1 << TRIGRAM_BITS) + scripts) for lang in found}
    for lang, part in rows.groupby("lang"):
        counts[lang][part["slot"].to_numpy()] = part["n"].to_numpy()
    return Profiles({k: v[:1 << TRIGRAM_BITS] for k, v in counts.items()},
                    {k: v[1 << TRIGRAM_BITS:] for k, v in counts.items()})


RESULT = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


def identify(texts: list[str | None], profiles: Profiles | None, penalty: float = SWITCH_PENALTY,
             ) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Language, share of letters in it and labelled character spans of each text."""
    runs = [_identify_run(run, profiles, penalty) for run in text_slices(texts, RUN_CHARS)]
    empty = (pa.array([], pa.string()), pa.array([], pa.float64()), pa.array([], SPANS))
    return tuple(pa.concat_arrays(column) for column in zip(*(runs or [empty])))


def _identify_run(texts: list[str | None], profiles: Profiles | None, penalty: float) -> tuple:
    scores, parts = [], []
    for part in text_slices(texts, SLICE_CHARS) if profiles else []:
        words = Words(part)
        scores.append(profiles.word_scores(words))
        # Only what belongs to words stays; the arrays with an entry for each letter go.
        parts.append((words.counts, words.letters, words.starts))
    if not sum(map(len, scores)):
        empty = pa.array([[]] * len(texts), SPANS)
        return pa.array([UNKNOWN] * len(texts)), pa.array([0.0] * len(texts)), empty
    scores = np.concatenate(scores)
    counts, letters, starts = map(np.concatenate, zip(*parts))
    labels = best_paths(scores, counts, penalty)
    document = np.repeat(np.arange(len(counts)), counts)
    languages = np.array([*profiles.languages, UNKNOWN], dtype=object)
    known = len(profiles.languages)
    share = np.bincount(document * known + labels, weights=letters,
                        minlength=len(counts) * known).reshape(-1, known)
    main, every = share.argmax(axis=1), share.sum(axis=1)
    opens = np.flatnonzero((np.diff(document, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
    lasts = np.append(opens[1:], len(labels)) - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(starts[opens].astype(np.int32)),
         pa.array((starts[lasts] + letters[lasts]).astype(np.int32)),
         pa.array(languages[labels[opens]], pa.string())], names=["start", "end", "lang"])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(document[opens], minlength=len(counts)))])
    return (pa.array(languages[np.where(every > 0, main, known)], pa.string()),
            pa.array(share.max(axis=1) / np.maximum(every, 1)),
            pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), spans))


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))


def identify_languages(docs: DataFrame, profiles: Profiles | None, keep: list[str],
                       text: str = "text") -> DataFrame:
    """The ``keep`` columns of every row with ``lang_pred``, ``score`` and ``spans``."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    rows = docs.select(F.col(text).alias("_text"), *keep)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = identify(batch.column("_text").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in keep], *found],
                                             names=[*keep, "lang_pred", "score", "spans"])

    return rows.mapInArrow(label, extended(rows.schema.fields[1:], RESULT))


def keep_identified(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                    wanted: list[str] | None = None) -> DataFrame:
    """The rows whose text is mainly in one of the ``wanted`` languages (all that were learned, unless given).

    The language is the one read from the text, never the value of the ``language`` column. Texts without a
    letter go, and so do mixed ones of which no language has ``MAIN_SHARE`` of the letters.
    """
    profiles = learn_profiles(docs.where(~is_held_out(F.col(key))), text, language, key)
    if profiles is None:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    found = identify_languages(whole_rows(docs, text), profiles, ["row"])
    fits = F.col("lang_pred") != UNKNOWN if wanted is None else F.col("lang_pred").isin(wanted)
    return found.where(fits & (F.col("score") >= MAIN_SHARE)).select("row.*")


def is_held_out(doc_id: Column) -> Column:
    """One document in four is kept out of learning, to measure accuracy on."""
    return id_bucket(doc_id, 4) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every row of ``documents``, learned from those not held out."""
    docs = read_table(spark, folder, "documents")
    profiles = learn_profiles(docs.where(~is_held_out(F.col("doc_id"))))
    found = identify_languages(docs, profiles, ["doc_id"])
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                        "score", "spans")
