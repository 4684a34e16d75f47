"""Quality rules judged by host: a document goes when it, or most of its host, breaks the rules.

A single document says little about borderline text, but a host whose documents mostly fail is a
poor source as a whole. Failure rates of small hosts are unreliable, so every rate is shrunk
towards the corpus: the beta prior is fitted to the spread of the hosts' own rates, and a host is
judged by its posterior mean. Everything is Column expressions and aggregates.

Defined results for odd input: a null or empty text has no words and fails; a null host gives no
evidence, so its documents are judged by their own text; repeated rows each count and each return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.tables import read_table
from feedlake.session import cut_lineage

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_HOST_FAILURE_RATE = 0.5


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _covered_words(hashes: Column) -> Column:
    """Words inside the windows whose hash occurs twice or more."""

    def repeated(pairs: Column) -> Column:
        return F.filter(pairs, lambda p, i: (F.get(pairs, i - 1)["h"] == p["h"])
                        | (F.get(pairs, i + 1)["h"] == p["h"]))

    def cover(starts: Column) -> Column:
        # Each window adds the words up to the next one's start, eight at most.
        steps = F.transform(starts, lambda s, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1), s + WINDOW) - s))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = _with(pairs, lambda p: F.sort_array(F.transform(repeated(p), lambda x: x["i"])))
    return _with(starts, cover)


def repeated_words(words: Column) -> Column:
    """Words lying in 8-word windows that the text holds twice or more, first ones included.

    Windows are compared by 64-bit hash. Texts without a repeated window, nearly all, are told by
    a distinct count alone and never sorted.
    """
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    count = _with(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0))
                  .otherwise(_covered_words(h)))
    return F.when(F.size(words) >= WINDOW, count).otherwise(F.lit(0))


def text_measures(text: Column) -> Column:
    """Struct of the counts that the rules read, from the whole text."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        _with(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"))).alias("words"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"))


def rule_results(docs: DataFrame, doc_id: str, text: str, host: str) -> DataFrame:
    """One narrow row per document: its host, its counts and whether it breaks the text rules."""
    m = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"),
                    text_measures(F.col(text)).alias("m"))
    rows = m.select("doc_id", "host", "m.words.n_words", "m.words.word_chars", "m.n_symbols",
                    "m.n_dup_lines", "m.words.n_repeat_words")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return rows.withColumn("base_failed", failed)


def host_rates(results: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by the fitted beta prior.

    The prior matches the mean and the between-host spread of a beta-binomial. Only the four sums
    that fit it reach the driver.
    """
    hosts = (results.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count("*").alias("host_docs"),
                  F.sum(F.col("base_failed").cast("long")).alias("host_failures")))
    f, n = F.col("host_failures").cast("double"), F.col("host_docs").cast("double")
    fit = hosts.agg(F.count("*").alias("hosts"), F.sum(n).alias("docs"), F.sum(f).alias("fails"),
                    F.sum(f * f / n).alias("squares")).first()
    alpha, beta = beta_prior(fit["hosts"], fit["docs"] or 0.0, fit["fails"] or 0.0,
                             fit["squares"] or 0.0)
    return hosts.withColumn("host_failure_rate", (f + alpha) / (n + alpha + beta))


def beta_prior(hosts: int, docs: float, fails: float, squares: float) -> tuple[float, float]:
    """Method-of-moments prior; ``squares`` is the sum of failures² / documents over the hosts."""
    if not 0 < fails < docs:
        return (0.5, 0.5) if docs == 0 else (max(fails / docs, 0.01), max(1 - fails / docs, 0.01))
    mean = fails / docs
    spread = squares - 2 * mean * fails + mean * mean * docs
    between = (spread / (mean * (1 - mean)) - hosts) / max(docs - hosts, 1.0)
    between = min(max(between, 1e-4), 0.5)
    strength = 1 / between - 1
    return mean * strength, (1 - mean) * strength


def judge_by_host(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  host: str = "source",
                  max_host_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Per document: its counts, its own verdict, its host's rate and whether it is kept.

    The counts are written once as a narrow table, which both the host aggregate and the join
    read. Hosts are pre-aggregated before the shuffle, and the join can split a host that holds a
    large share of all documents.
    """
    results = cut_lineage(rule_results(docs, doc_id, text, host), "rule-results")
    judged = results.join(host_rates(results), "host", "left")
    poor_host = F.coalesce(F.col("host_failure_rate") > max_host_failure_rate, F.lit(False))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~poor_host).alias("kept"),
                         "host", "host_docs", "host_failures", "host_failure_rate")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Keep-or-drop verdicts for every row of ``documents``, taking ``source`` as the host."""
    return judge_by_host(read_table(spark, folder, "documents"))
