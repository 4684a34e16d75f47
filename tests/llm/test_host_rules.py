"""Host rules against a plain count of windows, and the pull of a poor host on its documents."""

import random
import re

from feedlake.llm.host_rules import beta_prior, judge_by_host
from tests.conftest import folder

SCHEMA = "doc_id long, text string, source string, n_words string"


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "é" * 5000, "a b c d e f g h", "a " * 8, "a " * 9, "  x\x0b y"]
    texts += [" ".join(rng.choice("ab#") for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += ["\n".join(rng.choice(["x y", "z", " ", "x y "]) for _ in range(9)) for _ in range(20)]
    rows = [(i, t, None, "clash") for i, t in enumerate(texts)]
    got = {r[0]: tuple(r[1:6]) for r in judge_by_host(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: brute(t) for i, t in enumerate(texts)}


def test_poor_host_drops_good_documents(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, good if i % 10 == 0 else "short", "poor.example", "") for i in range(200)]
    rows += [(1000 + i, good, f"fine{i % 4}.example", "") for i in range(200)]
    rows += [(2000, good, None, ""), (2000, good, None, ""), (2001, "short", "fine0.example", "")]
    got = judge_by_host(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if r.kept} == {*range(1000, 1200), 2000}


def test_prior_follows_the_spread_of_hosts():
    loose = beta_prior(2, 200, 100, 100 ** 2 / 100)  # one host fails always, the other never
    tight = beta_prior(2, 200, 100, 2 * 50 ** 2 / 100)
    assert sum(loose) < sum(tight)


def test_empty_table(spark):
    assert judge_by_host(spark.createDataFrame([], SCHEMA)).count() == 0


def test_odd_rows_all_return(spark):
    docs = spark.read.parquet(f"{folder('odd')}/documents.parquet")
    assert judge_by_host(docs).count() == docs.count()
