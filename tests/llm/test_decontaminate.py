"""Suffix-array matches against a plain search for every window in every text."""

import random

from feedlake.llm import decontaminate as D


def brute(text, items, window=13):
    words = D.words_of(text)
    hit, names = set(), set()
    for name, item in items:
        sought = D.words_of(item)
        size = min(window, len(sought))
        grams = {tuple(sought[i:i + size]) for i in range(len(sought) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in grams:
                hit.update(range(i, i + size))
                names.add(name)
    return len(words), len(hit), sorted(map(str, names))


def check(spark, texts, items):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = D.benchmark_matches(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == \
        {i: brute(t, items) for i, t in enumerate(texts)}
    assert all(sum(m.words for m in r.matches) == r.n_hit for r in found)
    return found


def test_random_texts_of_few_words(spark, monkeypatch):
    rng = random.Random(11)
    draw = lambda n, k: " ".join(rng.choice("abcde"[:k]) for _ in range(n))
    items = [(i, draw(rng.choice([1, 2, 5, 13, 14, 40]), 5)) for i in range(2, 20)] + [(90, None), (91, " .,"), (92, "Q")]
    texts = [None, "", "!?", *(draw(rng.randrange(60), k) for k in (2, 3, 5) for _ in range(25))]
    texts += [f"z {items[i][1]} z {items[i + 1][1].upper()}" for i in range(8)]
    check(spark, texts, items)
    monkeypatch.setattr(D, "BLOCK_WORDS", 30)  # a benchmark of several blocks
    check(spark, texts, items)


def test_places_of_a_long_match(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    found = check(spark, [f"a b {passage} c", passage + " " + "x" * 30_000], [(7, "start " + passage)])
    assert {r.doc_id: [tuple(m) for m in r.matches] for r in found} == {0: [(2, 30)], 1: [(0, 30)]}


def test_no_benchmark_and_no_documents(spark):
    check(spark, ["a b"], [])
    check(spark, [], [(1, "a b")])
