"""Base scores against plain counts, and the model's normalised, better predictions."""

import math
import random
import re
from collections import Counter

import numpy as np

from feedlake.llm import bilinear_model as B


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()) + [None]


def made_up_texts(rng, n):
    pairs = {"red": "fox", "old": "town", "cold": "rain", "tall": "tree"}
    return [" ".join(w for _ in range(rng.randrange(40)) for a in [rng.choice([*pairs])]
                     for w in ("The", a, pairs[a], f"n{rng.randrange(99)}")) for _ in range(n)]


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(B, "BATCH", 256)
    rng = random.Random(1)
    known = made_up_texts(rng, 300) + [None]
    texts = made_up_texts(rng, 40) + [None, "", "unseen words Only", "red " * 30_000, "", "é"]
    schema = "doc_id long, text string, row string"
    train = spark.createDataFrame([(i, t, "") for i, t in enumerate(known)], schema)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], schema)
    got = {r.doc_id: r for r in B.score_texts(docs, train).collect()}
    counts = Counter(w for t in known for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        own = words(text)
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].train_tokens == total
    assert sum(got[i].score for i in range(40)) > sum(got[i].base_score for i in range(40))
    assert B.score_texts(docs.limit(0), train).count() == 0
    assert [r.base_score for r in B.score_texts(docs.limit(1), train.limit(0)).collect()] == [0]


def test_probabilities_sum_to_one():
    model = B.BilinearModel(np.arange(1, B.CLASSES + 1) / 100)
    context = np.tile([[3, 7, 9]], (B.CLASSES, 1))
    assert math.isclose(np.exp(model.log_probabilities(context, np.arange(B.CLASSES))).sum(), 1, rel_tol=1e-5)


def test_training_learns_what_follows():
    rng = np.random.default_rng(3)
    classes = (np.arange(200_000) + (rng.random(200_000) < 0.1)) % 5  # mostly counting up to five
    context = np.stack([np.roll(classes, back) for back in (1, 2, 3)], axis=1)
    model = B.BilinearModel(np.bincount(classes, minlength=B.CLASSES) / len(classes))
    before = model.log_probabilities(context, classes).mean()
    trainer = model.trainer()
    for _ in range(5):
        trainer.learn(context, classes)
    assert model.log_probabilities(context, classes).mean() > before + 0.5
