"""The decoder on disguised words, and scores of held-out texts."""

import random

import numpy as np

from feedlake.llm.toxicity import CharacterModel, fit_curve, learn_scorer, score_toxicity

# Made-up words; the insults are mild ones.
PLAIN = ("we went to the small town and saw an old idiot of a clown near the market with his stupid hat "
         "then home again by train past fields of corn under a grey sky").split()
INSULTS = ["idiot", "stupid", "clown"]


def model():
    counts = {}
    for word in PLAIN * 20:
        shown = f"^^{word}$"
        for i in range(len(shown) - 2):
            counts[shown[i:i + 3]] = counts.get(shown[i:i + 3], 0) + 1
    return CharacterModel(counts)


def test_disguises_are_undone():
    channel = model()
    for disguised in ("1d10t", "idi0t", "iiiidiooot", "i d i o t", "i.d.i.o.t", "!d!ot", "idio7"):
        assert channel.restored(f"an {disguised}, near") == "an idiot, near", disguised
    for plain in ("the old town", "see you, all!", "", "2 of 3", "a b c", "THE!! END!!"):
        assert channel.restored(plain) == plain


def test_words_of_single_characters_are_parted():
    # Made-up counts of words, one of them an insult.
    words = {word: 20 for word in PLAIN} | {"you": 30, "are": 30, "moron": 5}
    channel = CharacterModel(model().counts, words)
    for disguised, plain in {"you are a m o r o n": "you are a moron", "y o u i d i o t": "you idiot",
                             "an 1_d_1_0_t": "an idiot", "c l 0 w n": "clown",
                             "i d i i i o t !": "idiot", "$ t u p 1 d": "stupid"}.items():
        assert channel.restored(disguised) == plain, disguised
    assert channel.restored("1 2 3 4 5") == "1 2 3 4 5"


def test_words_cut_into_fragments_are_joined():
    # Made-up counts of words, some of them insults.
    words = {word: 20 for word in PLAIN} | {"you": 30, "are": 30, "man": 20, "in": 30, "into": 9, "ass": 5}
    channel = CharacterModel(model().counts, words)
    for disguised, plain in {"you a s s": "you ass", "a stu pid man": "a stupid man", "an id iot!": "an idiot!",
                             "an 1d iot, you": "an idiot, you", "the i di ot": "the idiot", "stu-pid hat": "stupid hat"}.items():
        assert channel.restored(disguised) == plain, disguised
    for plain in ("a b c", "in to town", "a clo", "id, iot", "then Marko saw", "x " * 2 + "id"):
        assert channel.restored(plain) == plain, plain
    # A very long word takes memory in proportion to its length.
    assert len(CharacterModel({}, {"ab" * 50_000: 3}).through) == 100_003


def texts(rng, n):
    """Made-up sentences; every third one holds an insult, some of them disguised."""
    out = []
    for i in range(n):
        words = [w for w in rng.choices(PLAIN, k=30) if w not in INSULTS]
        if i % 3 == 0:
            insult = rng.choice(INSULTS)
            words.insert(rng.randrange(len(words)), insult.replace("o", "0") if i % 2 else insult)
        out.append((i, " ".join(words), int(i % 3 == 0), "clash"))
    return out


def test_scores_of_new_texts(spark):
    rng = random.Random(2)
    schema = "doc_id long, text string, toxic int, toxicity string"
    known = spark.createDataFrame(texts(rng, 600), schema)
    scorer = learn_scorer(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    new = spark.createDataFrame(texts(rng, 200) + [(-1, None, 0, ""), (-2, "", 0, ""), (-3, "corn " * 40_000, 0, "")], schema)
    got = score_toxicity(new, scorer, ["doc_id", "toxic"]).collect()
    assert len(got) == 203
    assert sum((r.toxicity >= 0.5) == bool(r.toxic) for r in got) >= 200
    assert score_toxicity(new.limit(0), scorer, ["doc_id"]).count() == 0


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (1, 1)], "doc_id long, toxic int")
    assert learn_scorer(docs, labels) is None
    assert score_toxicity(docs, None, ["doc_id"]).first().toxicity == 0


def test_curve_parts_kinds_that_evidence_tells_apart():
    rng = np.random.default_rng(4)
    toxic = (rng.random(20_000) < 0.1).astype(float)
    evidence = np.column_stack([np.ones(20_000), rng.uniform(0, 2, 20_000) + 3.5 * toxic, rng.uniform(0, 3, 20_000)])
    curve = fit_curve(evidence, toxic, np.where(toxic == 1, 1.0, 4.0))
    assert (((evidence @ curve) > 0) == (toxic == 1)).all()


def test_all_labelled_texts_count(spark):
    # Made-up texts: 30,000 clean ones, and a mild insult that only 10 of them hold, often enough to be known.
    docs = spark.range(30_100).selectExpr("id as doc_id", "if(id < 30000, if(id % 3000 = 7, 'a muppet here', 'a fine day'), 'you clown') as text")
    labels = docs.selectExpr("doc_id", "cast(doc_id >= 30000 as int) as toxic")
    scorer = learn_scorer(docs, labels)
    assert scorer.model.value.through[1] == 29_990 * 3 + 10 * 3 + 100 * 2
