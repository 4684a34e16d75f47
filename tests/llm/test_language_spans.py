"""Best paths against trying every path; languages of single, mixed and odd texts."""

import itertools

import numpy as np

from feedlake.llm.language_spans import best_paths, identify, identify_languages, keep_identified, learn_profiles

# Made-up training sentences.
ENGLISH = "the weather is nice and we are walking through the old town with friends this morning"
GERMAN = "das wetter ist schön und wir gehen heute morgen mit freunden durch die alte stadt"
RUSSIAN = "сегодня утром погода хорошая и мы гуляем по старому городу с друзьями"


def test_best_paths_against_all_paths():
    rng = np.random.default_rng(1)
    counts = np.array([3, 0, 5, 1, 5])
    scores = rng.normal(size=(counts.sum(), 3)).astype(np.float32)
    labels = best_paths(scores, counts, 0.7)
    start = 0
    for n in counts:
        part = scores[start:start + n]
        worth = lambda p: sum(part[i, s] for i, s in enumerate(p)) - 0.7 * sum(a != b for a, b in zip(p, p[1:]))
        best = max(itertools.product(range(3), repeat=int(n)), key=worth)
        assert tuple(labels[start:start + n]) == best
        start += n


def profiles(spark):
    rows = [(i, t, x) for i in range(30) for t, x in ((ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru"), ("?", None))]
    return learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_texts(spark):
    model = profiles(spark)
    mixed = f"{ENGLISH}. {GERMAN}!"
    texts = [ENGLISH, GERMAN, RUSSIAN, mixed, None, "", "12 !", "日本語", ENGLISH * 400]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "i long, text string, score string")
    got = {r.i: r for r in identify_languages(df, model, ["i"]).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 4, 5, 6, 8)] == ["en", "de", "ru", "und", "und", "und", "en"]
    assert got[7].lang_pred in ("de", "en", "ru")
    assert [(mixed[s.start:s.end], s.lang) for s in got[3].spans] == [(ENGLISH, "en"), (GERMAN, "de")]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_filter_goes_by_the_language_read_from_the_text(spark):
    known = [(i, t, x) for i in range(30) for t, x in ((ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru"))]
    new = [(100, GERMAN, "en"), (101, f"{ENGLISH}. {GERMAN}. {RUSSIAN}", "en"), (102, "12 !", "en"), (103, None, None),
           (104, f"{ENGLISH} {ENGLISH}. {GERMAN}", None)]
    docs = spark.createDataFrame(known + new, "doc_id long, text string, lang string")
    kept = lambda **wanted: {r.doc_id for r in keep_identified(docs, **wanted).where("doc_id >= 100").collect()}
    assert kept() == {100, 104}
    assert kept(wanted=["en", "ru"]) == {104}


def test_without_labels_or_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert learn_profiles(empty) is None
    assert identify(["text"], None)[0].to_pylist() == ["und"]
    assert identify_languages(empty, None, ["doc_id"]).count() == 0
