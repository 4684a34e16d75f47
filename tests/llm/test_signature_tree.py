"""Near-duplicate groups against comparing every pair of texts."""

import random
import re

import numpy as np

from feedlake.llm import signature_tree as S
from feedlake.llm.components import connected_components


def brute(rows, width, percent):
    sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        size = min(width, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = [min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in group]
    return sorted((rows[k][0], len(sets[k]), least[k]) for k in range(len(rows)))


def made_up_texts(rng):
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three", "É a b", "é a b"]
    for _ in range(25):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([12, 40, 150]))]
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(3000)}"
            texts.append(" ".join(copy))
    return texts


def check(spark, rows, width, percent):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, node string")
    found = S.duplicate_groups(docs, width=width, percent=percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == brute(rows, width, percent)


def test_groups_match_all_pairs(spark):
    texts = made_up_texts(random.Random(4))
    rows = list(enumerate(texts)) + [(900 + i, t) for i, t in enumerate(texts[::7])]
    check(spark, rows, 3, 90)
    check(spark, rows, 5, 80)


def test_blocks_in_several_chunks(spark, monkeypatch):
    monkeypatch.setattr(S, "CHUNK_TOKENS", 100)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(80)]
    rows = []
    for i in range(40):
        base[rng.randrange(80)] = f"x{i}"  # a chain: neighbours link, ends do not
        rows.append((100 - i, " ".join(base)))
    check(spark, rows, 3, 90)


def test_units_stay_small_however_large_a_block_is(spark, monkeypatch):
    monkeypatch.setattr(S, "CHUNK_TOKENS", 1000)
    nodes = [(i, i, 10, 1) for i in range(4000)] + [(i, i, 10, i // 2) for i in range(4000, 4400)]
    work = S.units_of_work(spark.createDataFrame(nodes, "node long, row long, n_shingles long, component long"))
    units = work.groupBy("bucket", "i", "j").agg({"*": "count"}).collect()
    assert max(r["count(1)"] for r in units) * 10 <= 4 * 1000
    # The large block's 40 chunks meet in pairs.
    assert sum(r.i < r.j for r in units) == 40 * 39 // 2


def test_tree_links_what_all_pairs_link():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2 ** 63, 400, dtype=np.uint64)
    sets = []
    for _ in range(60):
        base = rng.choice(pool, rng.integers(5, 60), replace=False)
        sets += [np.unique(np.append(base[rng.random(len(base)) > 0.05], base[:1])) for _ in range(rng.integers(1, 5))]
    group = list(range(len(sets)))
    for a, b in S.link_sets(list(range(len(sets))), sets, 80):
        x, y = set(sets[a].tolist()), set(sets[b].tolist())
        assert len(x & y) >= 0.8 * len(x | y)
        group = [group[a] if g == group[b] else g for g in group]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b)):
                assert group[i] == group[j]


def test_one_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(5, long), (3, long + " end"), (3, long + " end"), (4, "other words here"), (8, None), (8, None), (None, "q")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, text_hash string")
    kept = S.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(3, long + " end"), (4, "other words here"), (8, None), (8, None), (None, "q")], key=str)
    assert S.keep_one_of_each_group(docs.limit(0)).count() == 0


def test_components_of_stars_chains_and_rings(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(201, 202), (202, 203), (203, 201), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    want = {i: 1 for i in range(1, 31)} | {i: 100 for i in range(100, 140)} | {i: 201 for i in (201, 202, 203)}
    assert dict(map(tuple, found)) == want and len(found) == len(want)
