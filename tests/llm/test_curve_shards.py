"""Shards: the curve's steps, equal counts, gapless slots and narrow value ranges."""

import tempfile
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from feedlake.llm.curve_shards import curve_shards, hilbert_index, order_code, text_edges, write_shards

SCHEMA = "id long, a long, b double, total string"


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for dims, bits in ((2, 4), (3, 3)):
        points = np.stack([x.ravel() for x in np.meshgrid(*[np.arange(1 << bits)] * dims)])
        index = hilbert_index(points, bits)
        assert sorted(index) == list(range((1 << bits) ** dims))
        walk = points[:, np.argsort(index)]
        assert (np.abs(np.diff(walk, axis=1)).sum(axis=0) == 1).all()


def shards_of(spark, rows, shards):
    df = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.col("total") for c in ("shard", "rank", "place", "block")})
    return curve_shards(df, ["a", "b"], ["id"], shards)


def test_counts_slots_and_pruning(spark):
    rng = np.random.default_rng(5)
    rows = [(i, int(a), float(b), "clash") for i, (a, b) in enumerate(rng.random((1003, 2)) * 1000)]
    found = defaultdict(list)
    for r in shards_of(spark, rows, 16).collect():
        found[r.shard].append(r)
    assert sorted(found) == list(range(16))
    assert {len(x) for x in found.values()} == {62, 63}
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in found.values())
    area = [np.ptp([r.a for r in x]) * np.ptp([r.b for r in x]) for x in found.values()]
    assert np.mean(area) < 0.2 * 1000 * 1000


def test_ties_nulls_few_rows_and_none(spark):
    same = [(None, None, None, None)] * 40 + [(1, 5, 5.0, None)] * 30
    got = shards_of(spark, same, 16).collect()
    sizes = defaultdict(list)
    for r in got:
        sizes[r.shard].append(r.slot)
    assert {len(x) for x in sizes.values()} == {4, 5}
    assert all(sorted(x) == list(range(len(x))) for x in sizes.values())
    assert len(shards_of(spark, [(1, 1, 1.0, "")], 16).collect()) == 1
    assert shards_of(spark, [], 16).count() == 0


def test_written_files_and_text_order(spark):
    rows = [(i, i % 7, float(i), "") for i in range(50)]
    path = tempfile.mkdtemp(prefix="run-") + "/shards"
    write_shards(shards_of(spark, rows, 4), path)
    assert spark.read.parquet(path).count() == 50


def test_columns_are_kept(spark):
    row = shards_of(spark, [(1, 2, 3.0, "mine")], 4).first()
    assert [row[c] for c in ("total", "rank", "place", "block", "id")] == ["mine"] * 4 + [1]


def test_one_dimension_is_plain_order(spark):
    df = spark.createDataFrame([(i, (i * 37) % 100) for i in range(100)], "id long, a long")
    found = curve_shards(df, ["a"], ["a"], 4).collect()
    assert all(r.shard == r.a // 25 for r in found)


def test_texts_that_begin_alike_differ(spark):
    words = ["", "a", "é", *[f"https://www.example.com/{i:03}" for i in range(64)]]
    df = spark.createDataFrame([(w,) for w in words * 3 + ["https://www.example.com/010"] * 90] + [(None,)], "w string").repartition(5)
    edges = text_edges(df, "w", 16)
    codes = {r[0]: r[1] for r in df.select("w", order_code(F.col("w"), edges)).collect()}
    ordered = [codes[w] for w in sorted(words, key=str.encode)]
    assert ordered == sorted(ordered) and codes[None] is None and 6 <= len(set(ordered)) <= 16
    assert text_edges(df.limit(0), "w", 16) == []
