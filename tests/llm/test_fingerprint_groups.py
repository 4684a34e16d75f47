"""Fingerprints and their groups against comparing every pair."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from feedlake.llm import fingerprint_groups as G


def brute_print(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    size = min(width, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return group


def test_rows_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one two three", "É a b", "é a b", "x " * 500]
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([30, 300, 2000]))]
        for _ in range(rng.choice([1, 4, 12])):
            copy = list(base)
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(500)}"
            texts.append(" ".join(copy))
    rows = [(100 + i, t) for i, t in enumerate(texts)] + [(i, t) for i, t in enumerate(texts[::5])]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, print string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in G.fingerprint_groups(docs, width=3).collect()}
    prints = [brute_print(t, 3) for _, t in rows]
    group = brute_groups(prints)
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    assert found == {doc_id: (f"{p:016x}", least[g]) for (doc_id, _), p, g in zip(rows, prints, group)}


def test_links_connect_crowded_neighbourhoods(spark):
    rng = random.Random(5)
    prints = {0, 2 ** 64 - 1, 1 << 63, 3 << 62}
    for _ in range(6):
        centre = rng.getrandbits(64)
        prints |= {centre ^ (1 << rng.randrange(64)) ^ (rng.randrange(2) << rng.randrange(64)) for _ in range(40)}
        prints |= {rng.getrandbits(64) for _ in range(20)}
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = G.close_prints(spark.createDataFrame(signed, "print long")).collect()
    assert all(((r.a ^ r.b) & (2 ** 64 - 1)).bit_count() <= 2 for r in links)
    place = {s: i for i, (s,) in enumerate(signed)}
    group = list(range(len(prints)))
    for r in links:
        a, b = group[place[r.a]], group[place[r.b]]
        group = [b if g == a else g for g in group]
    want = brute_groups(prints)
    assert len({*zip(group, want)}) == len(set(group)) == len(set(want))


@pytest.mark.parametrize("value", [0, -1, 1 << 62, -(1 << 63), 0x1234_5678_9ABC_DEF0, -3 << 61])
def test_segment_counts(spark, value):
    row = spark.createDataFrame([(value,)], "print long").select(G.pair_counts(F.col("print")).alias("c")).first()
    assert [row.c >> i & 3 for i in range(0, 64, 2)] == [(value >> i & 3).bit_count() for i in range(0, 64, 2)]


def test_empty_table(spark):
    assert G.fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
