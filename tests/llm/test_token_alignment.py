"""Token alignment against comparing every pair of token ranges."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlake.llm import token_alignment as T

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def brute_groups(ends_a, ends_b):
    """Groups between the places where both lists end, as token places."""
    cuts = sorted(set(ends_a) & set(ends_b))
    groups, before = [], 0
    for cut in cuts:
        groups.append(([i for i, e in enumerate(ends_a) if before < e <= cut],
                       [i for i, e in enumerate(ends_b) if before < e <= cut]))
        before = cut
    return groups


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(1, 4), min_size=1, max_size=60), st.sets(st.integers(1, 200)), st.sets(st.integers(1, 200)))
def test_groups_match_common_ends(sizes, more_a, more_b):
    shared = list(accumulate(sizes))
    ends_a, ends_b = (sorted({*shared, *(e for e in more if e < shared[-1])} - set(list(more)[::3]) | {shared[-1]})
                      for more in (more_a, more_b))
    found = []
    for from_a, to_a, from_b, to_b, one_to_one in T.aligned_groups(ends_a, ends_b):
        if one_to_one:
            found += [([a], [b]) for a, b in zip(range(from_a, to_a), range(from_b, to_b))]
        else:
            found.append((list(range(from_a, to_a)), list(range(from_b, to_b))))
    assert found == brute_groups(ends_a, ends_b)


@pytest.fixture(scope="module")
def coders():
    with open(PATHS[0], "rb") as a, open(PATHS[1], "rb") as b:
        return T.TokenPairs(a.read(), b.read())


def brute(coders, rows):
    # The same vocabulary, encoded by another library.
    whole_encoder = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    whole_encoder.encode_special_tokens = True
    described, counts = [], Counter()
    for doc_id, text in rows:
        whole = " " + (text or "")
        a = whole_encoder.encode(whole, add_special_tokens=False).ids
        b = coders.b.encode(text or "")
        if not text or any(b"".join(table[i] for i in ids) != whole.encode()
                           for table, ids in ((coders.bytes_a, a), (coders.bytes_b, b))):
            a, b = [], []
        ends_a = list(accumulate(len(coders.bytes_a[i]) for i in a))
        ends_b = list(accumulate(len(coders.bytes_b[i]) for i in b))
        links = [(x, y) for x, end_x, start_x in zip(a, ends_a, [0, *ends_a])
                 for y, end_y, start_y in zip(b, ends_b, [0, *ends_b]) if start_x < end_y and start_y < end_x]
        groups = ";".join(",".join(str(a[i]) for i in ga) + "|" + ",".join(str(b[i]) for i in gb)
                          for ga, gb in brute_groups(ends_a, ends_b))
        counts.update(set(links))
        described.append((doc_id, len(a), len(b), groups, links))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    return sorted((doc_id, n_a, n_b, groups.count(";") + 1 if groups else 0, len(links),
                   sum(counts[link] == best[link[0]] for link in links), sum(counts[link] for link in links),
                   hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                  for doc_id, n_a, n_b, groups, links in described)


@pytest.mark.parametrize("hot_pairs", [500_000, 30])
def test_rows_match_all_pairs(spark, coders, monkeypatch, hot_pairs):
    monkeypatch.setattr(T, "HOT_PAIRS", hot_pairs)
    texts = [None, "", " ", "  two  spaces ", "Hello there, world", "hello there", "Hello there, world", "naïve café 日本語 🙂",
             "tabs\tand\nbreaks\r\n", "holds <|endoftext|> and <s> as text", "a▁b", "x" * 3000, "ﬁne ½ é", "don't " * 50,
             "unbelievably antidisestablishmentarianism 1234567"]
    rows = list(enumerate(texts)) + [(4, "same id, other text")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, pair string")
    found = T.token_alignment(docs, *PATHS)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect())) == brute(coders, rows)


def test_empty_table(spark):
    assert T.token_alignment(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0
