"""Merkle proofs against building the tree node by node."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from feedlake.llm import merkle_manifest as M


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes, fan_out):
    """The root, and per node the (left, right) siblings on the way to it."""
    steps, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + fan_out] for i in range(0, len(nodes), fan_out)]
        for own, at in zip(steps, above):
            run = runs[at // fan_out]
            own.append(("".join(run[:at % fan_out]), "".join(run[at % fan_out + 1:])))
        above = [at // fan_out for at in above]
        nodes = [digest(*run) for run in runs]
    return nodes[0], steps


def brute(rows, fan_out):
    def order(row):
        return row[2] is not None, (row[2] or "").encode(), row[0], leaf(row)

    parts = [list(part) for _, part in groupby(sorted(rows, key=order), key=lambda r: r[2])]
    climbed = [climb([leaf(r) for r in part], fan_out) for part in parts]
    root, tops = climb([subroot for subroot, _ in climbed], fan_out)
    return sorted((r[0], leaf(r), subroot, root, digest(*[a + b for a, b in own + top]))
                  for part, (subroot, steps), top in zip(parts, climbed, tops) for r, own in zip(part, steps))


def made_up_documents(rng):
    rows, ids = [], iter(rng.sample(range(-500, 5000), 700))
    for lang, n in [(None, 9), ("", 1), ("de", 65), ("en", 300), ("é", 8), ("zz", 2), ("a", 1), *[(f"l{i}", 1) for i in range(9)]]:
        rows += [(next(ids), rng.choice(["s", None, ""]), lang, rng.choice([None, i]), rng.choice([None, "", "Text é", "low"]))
                 for i in range(n)]
    return rows


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("fan_out", [2, 8])
def test_proofs_match_the_whole_tree(spark, fan_out):
    rows = made_up_documents(random.Random(2))
    rows += rows[:3]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    hashed = M.row_digest(*[F.col(c) for c in docs.columns])
    proofs = M.manifest(docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("key"), hashed.alias("digest"),
                                    F.struct("doc_id").alias("row")), fan_out)
    found = proofs.select("row.doc_id", "digest", "subroot", "root", M.proof_digest(F.col("steps")).alias("proof"),
                          M.folded(F.col("digest"), F.col("steps")).alias("folded")).collect()
    assert sorted(tuple(r)[:5] for r in found) == brute(rows, fan_out)
    assert all(r.folded == r.root for r in found)


def test_only_changed_texts_fail(spark):
    rows = made_up_documents(random.Random(4))
    docs = spark.createDataFrame(rows, SCHEMA)
    # Made up for the test: a copy that lost its capitals.
    found = M.document_proofs(docs.withColumn("found_text", F.lower("text"))).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.verified} == {r[0] for r in rows if r[4] == "Text é"}


def test_one_row_and_none(spark):
    row = (5, "s", None, 1, "alone")
    found = M.document_proofs(spark.createDataFrame([row], SCHEMA).withColumn("found_text", F.col("text"))).first()
    assert (found.leaf, found.root, found.proof_sha256, found.verified) == (leaf(row), leaf(row), digest(), True)
    empty = spark.createDataFrame([], SCHEMA).withColumn("found_text", F.col("text"))
    assert M.document_proofs(empty).count() == 0
