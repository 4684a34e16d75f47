"""Reply trees and influence on small made-up discussions, against plain counts and a linear solve."""

import datetime as dt
import random

import numpy as np

from feedlake.operators import threads as TH

NOW = dt.datetime(2024, 3, 1)
POSTS = "mid bigint, uid bigint, created_at timestamp_ntz"
COMMENTS = "comment_id bigint, mid bigint, reply_to bigint, uid bigint, created_at timestamp_ntz"


def frames(spark, posts, comments):
    return (spark.createDataFrame([(*p, NOW) for p in posts], POSTS),
            spark.createDataFrame([(*c, NOW) for c in comments], COMMENTS))


def test_threads_with_chains_circles_and_unknown_parents(spark):
    comments = [(1, 10, None, 5), (2, 10, 1, 6), (3, 10, 2, 7), (3, 10, 2, 7),
                (4, 11, None, None), (5, 11, 4, None), (6, 12, None, 7),
                (20, 10, 21, 7), (21, 10, 20, 7), (22, 10, 22, 7), (23, 10, 20, 7), (24, 10, 999, 7), (25, 10, 24, 7)]
    comments += [(100, 10, None, 1)] + [(100 + i, 10, 99 + i, 7) for i in range(1, 300)]
    got = TH.comment_threads(*frames(spark, [(10, 7), (11, None)], comments)).collect()
    assert sorted(map(tuple, got)) == [
        (1, 10, 2, 2, 1, 0.5), (4, 11, 1, 1, None, None), (6, 12, 0, 0, None, None), (100, 10, 299, 299, 299, 1.0)]


def test_no_comments(spark):
    empty = frames(spark, [], [])
    assert TH.comment_threads(*empty).count() == 0
    assert TH.reply_influence(*empty).count() == 0


def test_influence_equals_the_linear_solution(spark):
    rng = random.Random(7)
    posts = [(i, rng.choice([None, *range(12)])) for i in range(8)]
    comments = [(100 + i, rng.randrange(9), rng.choice([None, 99 + i, 100 + rng.randrange(60)]),
                 rng.choice([None, 3, 3, *range(25)])) for i in range(60)]
    owner, writer = dict(posts), {c[0]: c[3] for c in comments}
    pairs = {(uid, owner.get(mid) if to is None else writer.get(to)) for _, mid, to, uid in comments}
    pairs = {(a, b) for a, b in pairs if a is not None and b is not None and a != b}
    names = sorted({x for p in pairs for x in p})
    n = len(names)
    share = np.zeros((n, n))
    for a in names:
        targets = [b for s, b in pairs if s == a]
        for b in targets or names:
            share[names.index(b), names.index(a)] = 1 / len(targets or names)
    exact = np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))
    got = {r.uid: r for r in TH.reply_influence(*frames(spark, posts, comments + comments[:9])).collect()}
    assert sorted(got) == names
    for uid, value in zip(names, exact):
        assert abs(got[uid].influence - value) <= 1e-3 * value
        assert got[uid].answered_by == sum(b == uid for _, b in pairs)


def test_influence_steps_send_no_table_through_the_driver(spark):
    pairs = spark.createDataFrame([(1, 2, 0.85), (3, 2, 0.425), (3, 1, 0.425)], "src bigint, dst bigint, share double")
    state = spark.createDataFrame([(1, 1, 1.0, 1.0), (2, 2, 1.0, 1.0), (3, 0, 1.0, 1.0)],
                                  "uid bigint, answered_by bigint, value double, added double")
    step = TH.influence_step(pairs, state)
    assert {r.uid: round(r.value, 6) for r in step.collect()} == {1: 1.425, 2: 2.275, 3: 1.0}
    assert "Broadcast" not in step._jdf.queryExecution().executedPlan().toString()
