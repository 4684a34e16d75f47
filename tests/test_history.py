"""Small made-up cases of the history, audience and discussion reports."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile
from string import Template

import pytest

from feedlake.operators import audience as AU
from feedlake.operators import legacy as LG
from feedlake.operators import threads as TH
from feedlake.plans import jobs
from feedlake.streaming import bursts as BU
from tests.conftest import duck_rows, folder


def day(n, month=3):
    return dt.date(2024, month, n)


@pytest.mark.parametrize("data,window", [("sf0.01", ("2022-01-01", "2024-12-31")), ("sf0.001", ("2022-01-01", "2024-12-31"))])
def test_audience_within_five_percent(spark, data, window):
    path, (start, end) = folder(data), window
    summaries = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/daily"
    t = jobs.Tables(spark, path)
    AU.daily_audience(t.comment_dump, t.post_dump, t.seed_accounts, t.profile_dump).write.parquet(summaries)
    found = {(r.category, r.grade): r.audience for r in jobs.audience_totals(spark, path, start, end, summaries).collect()}
    sql = Template(AU.AUDIENCE_SQL).substitute(comments=LG.CLEAN_COMMENT_DUMP_SQL, profiles=LG.CLEAN_PROFILE_DUMP_SQL, start=start, end=end)
    exact = {(c, g): n for c, g, n in duck_rows(path, sql)}
    assert found.keys() == exact.keys() and exact
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_bursts_part_at_exactly_the_gap(spark):
    start = dt.datetime(2024, 3, 1, 0, 59, 59)
    seconds = [0, 3599, 3599 + 3600, 3599 + 3600 + 1, 20000]
    rows = [(i, 5, i % 2 or None, start + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    df = spark.createDataFrame(rows + rows[:2], "comment_id long, mid long, uid long, created_at timestamp_ntz")
    found = BU.comment_bursts(df, 3600).orderBy("burst_start").collect()
    assert [(r.comments, r.accounts, (r.burst_end - r.burst_start).seconds) for r in found] == [(2, 1, 3599), (2, 1, 1), (1, 0, 0)]


def test_stream_joins_bursts_late(spark):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = dt.datetime(2024, 3, 1)
    landed = source + "/landed"

    def deliver(minutes):
        rows = [(m, 5, 1, at + dt.timedelta(minutes=m)) for m in minutes]
        spark.createDataFrame(rows, "comment_id long, mid long, uid long, created_at timestamp_ntz").write.mode("append") \
            .parquet(source + "/thread_comments.parquet")
        return sorted(r.comments for r in jobs.comment_bursts(spark, source, landed=landed).collect())

    assert deliver([0, 100]) == [1, 1]
    assert deliver([50]) == [3]


def test_circles(spark):
    friends = [*itertools.permutations([1, 2, 3], 2), (1, 4), (4, 1), (1, 5)]
    posts = spark.createDataFrame([(10 + uid, uid, day(1)) for uid in range(1, 6)], "mid long, uid long, created_at date")
    comments = spark.createDataFrame([(i, 10 + b, None, a) for i, (a, b) in enumerate(friends * 2)],
                                     "comment_id long, mid long, reply_to long, uid long")
    found = {r.uid: (r.partners, r.circles, r.closeness) for r in TH.discussion_circles(posts, comments).collect()}
    assert found == {1: (3, 1, pytest.approx(1 / 3)), 2: (2, 1, 1.0), 3: (2, 1, 1.0), 4: (1, 0, None)}


def test_top_commenters_in_shared_slots(spark, monkeypatch):
    monkeypatch.setattr(AU, "SLOTS", 4)
    comments = [(i, i % 3, i % (1 + i % 11)) for i in range(400)]
    df = spark.createDataFrame(comments * 2 + [(999, 1, None)], "comment_id long, mid long, uid long")
    counts = {u: sum(c[2] == u for c in comments) for u in {c[2] for c in comments}}
    for k in (1, 3, 100):
        want = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:k]
        assert [(r.uid, r.comments) for r in AU.top_commenters(df, k).collect()] == want
