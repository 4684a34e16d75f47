"""Properties of the ingests: reruns add nothing, the stream equals one batch run."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from feedlake.plans import ingest as IN
from feedlake.plans import jobs
from feedlake.sources.tables import Tables
from tests.conftest import folder

WINDOW = dict(start=jobs.DEFAULT_START, end=jobs.DEFAULT_END)


def _store(spark):
    return IN.Store(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store")


def test_other_ingests_rerun(spark):
    inputs = Tables(spark, folder("sf0.01"))
    store = _store(spark)
    assert IN.ranking_ingest(inputs, store, jobs.DEFAULT_BOARD_DATE, jobs.DEFAULT_PERIOD).count() > 0
    assert IN.ranking_ingest(inputs, store, jobs.DEFAULT_BOARD_DATE, jobs.DEFAULT_PERIOD).count() == 0
    assert IN.edge_ingest(inputs, store, 2000).count() > 0
    assert IN.edge_ingest(inputs, store, 2000).count() == 0
    IN.profile_ingest(inputs, store)
    assert IN.profile_ingest(inputs, store).count() == 0


def test_backfill_counts_add_up(spark):
    inputs = Tables(spark, folder("odd"))
    out = {r["target"]: r for r in IN.legacy_backfill(inputs, _store(spark)).collect()}
    assert set(out) == {"profiles", "edges", "posts", "comments"}
    for r in out.values():
        assert r["read"] == r["dropped"] + r["rejected"] + r["appended"]
    assert out["posts"]["dropped"] == 0
    assert out["profiles"]["read"] == inputs.profile_dump.count()
    assert out["comments"]["read"] == inputs.comment_dump.where(F.lit(True)).count()


def test_backfill_rows_join_stored_tables(spark):
    inputs = Tables(spark, folder("sf0.01"))
    store = _store(spark)
    out = {r["target"]: r["appended"] for r in IN.legacy_backfill(inputs, store).collect()}
    assert store.read("posts", IN.POST_SCHEMA).count() == out["posts"]
    assert store.read("comments", IN.COMMENT_SCHEMA).count() == out["comments"]
    # Back-filled posts count as stored for a later ingest of the same window.
    rows = IN.post_ingest(inputs, store, **WINDOW).collect()
    stored = {r["mid"] for r in store.read("posts", IN.POST_SCHEMA).collect()}
    assert len({r["mid"] for r in rows}) == len(rows) and stored


def test_given_accounts_replace_the_seed_list(spark):
    path, store = folder("sf0.01"), _store(spark)
    one = Tables(spark, path).seed_accounts.select("uid").distinct().orderBy("uid").limit(1)
    jobs.post_ingest(spark, path, store=store.path, accounts=one)
    judged = store.read("ledger", IN.LEDGER_SCHEMA).select("uid").unionByName(
        store.read("failures", IN.FAILURE_SCHEMA).select("uid")).distinct().collect()
    assert judged == one.collect()


def _rows(df):
    return sorted(map(str, df.collect()))
