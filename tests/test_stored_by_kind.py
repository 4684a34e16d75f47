"""Captures stored by kind: jobs read only the folders they need, with the same results."""

import os
import re
import tempfile

import pytest

from feedlake.plans import jobs
from feedlake.sources.captures import KIND_PATTERNS
from tests.conftest import assert_same_rows, folder


@pytest.fixture(scope="module")
def by_kind(spark):
    """The input tables with the captures stored by kind."""
    source, copy = folder("sf0.01"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(source):
        if name != "captures.parquet":
            os.symlink(f"{source}/{name}", f"{copy}/{name}")
    counts = jobs.captures_by_kind(spark, source, f"{copy}/captures.parquet").collect()
    assert sum(r.captures for r in counts) == jobs.Tables(spark, source).captures.count()
    return copy


@pytest.mark.parametrize("job,kinds", [
    (jobs.ranking_union, {"rank_html", "rank_json"}), (jobs.assemble_profiles, {"home", "about", "info"}),
    (jobs.classify_responses, {"comments", "replies", "edges_json", "longtext"}), (jobs.follow_edges, {"edges_json"})])
def test_only_needed_folders_are_read(spark, by_kind, job, kinds):
    rows = job(spark, by_kind)
    scans = [line for line in rows._jdf.queryExecution().executedPlan().toString().splitlines()
             if "FileScan" in line and "captures.parquet" in line]
    filters = [line.split("PartitionFilters: [")[1].split("]")[0] for line in scans]
    assert filters and all("stored_kind" in f for f in filters)
    assert {kind for kind in dict(KIND_PATTERNS) if any(re.search(rf"\b{kind}\b", f) for f in filters)} == kinds
    assert_same_rows(rows.collect(), job(spark, folder("sf0.01")).collect())


def test_window_run_is_the_same(spark, by_kind):
    assert_same_rows(jobs.comment_ingest(spark, by_kind).collect(), jobs.comment_ingest(spark, folder("sf0.01")).collect())
