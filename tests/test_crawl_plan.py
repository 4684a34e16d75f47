"""The requests that a window still needs, on hand-made walks and after a run."""

from feedlake.plans import jobs
from feedlake.plans.crawl_plan import next_chain_pages, next_feed_parts
from feedlake.session import fresh_path
from tests.conftest import folder


def test_feeds_go_on_where_the_walk_stopped(spark):
    feeds = spark.createDataFrame([("none",), ("four",), ("ended",), ("empty",)], "page_id string")
    kept = spark.createDataFrame([("four",)] * 4 + [("ended",)], "page_id string")
    status = spark.createDataFrame([("four", False), ("ended", True), ("empty", True)], "page_id string, ended boolean")
    got = next_feed_parts(feeds, kept, status).collect()
    assert sorted(map(tuple, got)) == [("feed", "four", 2, 1, None), ("feed", "none", 1, 0, None)]


def test_chains_go_on_at_their_cursor(spark):
    parents = spark.createDataFrame([("done",), ("stopped",), ("first",), ("missing",)], "parent string")
    chains = spark.createDataFrame([("done", True, None), ("stopped", False, "77"), ("first", False, "0"), ("other", False, "5")],
                                   "parent string, complete boolean, next_cursor string")
    got = next_chain_pages(parents, chains, "replies").collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == [
        ("replies", "first", None, None, None), ("replies", "missing", None, None, None),
        ("replies", "stopped", None, None, "77")]


def test_a_run_over_the_same_pages_changes_no_request(spark):
    before = jobs.crawl_plan(spark, folder("sf0.01")).collect()
    store = fresh_path(spark, "store")
    jobs.window_crawl_run(spark, folder("sf0.01"), store=store)
    after = jobs.crawl_plan(spark, folder("sf0.01"), store=store).collect()
    assert len({(r.kind, r.target) for r in before}) == len(before)
    assert set(after) <= set(before)
    # Accounts whose posts are finished need no home page any more.
    assert {r.kind for r in set(before) - set(after)} <= {"home"}
