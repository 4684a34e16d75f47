"""Crawl health over several deliveries, CSV back-fill and the run from a ranking date."""

import datetime as dt

from feedlake.operators.legacy import PROFILE_COLUMNS
from feedlake.plans import ingest as IN
from feedlake.plans import jobs
from feedlake.session import fresh_path
from feedlake.sources.tables import Tables
from feedlake.streaming.health import crawl_health
from tests.conftest import folder

CAPTURES = "capture_id long, url string, request_body string, attempt int, status int, fetched_at timestamp_ntz, body string"


def capture(i, url, attempt, status, day, body="x", form=None):
    return i, url, form, attempt, status, dt.datetime(2024, 3, day), body


def test_health_over_two_deliveries(spark, tmp_path):
    home = "https://www.example.com/{}?is_hot=1"
    late = [capture(1, home.format(1), 1, 500, 2), capture(2, home.format(2), 1, 200, 2, None), capture(9, "https://a/b", 1, 200, 3)]
    early = [capture(3, home.format(1), 2, 200, 3), capture(4, home.format(3), 1, 200, 1), capture(4, home.format(3), 1, 200, 1),
             capture(5, home.format(2), 2, None, 1, None)]
    for i, rows in enumerate([late, early]):
        spark.createDataFrame(rows, CAPTURES).coalesce(1).write.parquet(f"{tmp_path}/in/captures-{i}.parquet")
        got = crawl_health(spark, f"{tmp_path}/in", f"{tmp_path}/landed", f"{tmp_path}/checkpoint").collect()
    assert sorted(map(tuple, got)) == [
        (dt.date(2024, 3, 1), "home", 2, 1, 0, 1), (dt.date(2024, 3, 2), "home", 1, 0, 1, 0),
        (dt.date(2024, 3, 3), "other", 1, 1, 0, 0)]


def test_backfill_from_csv_files(spark, tmp_path):
    def dump(name, text):
        path = tmp_path / name
        path.parent.mkdir(parents=True)
        path.write_text(text, encoding="utf-8")

    row = dict.fromkeys(PROFILE_COLUMNS, "")
    good = row | {"uid": "12", "authentication_grade": "x", "screen_name": "a", "intro": '"two\nlines, ""quoted"""'}
    lines = [",".join(r.values()) for r in (good, good, row | {"uid": "-1"})]
    dump("p/landing/v1.2/users_info-20240302.csv", "\n".join([",".join(PROFILE_COLUMNS), *lines]) + "\n")
    inputs = Tables(spark, folder("odd"))
    for name in ("edge_dump", "post_dump", "comment_dump"):
        columns = [c for c in getattr(inputs, name).columns if c != "source_file"]
        dump(f"{name}/x-20240302.csv", "\t".join(columns) + "\n")
    store = fresh_path(spark, "store")
    got = IN.csv_backfill(IN.Store(spark, store), {"profile_dump": f"{tmp_path}/p"} | {
        name: f"{tmp_path}/{name}" for name in ("edge_dump", "post_dump", "comment_dump")}).collect()
    (only,) = got
    assert tuple(only)[:3] == ("profiles", "/landing/v1.2/users_info-20240302.csv", dt.date(2024, 3, 2))
    assert (only["read"], only.dropped, only.rejected + only.appended) == (3, 1, 2)
    checked = spark.read.parquet(f"{store}/backfill_checked/profiles")
    assert {r.intro for r in checked.collect()} == {'two\nlines, "quoted"'}


def test_second_board_run_appends_nothing(spark):
    store = fresh_path(spark, "store")
    first = {r.stage: r for r in jobs.board_crawl_run(spark, folder("sf0.01"), store=store).collect()}
    again = jobs.board_crawl_run(spark, folder("sf0.01"), store=store).collect()
    assert list(first) == ["rankings", "profiles", "edges", "posts", "comments", "replies"]
    assert first["rankings"].appended and first["posts"].appended and len({r.total for r in first.values()}) == 1
    assert [r.appended for r in again] == [0] * 6
    assert [r.failed for r in again][:2] == [0, first["profiles"].failed]
