"""Operator rules on small hand-built captures.

Every response body below is made up for the test; it imitates the shape of the landed pages.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from feedlake.operators import comments as CM
from feedlake.operators import paging as PG
from feedlake.operators import posts as PS
from feedlake.operators import stored as ST
from feedlake.sources import captures as CP

SCHEMA = ("capture_id bigint, url string, request_body string, attempt int, status int, "
          "fetched_at timestamp_ntz, body string")
T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def caps(spark, rows):
    """Rows of (capture_id, url, body[, attempt, status, seconds, request_body])."""
    out = []
    for r in rows:
        cid, url, body = r[:3]
        attempt = r[3] if len(r) > 3 else 1
        status = r[4] if len(r) > 4 else 200
        secs = r[5] if len(r) > 5 else cid
        req = r[6] if len(r) > 6 else None
        out.append((cid, url, req, attempt, status, T0 + dt.timedelta(seconds=secs), body))
    return spark.createDataFrame(out, SCHEMA)


def root_page(max_id, ids, ok=1):
    return json.dumps({"ok": ok, "data": {"max_id": max_id, "max_id_type": 0,
                                          "data": [{"id": i, "text": "t", "like_count": 0,
                                                    "created_at": "Fri Jan 24 00:19:02 +0800 2020",
                                                    "user": {"id": 7}} for i in ids]}})


HOT = "https://m.example.com/comments/hotflow?id=42&mid=42"
CHILD = "https://m.example.com/comments/hotFlowChild?cid=77"


def _chain(spark, rows):
    got = PG.comment_cursor_chain(caps(spark, rows)).collect()
    return {(r["level"], r["parent"]): (r["pages"], r["complete"], r["next_cursor"]) for r in got}


def test_cursor_chain_complete_and_gap(spark):
    full = [(1, HOT + "&max_id_type=0", root_page(5, [1])),
            (2, HOT + "&max_id=5&max_id_type=0", root_page(9, [2])),
            (3, HOT + "&max_id=9&max_id_type=0", root_page(0, [3]))]
    assert _chain(spark, full) == {("root", "42"): (3, True, None)}
    gap = [full[0], full[2]]
    assert _chain(spark, gap) == {("root", "42"): (1, False, "5")}


def test_cursor_chain_reply_end_error_and_latest_capture(spark):
    end = json.dumps({"ok": 0, "msg": "暂无数据"})
    err = json.dumps({"ok": 0, "msg": "busy"})
    page1 = json.dumps({"ok": 1, "max_id": 8, "max_id_type": 0, "data": [{"id": 1, "user": {}}]})
    rows = [(1, CHILD + "&max_id=0&max_id_type=0", page1),
            (2, CHILD + "&max_id=8&max_id_type=0", err, 1, 200, 10),
            # A later refetch of the same request wins.
            (3, CHILD + "&max_id=8&max_id_type=0", end, 1, 200, 20)]
    assert _chain(spark, rows) == {("reply", "77"): (1, True, None)}
    assert _chain(spark, rows[:2]) == {("reply", "77"): (1, False, "8")}
    # No page-1 capture: no row.
    assert _chain(spark, rows[1:]) == {}


def test_long_chain_needs_several_rounds(spark):
    rows = [(1, HOT + "&max_id_type=0", root_page(101, [1]))]
    for k in range(101, 140):
        rows.append((k, HOT + f"&max_id={k}&max_id_type=0", root_page(k + 1, [k])))
    rows.append((140, HOT + "&max_id=140&max_id_type=0", root_page(0, [140])))
    assert _chain(spark, rows) == {("root", "42"): (41, True, None)}


def card(mid, pinned=False):
    top = ' feedtype=\\"top\\"' if pinned else ""
    return (f'<div action-data=\\"cur_visible=0\\"   mid=\\"{mid}\\"{top}><a nick-name=\\"Ann\\"><\\/a>'
            f'<div class=\\"WB_from S_txt2\\"><a title=\\"2024-03-26 10:30\\"><\\/a>'
            f'<a action-type=\\"app_source\\">phone<\\/a><\\/div>'
            f'<span node-type=\\"forward_btn_text\\"><em>3<\\/em><\\/span>'
            f'<span node-type=\\"comment_btn_text\\"><em>评论<\\/em><\\/span>'
            f'<span node-type=\\"like_status\\"><em>1.5万<\\/em><\\/span><div node-type=\\"feed_list_repeat\\"')


HOME = ("https://www.example.com/p/1005052000000001/home?start_time=2024-03-25&end_time=2024-03-31"
        "&page={page}")
MORE = ("https://www.example.com/p/aj/v6/mblog/mbloglist?start_time=2024-03-25&end_time=2024-03-31"
        "&pagebar={bar}&id=1005052000000001&page={page}")
EMPTY_POSTS = "mid string, uid string, nick string, date string, source_file string"


def test_feed_cutoff_repeat_on_same_page(spark):
    rows = [(1, HOME.format(page=1), card("a")),
            (2, MORE.format(bar=0, page=1), card("b")),
            (3, MORE.format(bar=1, page=1), card("b")),
            (4, HOME.format(page=2), card("c"))]
    post_dump = spark.createDataFrame([], EMPTY_POSTS)
    kept = PS.feed_cutoff(caps(spark, rows), post_dump).orderBy("page", "part").collect()
    assert [(r["page"], r["part"], r["ended"]) for r in kept] == [(1, 0, True), (1, 1, True)]


def test_feed_cutoff_missing_part_is_not_ended(spark):
    rows = [(1, HOME.format(page=1), card("a")), (3, MORE.format(bar=1, page=1), card("b"))]
    post_dump = spark.createDataFrame([], EMPTY_POSTS)
    kept = PS.feed_cutoff(caps(spark, rows), post_dump).collect()
    assert [(r["part"], r["ended"]) for r in kept] == [(0, False)]


def test_card_fields_and_pinned(spark):
    body = card("42") + card("9", pinned=True) + '<div action-data=\\"cur_visible=0\\"   no mid'
    rows = PS.feed_card_rows(caps(spark, [(1, HOME.format(page=1), body)]))
    got = rows.where(F.col("card").isNotNull()).orderBy("position").collect()
    assert len(got) == 2
    first = got[0]
    assert (first["mid"], first["screen_name"], first["app_source"]) == ("42", "Ann", "phone")
    assert first["created_at"] == dt.datetime(2024, 3, 26, 10, 30)
    assert (first["forward_count"], first["comment_count"], first["like_count"]) == (3, 0, 15000)
    kept = PS.drop_pinned_cards(rows).collect()
    assert [r["mid"] for r in kept] == ["42"]


def test_pictures_skip_avatar(spark):
    def pics(n):
        imgs = "".join(f'<img src=\\"http:\\/\\/x\\/{i}.jpg\\">' for i in range(n))
        body = f'<div action-data=\\"cur_visible=0\\"   mid=\\"1\\">{imgs}<div node-type=\\"feed_list_repeat\\"'
        row = PS.feed_card_rows(caps(spark, [(1, HOME.format(page=1), body)])).collect()[0]
        return row["pictures"]
    assert pics(0) is None and pics(1) is None
    assert pics(3) == ["http://x/1.jpg", "http://x/2.jpg"]


def test_topics_and_links(spark):
    html = '#a#x#b##a#<a href="https:\\/\\/t.cn\\/1"><i>O</i>link</a><a href="u2">plain</a>'
    body = json.dumps({"data": {"html": html}})
    texts = PS.enriched_texts(caps(spark, [(1, "https://www.example.com/p/aj/mblog/getlongtext?mid=5", body)]))
    r = texts.collect()[0]
    assert r["content_topics"] == ["#a#", "#b#", "#a#"]
    assert r["urls"] == ["https://t.cn/1"]


def test_first_good_capture_prefers_lowest_attempt(spark):
    url = "https://www.example.com/p/aj/mblog/getlongtext?mid=5"
    rows = [(10, url, "{trunc", 1, 200, 5), (11, url, '{"data":{"html":"x"}}', 2, 200, 6),
            (12, url, None, 1, None, 1), (10, url, "{trunc", 1, 200, 5)]
    got = CP.first_good_capture(caps(spark, rows)).collect()
    assert [(r["capture_id"], r["attempt"]) for r in got] == [(10, 1)]


def test_classify_responses(spark):
    edges = "https://www.example.com/ajax/friendships/friends?page={p}&uid=3"
    rows = [(1, HOT, '{"ok": 0}'), (2, HOT, "not json"), (3, HOT, '{"ok": 1, "data": {}}'),
            (4, CHILD + "&max_id=0", '{"ok": 0, "msg": "暂无数据"}'), (5, CHILD + "&max_id=0", '{"ok": 0}'),
            (6, edges.format(p=1), "<html>200 OK</html>"), (7, edges.format(p=2), "<html>200 OK</html>"),
            (8, edges.format(p=1), '{"users": []}'), (9, edges.format(p=1), '{"users": [{"id": 1}]}'),
            (10, "https://www.example.com/p/aj/mblog/getlongtext?mid=1", '{"data": {"html": 3}}'),
            (11, "https://www.example.com/p/aj/mblog/getlongtext?mid=1", '{"data": {"html": "x"}}'),
            (12, HOT, '{"ok": 1}', 1, 500)]
    got = {r["capture_id"]: r["label"] for r in CM.classify_responses(caps(spark, rows)).collect()}
    assert got == {1: "error", 2: "error", 3: "ok", 4: "end", 5: "error", 6: "end", 7: "error",
                   8: "error", 9: "ok", 10: "error", 11: "ok", 12: "error"}


def test_edge_page_cap_rounds_up(spark):
    url = "https://www.example.com/ajax/friendships/friends?page={p}&uid=3"
    users = {"total_number": 100, "users": [{"id": i} for i in range(20)]}
    rows = [(p, url.format(p=p), json.dumps(users)) for p in range(1, 6)]
    got = PG.edge_page_cap(caps(spark, rows), cap=30).collect()
    assert sorted(r["page"] for r in got) == [1, 2]
    bad = rows[:2] + [(3, url.format(p=3), "oops")] + rows[3:]
    got = PG.edge_page_cap(caps(spark, bad), cap=2000).collect()
    assert sorted(r["page"] for r in got) == [1, 2]


def test_missing_edge_pages(spark):
    quota = spark.createDataFrame([(1, "fans", 0, 100), (2, "fans", 25, 100), (3, "fans", 100, 100)],
                                  "uid bigint, friendship string, stored bigint, target bigint")
    got = {}
    for r in PG.missing_edge_pages(quota).collect():
        got.setdefault(r["uid"], []).append(r["page"])
    assert {k: sorted(v) for k, v in got.items()} == {1: [1, 2, 3, 4, 5], 2: [2, 3, 4, 5]}


def test_pending_accounts_needs_exact_window(spark):
    seeds = spark.createDataFrame([(1,), (1,), (2,)], "uid bigint")
    ledger = spark.createDataFrame(
        [(dt.date(2022, 5, 1), dt.date(2022, 5, 10), "weibo", 1),
         (dt.date(2022, 5, 2), dt.date(2022, 5, 3), "second", 2)],
        "start_date date, end_date date, info_type string, uid bigint")
    weibo = ST.pending_accounts(seeds, ledger, "weibo", "2022-05-02", "2022-05-03")
    assert sorted(r["uid"] for r in weibo.collect()) == [1, 2]
    replies = ST.pending_accounts(seeds, ledger, "second_comment", "2022-05-02", "2022-05-03")
    assert sorted(r["uid"] for r in replies.collect()) == [1]


def test_stored_pages_and_new_comments(spark):
    rows = [(1, HOT + "&max_id_type=0", root_page(0, [1, 2, 3]))]
    c = caps(spark, rows)
    dump = spark.createDataFrame([("42", "1.0"), (" 42", "3")], "mid string, comment_id string")
    store = spark.createDataFrame([], "first_comment_id string, comment_id string")
    flags = CM.stored_comment_pages(c, dump, store).collect()
    assert [(r["first_id"], r["last_id"], r["skip"]) for r in flags] == [("1", "3", True)]
    new = CM.new_comments(CM.root_comments(c), CM.reply_comments(c), dump, store).collect()
    assert [(r["level"], r["parent"], r["comment_id"]) for r in new] == [("root", "42", "2")]


def test_approx_commenters_on_a_hot_post(spark):
    ids = list(range(3000))
    pages = [(k + 1, HOT + (f"&max_id={k}&max_id_type=0" if k else "&max_id_type=0"),
              json.dumps({"ok": 1, "data": {"max_id": k + 1, "data": [
                  {"id": i, "user": {"id": i % 700}} for i in ids[k * 100:(k + 1) * 100]]}}))
             for k in range(30)]
    got = CM.approx_post_commenters(CM.comments_with_authors(caps(spark, pages), "root")).collect()
    assert len(got) == 1 and got[0]["comments"] == 3000
    assert abs(got[0]["commenters"] - 700) / 700 <= 0.05


def test_csv_export_starts_with_bom(spark, tmp_path):
    from feedlake.sources import store as SS
    df = spark.createDataFrame([("2024-03-04", 'a "q", b', 1.5), ("2024-03-04", None, 2.0)],
                               "date string, name string, score double")
    path = str(tmp_path / "export")
    SS.export_csv(df.repartition(2), path, ["date", "name", "score"])
    import glob
    parts = [p for p in glob.glob(path + "/part-*") if open(p, "rb").read()]
    assert parts and all(open(p, "rb").read().startswith(b"\xef\xbb\xbfdate\t") for p in parts)
    back = SS.read_export(spark, path, ["date", "name", "score"]).collect()
    assert sorted((r["name"] or "", r["score"]) for r in back) == [("", "2.0"), ('a "q", b', "1.5")]
