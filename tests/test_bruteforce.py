"""Extractors against small plain-Python versions of the same rules, on real test tables.

The Python versions read the rows one by one with ``json`` and ``re``; they share no code with
the Spark jobs, so agreement checks the Spark plans (picks, explodes, joins), not just regexes.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from urllib.parse import parse_qs, urlsplit

import pyarrow.parquet as pq
import pytest

from feedlake.plans import jobs
from tests.conftest import folder

DATA = ["sf0.01", "odd"]


def _captures(name):
    rows = pq.read_table(f"{folder(name)}/captures.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        if r["capture_id"] not in seen:
            seen.add(r["capture_id"])
            out.append(r)
    return out


def _path(url):
    return urlsplit(url).path


def _q(url):
    return {k: v[0] for k, v in parse_qs(urlsplit(url).query, keep_blank_values=True).items()}


def _good(r):
    return r["status"] == 200 and r["body"] is not None


def _first_good(rows):
    best = {}
    for r in rows:
        if not _good(r):
            continue
        k = (r["url"], r["request_body"])
        o = (r["attempt"], r["fetched_at"], r["capture_id"])
        if k not in best or o < best[k][0]:
            best[k] = (o, r)
    return [v[1] for v in best.values()]


def _load(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("data", DATA)
def test_root_comments(spark, data):
    want = {}
    for r in _captures(data):
        if _path(r["url"]) != "/comments/hotflow" or not _good(r):
            continue
        j = _load(r["body"])
        if not isinstance(j, dict) or j.get("ok") != 1:
            continue
        mid = _q(r["url"]).get("mid")
        for pos, e in enumerate((j.get("data") or {}).get("data") or []):
            key = (mid, str(e["id"]))
            order = (r["fetched_at"], r["capture_id"], pos)
            if key not in want or order < want[key][0]:
                badge = (e.get("comment_badge") or [{}])[0].get("name") if e.get("comment_badge") else None
                want[key] = (order, (e.get("floor_number"), e.get("source"), badge))
    got = {(r["mid"], r["comment_id"]): (r["floor_number"], r["source"], r["comment_badge"])
           for r in jobs.root_comments(spark, folder(data)).collect()}
    assert got == {k: v[1] for k, v in want.items()}


@pytest.mark.parametrize("data", DATA)
def test_follow_edges(spark, data):
    want = set()
    for r in _first_good(_captures(data)):
        if _path(r["url"]) != "/ajax/friendships/friends":
            continue
        j = _load(r["body"])
        if not isinstance(j, dict) or not isinstance(j.get("users"), list):
            continue
        q = _q(r["url"])
        friendship = "fans" if q.get("relate") == "fans" else "followers"
        for pos, u in enumerate(j["users"]):
            uid = int(q["uid"]) if q.get("uid", "").isdigit() else None
            want.add((friendship, uid, int(u["id"]) if u.get("id") is not None else None,
                      u.get("name"), int(q["page"]) if q.get("page", "").isdigit() else None, pos))
    got = {(r["friendship"], r["uid"], r["id"], r["name"], r["page"], r["position"])
           for r in jobs.follow_edges(spark, folder(data)).collect()}
    assert got == want


CARD = re.compile(r'<div action-data=\\"cur_visible=0\\"   (.*?)<div node-type=\\"feed_list_repeat\\"', re.S)


@pytest.mark.parametrize("data", DATA)
def test_feed_cards_and_headers(spark, data):
    want = set()
    for r in _first_good(_captures(data)):
        p = _path(r["url"])
        if not (re.fullmatch(r"/p/[^/]+/home", p) or p == "/p/aj/v6/mblog/mbloglist"):
            continue
        for pos, c in enumerate(CARD.findall(r["body"])):
            mid = re.search(r'mid=\\"(.*?)\\"', c, re.S)
            title = re.search(r'WB_from S_txt2.*?title=\\"(.*?)\\"', c, re.S)
            created = None
            if title and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}", title.group(1)):
                try:
                    created = dt.datetime.strptime(title.group(1), "%Y-%m-%d %H:%M")
                except ValueError:
                    created = None
            want.add((r["capture_id"], pos, mid.group(1) if mid else None, created))
    got = {(r["capture_id"], r["position"], r["mid"], r["created_at"])
           for r in jobs.post_headers(spark, folder(data)).collect()}
    assert got == want


@pytest.mark.parametrize("data", DATA)
def test_page_config_and_grade(spark, data):
    grades = {"approve": "黄V", "approve_co": "蓝V", "approve_gold": "红V"}
    best = {}
    for r in _captures(data):
        m = re.fullmatch(r"/(\d+)", _path(r["url"]))
        if not m or not _good(r):
            continue
        uid = int(m.group(1))
        if uid not in best or (r["fetched_at"], r["capture_id"]) < best[uid][0]:
            best[uid] = ((r["fetched_at"], r["capture_id"]), r["body"])
    want = {}
    for uid, (_, body) in best.items():
        pid = re.search(r"\$CONFIG\['page_id'\]='([^']*)'", body)
        code = re.search(r'title=.*?icon_pf_(.*?)\\"', body)
        code = code.group(1) if code else None
        grade = None if code is None else grades.get(code, "其他")
        want[uid] = (pid.group(1) if pid and pid.group(1).isdigit() else None, code, grade)
    pc = {r["uid"]: r["page_id"] for r in jobs.page_config(spark, folder(data)).collect()}
    ag = {r["uid"]: (r["grade_code"], r["authentication_grade"])
          for r in jobs.account_grade(spark, folder(data)).collect()}
    assert {u: (pc[u],) + ag[u] for u in pc} == want


@pytest.mark.parametrize("data", DATA)
def test_classify_counts(spark, data):
    labels = defaultdict(int)
    for r in jobs.classify_responses(spark, folder(data)).collect():
        labels[(r["kind"], r["label"])] += 1
    kinds = {"/comments/hotflow": "comments", "/comments/hotFlowChild": "replies",
             "/ajax/friendships/friends": "edges_json", "/p/aj/mblog/getlongtext": "longtext"}
    want = defaultdict(int)
    for r in _captures(data):
        kind = kinds.get(_path(r["url"]))
        if kind is None:
            continue
        j = _load(r["body"]) if _good(r) else None
        if not _good(r):
            label = "error"
        elif kind == "comments":
            label = "error" if j is None or (isinstance(j, dict) and j.get("ok") == 0) else "ok"
        elif kind == "replies":
            if isinstance(j, dict) and j.get("ok") == 0 and j.get("msg") == "暂无数据":
                label = "end"
            elif j is None or (isinstance(j, dict) and j.get("ok") == 0):
                label = "error"
            else:
                label = "ok"
        elif kind == "edges_json":
            if j is None:
                label = "end" if _q(r["url"]).get("page") == "1" and "200 OK" in r["body"] else "error"
            else:
                label = "ok" if isinstance(j, dict) and isinstance(j.get("users"), list) and j["users"] else "error"
        else:
            html = (j.get("data") or {}).get("html") if isinstance(j, dict) and isinstance(j.get("data"), dict) else None
            label = "ok" if isinstance(html, str) else "error"
        want[(kind, label)] += 1
    assert dict(labels) == dict(want)
