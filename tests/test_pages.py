"""Made-up pages that are cut off, deeply nested or followed by other text."""

import datetime as dt

import pytest

from feedlake.operators import comments as CM

CAPTURES = ("capture_id long, url string, request_body string, attempt int, status int, fetched_at timestamp_ntz, "
            "body string")


def captures(spark, pages):
    at = dt.datetime(2024, 3, 1)
    return spark.createDataFrame([(i, url, None, 1, 200, at, body) for i, (url, body) in enumerate(pages)], CAPTURES)


INFO = (r'<span class=\"pt_title S_txt2\">昵称：<\/span><span class=\"pt_detail\">A b<\/span>\r\n'
        r'<span class=\"pt_title S_txt2\">公司：<\/span><span class=\"pt_detail\">\r\n<a href=\"x\">Acme<\/a> (2010)<br\/>Oslo<\/span>'
        r'<a target=\"_blank\" node-type=\"tag\" href=\"y\"><span class=\"W_arrow\">i<\/span>mu sic<\/a>'
        r'<div class=\"pf_intro\" title=\"writes\">writes<\/div>'
        r'<span class=\"pt_title S_txt2\">简介：<\/span><span class=\"pt_detail\">all done<\/span>')


@pytest.mark.parametrize("body,label", [
    ('{"ok":1,"data":{}}', "ok"), (' {"ok":1}\n', "ok"), ('{"ok":0}', "error"), ('{"ok":1} <script>f(){}', "error"),
    ('{"ok":1}]', "error"), ('{"ok":1}] , [1]', "error"), ('{"ok":1}, {"ok":1}', "error"), ('{"ok":1', "error"), ("", "error"),
])
def test_text_around_json_is_an_error(spark, body, label):
    rows = CM.classify_responses(captures(spark, [("https://m.example.com/comments/hotflow?id=5&mid=5&max_id_type=0", body)]))
    assert [r.label for r in rows.collect()] == [label]
