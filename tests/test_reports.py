"""Growth, topic and edge attribute reports on small hand-made rows."""

import datetime as dt
import json

from feedlake.operators import activity as AC
from feedlake.sources.tables import Tables
from tests.conftest import folder


def test_growth_skips_unknown_counts(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    rows = [(1, days[0], 100, 7), (1, days[0], 90, 7), (1, days[1], -1, 5), (1, days[2], 130, -1), (2, None, 1, 1)]
    got = AC.account_growth(spark.createDataFrame(rows, "uid long, spider_time date, fans_num long, post_num long"))
    assert sorted(map(tuple, got.collect())) == [
        (1, days[0], 100, None, 7, None), (1, days[1], None, None, 5, -2), (1, days[2], 130, 30, None, None)]


def test_topics_by_week(spark):
    rows = [(" 1", "7", "2024-01-03 10:00", "#a#,#b#", "2", "1万", "x"), ("1", "7", "2024-01-03 10:00", "#a#", "3", "0", ""),
            ("2", "?", "2024-01-01 00:00", "#a#,#a#", "1", "", "1"), ("3", "8", "2024-01-08 00:00", "#a#", "", "", ""),
            ("4", "8", "soon", "#a#", "1", "1", "1"), (None, "8", "2024-01-08 00:00", "#a#", "1", "1", "1")]
    got = AC.topic_trends(spark.createDataFrame(
        rows, "mid string, uid string, date string, content_topics string, forward_count string, comment_count string, like_count string"))
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    assert sorted(map(tuple, got.select("topic", "week", "posts", "accounts", "engagement", "prev_posts").collect())) == [
        ("#a#", first, 2, 1, 3 + 10000 + 2, 0), ("#a#", second, 1, 1, 0, 2), ("#b#", first, 1, 1, 10002, 0)]
