"""Cursor chains that run into a loop count each page once."""

from feedlake.operators.paging import START, resolve_chains

SCHEMA = "level string, parent string, key string, cursor_in string, label string, cursor_out string"


def chain(parent, cursors):
    keys = [START, *cursors]
    return [("root", parent, key, key, "ok", after) for key, after in zip(keys, cursors)]


def test_loops_and_plain_chains(spark):
    rows = chain("plain", ["1", "2", "3", "0"])
    rows += chain("self", ["7", "7"])
    rows += chain("ring", [str(i) for i in range(10, 40)] + ["25"])
    rows += chain("gap", ["5"])
    # A second loop that page 1 never reaches.
    rows += [("root", "plain", a, a, "ok", b) for a, b in (("90", "91"), ("91", "90"))]
    got = {r.parent: (r.pages, r.term, r.next_cursor) for r in resolve_chains(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"plain": (4, "complete", None), "self": (2, "loop", "7"), "ring": (31, "loop", "25"),
                   "gap": (1, "missing", "5")}
