"""Judging captures equals a plain comparison of every capture with every list entry."""

import datetime as dt
import random

import duckdb
import pandas as pd

from flightlens.llm.url_lists import BLOCKED_PAGES_SQL, judge_captures

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
CAPTURES = "page_id long, url string, fetched_at timestamp"
CHANGES = "list string, domain string, path string, changed_at timestamp, added boolean"


def _hour(n):
    return None if n is None else START + dt.timedelta(hours=n)


def _frame(rows, schema):
    return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])


def test_judged_captures_equal_a_comparison_with_every_entry(spark):
    """Made-up hosts with repeated, nested and odd entries; one domain lists many paths."""
    pick = random.Random(5)
    hosts = ["a.example", "www.a.example", "B.example", "x.y.b.example", "ba.example", "c_d.example", "example"]
    paths = ["", "/", "/en", "/en/", "/en/x?q=/no", "/english", "/p_1/a", "/px1/a", "#top", "?q=1"]
    captures = [(n, f"http://{pick.choice(hosts)}{pick.choice(paths)}", _hour(pick.randrange(40))) for n in range(300)]
    captures += [(300, None, _hour(3)), (301, "no address", _hour(3)), (302, "http://a.example/", None), (303, "", _hour(3))]
    changes = [(pick.choice(["allow", "adult", "malware"]), pick.choice(hosts), pick.choice(["/", "/en/", "/en", "/p_1", None]),
                _hour(pick.randrange(40)), pick.random() < 0.6) for _ in range(120)]
    changes += [("adult", "a.example", f"/p{n}", _hour(0), True) for n in range(200)]
    changes += [(None, "a.example", "/", _hour(0), True), ("adult", None, "/", _hour(0), True), ("adult", "example", "/", None, True)]

    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    con.register("captures", _frame(captures, CAPTURES))
    con.register("changes", _frame(changes, CHANGES))
    expected = {page: (matched, blocked) for page, matched, blocked in con.sql(BLOCKED_PAGES_SQL).fetchall()}

    judged = judge_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(changes, CHANGES)).collect()
    assert len(judged) == len(captures)
    assert {r.page_id: (r.matched, r.blocked) for r in judged} == expected
    assert len({blocked for _, blocked in expected.values()}) == 2


def test_repeated_captures_stay_row_for_row(spark):
    captures = spark.createDataFrame([(1, "http://a.example/x", _hour(1))] * 3, CAPTURES)
    changes = spark.createDataFrame([("adult", "a.example", None, _hour(0), True)], CHANGES)
    assert [r.matched for r in judge_captures(captures, changes).collect()] == [["adult"]] * 3
    assert [r.matched for r in judge_captures(captures, changes.limit(0)).collect()] == [[]] * 3
