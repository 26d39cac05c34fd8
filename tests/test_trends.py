"""Worsening groups and rising complaints against reference SQL and on small stores built here."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest

from revlens.functions.numeric import exact_order
from revlens.operators import trends
from revlens.plans import store_reports
from tests.oracle import assert_matches_sql

STORE = ("review_id string, product string, brand string, category string, review_date date, review_text string, "
         "sentiment string")


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name", ["worsening_groups", "rising_complaints"])
def test_matches_sql(spark, request, which, name):
    tables = request.getfixturevalue(which)
    assert_matches_sql(getattr(store_reports, name)(spark, tables), getattr(trends, f"{name.upper()}_SQL"), tables)


def test_fractions_are_ordered_exactly(spark):
    big = 10 ** 9
    pairs = [(1, 3), (2, 6), (big - 1, big), (big - 2, big - 1), (0, 7), (big ** 2 - 1, big ** 2), (2, 1), (10 ** 8, 3 * 10 ** 8 + 1)]
    rows = spark.createDataFrame(pairs, "a long, b long").select("a", "b", *[c.alias(n) for c, n in zip(exact_order("a", "b"), "xy")])
    places = {(r.x, r.y): Fraction(r.a, r.b) for r in rows.collect()}
    assert len(places) == len({Fraction(*p) for p in pairs})
    assert [places[k] for k in sorted(places)] == sorted(places.values())


def group(name, recent, earlier):
    """Rows of a category: (all, negative) in the recent and in the earlier window."""
    for date, (n, negative) in ((dt.date(2019, 2, 1), recent), (dt.date(2018, 2, 28), earlier)):
        yield from ((None, None, "b", name, date, "x", "Negative" if i < negative else "Positive") for i in range(n))


def test_floor_ties_and_windows(spark):
    rows = [*group("fell", (30, 3), (30, 6)), *group("b", (30, 10), (30, 5)), *group(None, (60, 20), (60, 10)),
            *group("a", (90, 30), (90, 15)), *group("small", (29, 29), (40, 0)), *group("new", (50, 50), (29, 0)),
            (None, None, "b", "a", None, "x", "Negative"), (None, None, "b", "a", dt.date(2017, 2, 28), "x", "Negative")]
    got = trends.worsening_groups(spark.createDataFrame(rows, STORE)).where("level = 'category'").orderBy("rank").collect()
    assert [(r["rank"], r["name"], r.recent_count) for r in got] == [(1, None, 60), (2, "a", 90), (3, "b", 30), (4, "fell", 30)]
    assert got[3].change == pytest.approx(-10)


def test_rising_terms_count_texts_once_and_need_earlier_years(spark):
    bodies = [("c", 2015, "hinge"), ("c", 2015, "cable"), ("c", 2017, "cable cable"), ("c", 2017, "cable"), ("c", 2017, "the"),
              ("c", 2017, "strap"), (None, 2016, "cable"), (None, 2018, "strap"), (None, 2018, "strap"), ("d", 2018, "cable"),
              ("d", 2018, "cable")]
    rows = [(str(i), "p", "b", c, dt.date(y, 6, 1), text, "Negative") for i, (c, y, text) in enumerate(bodies)]
    rows += [("x", "p", "b", "c", None, "cable", "Negative"), ("y", "p", "b", "c", dt.date(2014, 1, 1), "cable", "Positive")]
    got = trends.rising_complaints(spark.createDataFrame(rows, STORE)).collect()
    # Half of the texts of 2017 hold "cable", as half of those before: no rise.
    assert [(r.category, r.review_year, r.term, r.text_count, r.earlier_share) for r in got] == [(None, 2018, "strap", 2, 0.0)]
    assert trends.rising_complaints(spark.createDataFrame([], STORE)).count() == 0
    assert trends.worsening_groups(spark.createDataFrame([], STORE)).count() == 0
