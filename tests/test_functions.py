"""Column builders on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revlens.functions import numeric, parsing, text
from revlens.operators import reports, terms


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("out")).first().out


@pytest.mark.parametrize("raw,expected", [
    ("Cable frays -- see HTTP://docs.shop.test/q1 today", "cable frays see today"),
    (None, ""),
    ("Café", "caf"),
    ("see www.shop.example/x?y=1 now", "see now"),
    ("go to http:// there", "go to http there"),
    ("url https://x.example/ good", "url good"),
    ("tab\tand\nnewline", "tab and newline"),
])
def test_clean_text(spark, raw, expected):
    assert one(spark, text.clean_text, raw) == expected


def test_model_text_keeps_negations(spark):
    df = spark.createDataFrame([("Never again", "The hinge was no match for wind")], "t string, b string")
    assert df.select(text.model_text("t", "b").alias("m")).first().m == "never hinge no match wind"


def test_stop_list():
    assert len(text.ENGLISH_STOP_WORDS) == 318 and len(text.STOP_WORDS) == 311
    assert "not" not in text.STOP_WORDS and "cannot" not in text.STOP_WORDS and "the" in text.STOP_WORDS


@pytest.mark.parametrize("body,expected", [
    ("I don't like it", ["don", "like", "don like"]),
    ("can't", []),
    ("", []),
    ("a b c", []),
    ("great product great", ["great", "product", "great", "great product", "product great"]),
])
def test_ngram_terms(spark, body, expected):
    df = spark.createDataFrame([(body,)], "b string").select(text.model_text(F.lit(""), F.col("b")).alias("m"))
    df = terms.with_terms(df, "m")
    assert df.first().terms == expected


@pytest.mark.parametrize("raw,expected", [
    ("5", 5.0), (" 4", 4.0), ("5.0", 5.0), ("4.5", 4.5), ("0", 0.0), ("n/a", None), (None, None), ("5d", None),
])
def test_parse_rating(spark, raw, expected):
    assert one(spark, parsing.parse_rating, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("2019-03-25T00:00:00.000Z", dt.date(2019, 3, 25)),
    ("2017-01-03T23:30:00-05:00", dt.date(2017, 1, 4)),
    ("2010-09-24", dt.date(2010, 9, 24)),
    ("03/25/2019", None), ("not a date", None), (None, None), ("2019-02-30", None),
])
@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_parse_review_date_any_session_zone(spark, raw, expected, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert one(spark, parsing.parse_review_date, raw) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sentiment_labels(spark):
    df = spark.createDataFrame([(float(r),) for r in range(1, 6)], "r double")
    got = [r.s for r in df.orderBy("r").select(parsing.sentiment_label("r").alias("s")).collect()]
    assert got == ["Negative", "Negative", "Neutral", "Positive", "Positive"]


def test_review_key_known_value(spark):
    # A made-up review whose key was computed independently.
    df = spark.createDataFrame([("P1", "Kindle", "Great", "Works well", 5.0, dt.date(2019, 3, 25))],
                               "id string, p string, t string, x string, r double, d date")
    key = df.select(parsing.review_key("id", "p", "t", "x", "r", "d").alias("k")).first().k
    assert key == "06019f1d55f72f89ba2be29371e782ecf7b2c9856186ca694ddffb41c16ba15f"


def test_rounding_half_away_exact(spark):
    df = spark.createDataFrame([(201, 200), (1, 8), (1, 3), (2, 3)], "a long, b long")
    got = [r.x for r in df.select(numeric.rounded_ratio("a", "b").alias("x")).collect()]
    assert got == [1.01, 0.13, 0.33, 0.67]


def test_percentages_of_counts(spark):
    # Of 16 reviews, 4, 2 and 10 are a quarter, an eighth and the rest.
    df = spark.createDataFrame([(16, 4, 2, 10)], "review_count long, negative_count long, neutral_count long, "
                                                "positive_count long")
    r = reports.add_percentages(df).first()
    assert (r.negative_percentage, r.neutral_percentage, r.positive_percentage) == (25.0, 12.5, 62.5)


def _store(spark, rows):
    return spark.createDataFrame(
        [(f"{i:064x}", p, b, c, dt.date(2019, 1, 1), None, "", body, s, None, None)
         for i, (p, b, c, body, s) in enumerate(rows)],
        "review_id string, product string, brand string, category string, review_date date, "
        "rating decimal(2,1), review_title string, review_text string, sentiment string, "
        "predicted_sentiment string, created_at timestamp")


def test_overview_zero_fills(spark):
    store = _store(spark, [("p", "b", "c", "x", "Negative")] * 1 + [("p", "b", "c", "x", "Positive")] * 3)
    got = {r.sentiment: (r.review_count, r.percentage) for r in reports.sentiment_overview(store).collect()}
    assert got == {"Negative": (1, 25.0), "Neutral": (0, 0.0), "Positive": (3, 75.0)}


def _negative_terms(spark, bodies):
    store = _store(spark, [("p", "b", "c", body, "Negative") for body in bodies] + [("p", "b", "c", "squeaky", "Positive")])
    return [(r["rank"], r.term, r["count"]) for r in terms.negative_terms(store).orderBy("rank").collect()]


def test_terms_of_one_text_among_several_do_not_count(spark):
    assert _negative_terms(spark, ["squeaky squeaky squeaky wheel", "dull blade"]) == []
    # A text that cleans down to nothing is still a second text.
    assert _negative_terms(spark, ["squeaky wheel", "?! the"]) == []
    # Null and empty bodies are no texts, so the only one sets its own floor.
    assert _negative_terms(spark, ["squeaky squeaky", None, ""]) == [(1, "squeaky", 2), (2, "squeaky squeaky", 1)]


def test_ties_at_the_last_rank_go_by_term(spark):
    words = [f"part{i:02d}" for i in range(20)]
    got = _negative_terms(spark, [" ".join(words)])  # 20 words and 19 pairs, each once
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    assert got == [(rank, term, 1) for rank, term in enumerate(sorted(words + pairs)[:25], 1)]


def test_floor_is_inclusive(spark):
    rows = [("p", "b", "A", "x", "Negative")] * 30 + [("p", "b", "B", "x", "Negative")] * 29
    got = [r.category for r in reports.category_scorecard(_store(spark, rows)).collect()]
    assert got == ["A"]


@pytest.mark.parametrize("raw", ["5\n", "2019-03-25\n", "2019-03-25T10:00:00Z\n"])
def test_values_with_a_line_break_do_not_parse(spark, raw):
    assert one(spark, parsing.parse_rating, raw) is None
    assert one(spark, parsing.parse_review_date, raw) is None


def test_terms_are_counted_inside_their_row(spark):
    rows = [(0, ["b", "a", "b", "a b", "b"]), (1, []), (2, ["a"])]
    got = text.counted_terms(spark.createDataFrame(rows, "id int, terms array<string>")).orderBy("id").collect()
    assert [[tuple(c) for c in r.counts] for r in got] == [[("a", 1), ("a b", 1), ("b", 3)], [], [("a", 1)]]
