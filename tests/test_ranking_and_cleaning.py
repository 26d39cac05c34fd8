"""The distributed ranker and cleaning edge cases on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revlens.operators import cleaning
from revlens.operators.ranking import top_k, with_rank
from revlens.sources.tables import EXPORT_COLUMNS


def test_rank_spans_many_partitions(spark):
    df = spark.range(0, 50_000, numPartitions=7).select(
        (F.col("id") * 7919 % 50_000).alias("v"), (F.col("id") % 3).alias("g"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = with_rank(df, [F.col("g").desc(), F.col("v").asc()])
        rows = ranked.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    by_rank = sorted(rows, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 50_001))
    assert [(r.g, r.v) for r in by_rank] == sorted(((r.g, r.v) for r in rows), key=lambda t: (-t[0], t[1]))


def test_small_input_ranked_in_one_task(spark):
    df = spark.range(0, 500).select((F.col("id") * 37 % 500).alias("v"))
    got = sorted((r["rank"], r.v) for r in with_rank(df, [F.col("v").asc()]).collect())
    assert got == [(i + 1, i) for i in range(500)]


def test_top_k_ranks(spark):
    df = spark.range(0, 1000).select((F.col("id") * 37 % 1000).alias("v"))
    got = [(r["rank"], r.v) for r in top_k(df, [F.col("v").desc()], 5).collect()]
    assert sorted(got) == [(1, 999), (2, 998), (3, 997), (4, 996), (5, 995)]


def _raw(spark, rows):
    """Made-up export rows: every column text; unspecified columns null."""
    full = [tuple(r.get(c) for c in EXPORT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in EXPORT_COLUMNS))


BASE = {"id": "P1", "name": " Kettle ", "brand": " Acme ", "primary_categories": "Home",
        "reviews_date": "2019-03-25T00:00:00.000Z", "reviews_rating": "5", "reviews_title": "Great",
        "reviews_text": "Works well", "reviews_username": "ann"}


def test_cleaning_edge_cases(spark):
    rows = [
        BASE,
        {**BASE, "reviews_username": "bob"},               # a twin: same key, other username
        {**BASE, "reviews_rating": " 4", "reviews_text": "ok"},
        {**BASE, "reviews_rating": "0"},
        {**BASE, "reviews_rating": "4.5"},
        {**BASE, "reviews_rating": "n/a"},
        {**BASE, "reviews_text": "   "},                   # blank body: dropped
        {**BASE, "reviews_text": "\n"},                    # a lone newline is not a space: kept
        {**BASE, "reviews_date": "03/25/2019"},
        {**BASE, "name": "  "},
        BASE,                                              # an exact repeat
    ]
    r = cleaning.clean_reviews(_raw(spark, rows)).collect()
    assert len(r) == 4
    twins = [x for x in r if x.review_text == "Works well"]
    assert {x.username for x in twins} == {"ann", "bob"} and len({x.review_id for x in twins}) == 1
    assert all(x.product == "Kettle" and x.brand == "Acme" and x.review_date == dt.date(2019, 3, 25) for x in r)
    assert {x.rating for x in r} == {5.0, 4.0}
    rejects = {tuple(x.reasons) for x in cleaning.cleaning_rejects(_raw(spark, rows)).collect()}
    assert rejects == {("bad_rating",), ("empty_text",), ("bad_date",), ("empty_product",)}
