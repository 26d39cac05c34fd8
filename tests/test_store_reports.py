"""Store reports against their reference SQL, at two scales and on the odd table copy."""

from __future__ import annotations

import pytest

from revlens.operators import reports
from revlens.plans import store_reports as jobs
from tests.oracle import assert_matches_sql

CASES = [
    ("sentiment_counts", reports.SENTIMENT_COUNTS_SQL),
    ("sentiment_overview", reports.SENTIMENT_OVERVIEW_SQL),
    ("sentiment_share", reports.SENTIMENT_SHARE_SQL),
    ("category_scorecard", reports.CATEGORY_SCORECARD_SQL),
    ("brand_scorecard", reports.BRAND_SCORECARD_SQL),
    ("product_scorecard", reports.PRODUCT_SCORECARD_SQL),
    ("monthly_trend", reports.MONTHLY_TREND_SQL),
    ("category_sentiment_counts", reports.CATEGORY_SENTIMENT_COUNTS_SQL),
    ("category_average_rating", reports.CATEGORY_AVERAGE_RATING_SQL),
    ("year_month_sentiment", reports.YEAR_MONTH_SENTIMENT_SQL),
    ("brand_negative_percentage", reports.BRAND_NEGATIVE_PERCENTAGE_SQL),
    ("product_volume", reports.PRODUCT_VOLUME_SQL),
    ("top_negative_categories", reports.TOP_NEGATIVE_CATEGORIES_SQL),
    ("most_negative_groups", reports.MOST_NEGATIVE_GROUPS_SQL),
    ("most_positive_groups", reports.MOST_POSITIVE_GROUPS_SQL),
    ("trend_change", reports.TREND_CHANGE_SQL),
    ("brand_scorecard_folded", reports.BRAND_SCORECARD_FOLDED_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_report_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    assert_matches_sql(getattr(jobs, name)(spark, tables), sql, tables)


def test_folding_merges_case_and_accents_only(spark):
    import datetime as dt
    # Made-up store rows: spellings of one brand, a padded spelling and a null brand.
    spellings = ["Nimbus", "NIMBUS", "nimbús", " Nimbus", None]
    rows = [(f"{i:064x}", "p", spellings[i % 5], "c", dt.date(2019, 1, 1), None, "", "x",
             "Negative" if i % 7 == 0 else "Positive", None, None) for i in range(300)]
    store = spark.createDataFrame(rows, "review_id string, product string, brand string, category string, "
                                        "review_date date, rating decimal(2,1), review_title string, "
                                        "review_text string, sentiment string, predicted_sentiment string, "
                                        "created_at timestamp")
    got = {r.brand: r.review_count for r in reports.brand_scorecard_folded(store).collect()}
    assert got == {"NIMBUS": 180, " Nimbus": 60, None: 60}
