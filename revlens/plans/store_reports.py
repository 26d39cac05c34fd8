"""Report jobs over the prediction store.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected. With `merges_dir`, the folder that store merges write
to, it reports on the store as the last complete merge left it. The store is read once per
job with only the columns the report uses (Parquet column pruning).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import products, reports, terms, trends
from revlens.plans.store_jobs import current_store
from revlens.sources.tables import review_predictions


def _job(report: Callable[[DataFrame], DataFrame]) -> Callable[..., DataFrame]:
    """The report over the store as a job of (spark, tables_dir, merges_dir)."""
    @wraps(report)
    def run(spark: SparkSession, tables_dir: str, merges_dir: str | None = None) -> DataFrame:
        return report(review_predictions(spark, tables_dir) if merges_dir is None
                      else current_store(spark, tables_dir, merges_dir))
    return run


sentiment_counts = _job(reports.sentiment_counts)
sentiment_overview = _job(reports.sentiment_overview)
sentiment_share = _job(reports.sentiment_share)
category_scorecard = _job(reports.category_scorecard)
brand_scorecard = _job(reports.brand_scorecard)
brand_scorecard_folded = _job(reports.brand_scorecard_folded)
product_scorecard = _job(reports.product_scorecard)
monthly_trend = _job(reports.monthly_trend)
category_sentiment_counts = _job(reports.category_sentiment_counts)
category_average_rating = _job(reports.category_average_rating)
year_month_sentiment = _job(reports.year_month_sentiment)
brand_negative_percentage = _job(reports.brand_negative_percentage)
product_volume = _job(reports.product_volume)
top_negative_categories = _job(reports.top_negative_categories)
most_negative_groups = _job(reports.most_negative_groups)
most_positive_groups = _job(reports.most_positive_groups)
trend_change = _job(reports.trend_change)
review_model_text = _job(terms.review_model_text)
review_terms = _job(terms.review_terms)
negative_terms = _job(terms.negative_terms)
negative_terms_approx = _job(terms.negative_terms_approx)
product_negative_terms = _job(terms.product_negative_terms)
product_list = _job(products.product_list)
product_metadata = _job(products.product_metadata)
product_labels = _job(products.product_labels)
product_sentiment = _job(products.product_sentiment)
recent_reviews = _job(products.recent_reviews)
negative_reviews = _job(terms.negative_reviews)
worsening_groups = _job(trends.worsening_groups)
rising_complaints = _job(trends.rising_complaints)
