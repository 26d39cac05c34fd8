"""Product drill-down tables, computed for all products in one job each."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import BLANK_PATTERN, is_blank
from revlens.operators.ranking import with_rank
from revlens.operators.reports import COUNT_COLUMNS, PERCENT_COLUMNS, add_percentages, label_counts

PLACEHOLDER = "Not available in database"
UNTITLED = "Untitled review"
NO_TEXT = "(No review text)"
RECENT_PER_LABEL = 3


def product_list(store: DataFrame) -> DataFrame:
    """Distinct products in ascending binary order, ranked from 1."""
    return with_rank(store.select("product").distinct(), [F.col("product").asc_nulls_first()])


def product_metadata(store: DataFrame) -> DataFrame:
    """Distinct (product, brand, category) triples as stored."""
    return store.select("product", "brand", "category").distinct()


def _joined_values(col: str):
    """Sorted distinct non-blank values joined by '; ', or the placeholder.

    collect_set is fed distinct values only (partial aggregation removes repeats
    in each task), so its size is the number of distinct brands or categories of a
    product, not its number of reviews.
    """
    values = F.array_sort(F.collect_set(F.when(~is_blank(col), F.col(col))))
    return F.when(F.size(values) > 0, F.array_join(values, "; ")).otherwise(F.lit(PLACEHOLDER))


def product_labels(store: DataFrame) -> DataFrame:
    """Per product: display strings of its brands and of its categories."""
    return store.groupBy("product").agg(_joined_values("brand").alias("brands"),
                                        _joined_values("category").alias("categories"))


def product_sentiment(store: DataFrame) -> DataFrame:
    """Per product: total and zero-filled count and share of each label, no floor."""
    return add_percentages(label_counts(store, ["product"])).select("product", *COUNT_COLUMNS, *PERCENT_COLUMNS)


def recent_reviews(store: DataFrame, per_label: int = RECENT_PER_LABEL) -> DataFrame:
    """The latest reviews of each product for each label, with display placeholders.

    The row_number filter is planned as a window group limit: each map task keeps
    only its best `per_label` rows per (product, label) before the shuffle, so a
    product holding a third of the store still sends a handful of rows.
    """
    latest = Window.partitionBy("product", "sentiment").orderBy(
        F.col("review_date").desc_nulls_last(), F.col("review_id").asc())
    ranked = store.withColumn("rank", F.row_number().over(latest)).where(F.col("rank") <= per_label)

    def blank(c: str):
        return F.col(c).isNull() | (F.col(c) == "")

    return ranked.select(
        "product", "sentiment", F.col("rank").cast("int").alias("rank"), "review_id",
        F.when(blank("review_title"), F.lit(UNTITLED)).otherwise(F.col("review_title")).alias("review_title"),
        F.when(blank("review_text"), F.lit(NO_TEXT)).otherwise(F.col("review_text")).alias("review_text"),
        "rating", "review_date")


# Reference SQL (DuckDB dialect).

PRODUCT_LIST_SQL = """
SELECT row_number() OVER (ORDER BY product ASC NULLS FIRST)::INTEGER AS rank, product
FROM (SELECT DISTINCT product FROM review_predictions)
"""

PRODUCT_METADATA_SQL = "SELECT DISTINCT product, brand, category FROM review_predictions"


def _joined_sql(col: str) -> str:
    values = (f"list_sort(list_distinct(list({col}) FILTER (WHERE {col} IS NOT NULL AND "
              f"NOT regexp_matches({col}, '{BLANK_PATTERN}'))))")
    return f"CASE WHEN len({values}) > 0 THEN array_to_string({values}, '; ') ELSE '{PLACEHOLDER}' END"


PRODUCT_LABELS_SQL = f"""
SELECT product, {_joined_sql('brand')} AS brands, {_joined_sql('category')} AS categories
FROM review_predictions GROUP BY product
"""

PRODUCT_SENTIMENT_SQL = """
WITH g AS (SELECT product, count(*)::BIGINT AS review_count,
                  count_if(sentiment = 'Negative')::BIGINT AS negative_count,
                  count_if(sentiment = 'Neutral')::BIGINT AS neutral_count,
                  count_if(sentiment = 'Positive')::BIGINT AS positive_count
           FROM review_predictions GROUP BY product)
SELECT *, 100.0::DOUBLE * negative_count / review_count AS negative_percentage,
       100.0::DOUBLE * neutral_count / review_count AS neutral_percentage,
       100.0::DOUBLE * positive_count / review_count AS positive_percentage
FROM g
"""

RECENT_REVIEWS_SQL = f"""
SELECT product, sentiment, rank, review_id,
       CASE WHEN review_title IS NULL OR review_title = '' THEN '{UNTITLED}' ELSE review_title END AS review_title,
       CASE WHEN review_text IS NULL OR review_text = '' THEN '{NO_TEXT}' ELSE review_text END AS review_text,
       rating, review_date
FROM (SELECT *, row_number() OVER (PARTITION BY product, sentiment
                                   ORDER BY review_date DESC NULLS LAST, review_id ASC)::INTEGER AS rank
      FROM review_predictions)
WHERE rank <= 3
"""
