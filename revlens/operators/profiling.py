"""Data-quality profiles of the raw export.

Each profile is a single aggregation pass (or one per scope). Grouping keys that
span long text columns are replaced by a SHA-256 digest of their injective
encoding, so shuffles carry 32-byte keys and partial aggregation collapses
repeated values inside each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.parsing import content_hash, parse_review_date
from revlens.operators.cleaning import PARSED_EXPORT_SQL
from revlens.sources.tables import EXPORT_COLUMNS

REVIEW_LEVEL_KEY = ("name", "reviews_text", "reviews_title", "reviews_rating", "reviews_date")
APPROX_COLUMNS = ("id", "name", "brand", "primary_categories", "reviews_username", "reviews_text")


def profile_missing(raw: DataFrame) -> DataFrame:
    """(column_name, missing_rows, total_rows) for every column; only null counts as missing."""
    wide = raw.agg(F.count(F.lit(1)).alias("__total"),
                   *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in raw.columns])
    long = wide.unpivot("__total", list(raw.columns), "column_name", "missing_rows")
    return long.select("column_name", "missing_rows", F.col("__total").alias("total_rows"))


def profile_cardinality(raw: DataFrame) -> DataFrame:
    """Row count, exact distinct counts of the main identifiers and the review date range."""
    parsed = raw.withColumn("_date", parse_review_date("reviews_date"))
    return parsed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("name").alias("distinct_names"),
        F.count_distinct("brand").alias("distinct_brands"),
        F.count_distinct("primary_categories").alias("distinct_primary_categories"),
        F.count_distinct("reviews_id").alias("distinct_review_ids"),
        F.count("_date").alias("parseable_dates"),
        F.min("_date").alias("first_date"),
        F.max("_date").alias("last_date"),
    )


def _duplicate_groups(raw: DataFrame, cols, scope: str) -> DataFrame:
    sizes = raw.groupBy(content_hash(*cols).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    return sizes.agg(F.lit(scope).alias("scope"),
                     F.count_if(F.col("_n") >= 2).alias("groups"),
                     F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus_rows"))


def profile_duplicates(raw: DataFrame) -> DataFrame:
    """Surplus duplicate rows on the full row and on the review-level key (nulls equal)."""
    return (_duplicate_groups(raw, raw.columns, "full_row")
            .unionByName(_duplicate_groups(raw, REVIEW_LEVEL_KEY, "review")))


def _repeats(bodies: DataFrame, cols, scope: str) -> DataFrame:
    sizes = bodies.groupBy(content_hash(*cols).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = sizes.where(F.col("_n") >= 2)
    return repeated.agg(F.lit(scope).alias("scope"),
                        F.count(F.lit(1)).alias("repeated_texts"),
                        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows")).withColumn(
        "extra_rows", F.col("rows") - F.col("repeated_texts"))


def profile_repeated_text(raw: DataFrame) -> DataFrame:
    """How often identical non-blank bodies repeat, overall and within (product, rating)."""
    bodies = raw.where(F.col("reviews_text").isNotNull() & (F.length(F.trim("reviews_text")) > 0))
    return (_repeats(bodies, ["reviews_text"], "overall")
            .unionByName(_repeats(bodies, ["name", "reviews_rating", "reviews_text"], "product_rating")))


def profile_cardinality_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct-count estimates (relative standard deviation `rsd`) of the main columns."""
    wide = raw.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in APPROX_COLUMNS])
    return wide.unpivot([], list(APPROX_COLUMNS), "column_name", "approx_distinct")


# Reference SQL (DuckDB dialect).

PROFILE_DUPLICATES_SQL = """
WITH f AS (SELECT *, count(*) AS n FROM review_export GROUP BY ALL),
r AS (SELECT count(*) AS n FROM review_export
      GROUP BY name, reviews_text, reviews_title, reviews_rating, reviews_date)
SELECT 'full_row' AS scope, count_if(n >= 2)::BIGINT AS groups, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
FROM f
UNION ALL
SELECT 'review', count_if(n >= 2)::BIGINT, coalesce(sum(n - 1), 0)::BIGINT FROM r
"""

PROFILE_REPEATED_TEXT_SQL = """
WITH b AS (SELECT * FROM review_export WHERE reviews_text IS NOT NULL AND length(trim(reviews_text, ' ')) > 0),
o AS (SELECT count(*) AS n FROM b GROUP BY reviews_text HAVING count(*) >= 2),
p AS (SELECT count(*) AS n FROM b GROUP BY name, reviews_rating, reviews_text HAVING count(*) >= 2)
SELECT 'overall' AS scope, count(*)::BIGINT AS repeated_texts, coalesce(sum(n), 0)::BIGINT AS rows,
       (coalesce(sum(n), 0) - count(*))::BIGINT AS extra_rows FROM o
UNION ALL
SELECT 'product_rating', count(*)::BIGINT, coalesce(sum(n), 0)::BIGINT, (coalesce(sum(n), 0) - count(*))::BIGINT
FROM p
"""


def _profile_cardinality_sql() -> str:
    return f"""
SELECT count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS distinct_ids,
       count(DISTINCT name)::BIGINT AS distinct_names, count(DISTINCT brand)::BIGINT AS distinct_brands,
       count(DISTINCT primary_categories)::BIGINT AS distinct_primary_categories,
       count(DISTINCT reviews_id)::BIGINT AS distinct_review_ids,
       count(review_date)::BIGINT AS parseable_dates, min(review_date) AS first_date,
       max(review_date) AS last_date
FROM ({PARSED_EXPORT_SQL})
"""


PROFILE_CARDINALITY_SQL = _profile_cardinality_sql()

PROFILE_MISSING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL)::BIGINT AS missing_rows, count(*)::BIGINT AS total_rows "
    f"FROM review_export" for c in EXPORT_COLUMNS)
