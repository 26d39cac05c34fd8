"""Cleaning of raw review exports into rating-labelled reviews (R).

The export is all text. Cleaning trims and defaults the text fields, parses the
star rating and the review date, keeps usable rows, removes repeated sightings of
the same raw row and adds the sentiment label and a content key. Everything is a
narrow projection except deduplication, which is one hash-partitioned aggregation
on a 32-byte digest of the raw fields (partial aggregation merges exact repeats
before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.parsing import (content_hash, parse_rating, parse_review_date, review_key,
                                       sentiment_label, trimmed_or_empty)

# Raw columns whose values together identify one review sighting. `brand` is
# compared after trimming (null and blank brands are the same value).
DEDUP_COLUMNS = (
    "id", "reviews_id", "name", "brand", "categories", "primary_categories", "reviews_date",
    "reviews_rating", "reviews_title", "reviews_text", "reviews_num_helpful",
    "reviews_do_recommend", "reviews_did_purchase", "reviews_username",
)

REVIEW_COLUMNS = ("id", "username", "product", "brand", "category", "rating", "review_date",
                  "review_title", "review_text", "sentiment", "review_id")

VALID_RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)

DEDUP_KEY = "_dedup_key"


def parse_fields(raw: DataFrame) -> DataFrame:
    """Add the typed, trimmed fields of a raw export row; raw columns are kept.

    An export without `primary_categories` (the older export) gets category ''.
    """
    category_src = F.col("primary_categories") if "primary_categories" in raw.columns else F.lit(None)
    return raw.withColumns({
        "review_text": trimmed_or_empty("reviews_text"),
        "review_title": trimmed_or_empty("reviews_title"),
        "product": trimmed_or_empty("name"),
        "brand": trimmed_or_empty("brand"),
        "category": trimmed_or_empty(category_src),
        "rating": parse_rating("reviews_rating"),
        "review_date": parse_review_date("reviews_date"),
    })


def _rules() -> dict[str, Column]:
    """Named failure conditions over parsed fields, in report order."""
    return {
        "empty_text": F.length("review_text") == 0,
        "bad_rating": ~F.coalesce(F.col("rating").isin(*VALID_RATINGS), F.lit(False)),
        "bad_date": F.col("review_date").isNull(),
        "empty_product": F.length("product") == 0,
    }


def is_valid() -> Column:
    """True for parsed rows that cleaning keeps."""
    failed = F.lit(False)
    for cond in _rules().values():
        failed = failed | cond
    return ~failed


def with_dedup_key(parsed: DataFrame) -> DataFrame:
    """Add the digest of the raw identifying fields (with the trimmed brand); fields the export lacks are null."""
    cols = [F.col(c) if c in parsed.columns else F.lit(None).cast("string") for c in DEDUP_COLUMNS]
    return parsed.withColumn(DEDUP_KEY, content_hash(*cols))


def label_and_key(valid: DataFrame) -> DataFrame:
    """Project valid parsed rows to the review columns with label and content key."""
    return valid.select(
        "id",
        F.col("reviews_username").alias("username"),
        "product", "brand", "category", "rating", "review_date", "review_title", "review_text",
        sentiment_label("rating").alias("sentiment"),
        review_key("id", "product", "review_title", "review_text", "rating", "review_date").alias("review_id"),
    )


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Raw export rows -> cleaned reviews R (one row per distinct raw sighting).

    `review_id` can repeat in R: rows that differ only in fields outside the key
    (such as the username) keep separate rows with the same key.
    """
    valid = with_dedup_key(parse_fields(raw)).where(is_valid())
    return label_and_key(valid.dropDuplicates([DEDUP_KEY]))


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """One row per raw row that cleaning drops, with every reason it failed."""
    parsed = parse_fields(raw)
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in _rules().items()]))
    return (parsed.where(~is_valid())
            .select("id", F.col("reviews_rating").alias("raw_rating"),
                    F.col("reviews_date").alias("raw_date"), reasons.alias("reasons")))


def review_key_twins(reviews: DataFrame) -> DataFrame:
    """Content keys carried by two or more rows of R, with how those rows differ."""
    return (reviews.groupBy("review_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("username").alias("usernames"),
                 F.count_distinct("product").alias("products"))
            .where(F.col("rows") >= 2))


REVIEW_IDENTITY = ("product", "review_title", "review_text", "rating", "review_date")


def cross_export_dedup(current: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per distinct review across two exports, with how many rows each carries.

    Both exports are parsed and filtered with the same rules; the older export has
    no primary category. Counting happens in one aggregation over the union, so
    shared reviews meet in the same task without a join.
    """
    def surviving(raw: DataFrame, source: str) -> DataFrame:
        return (parse_fields(raw).where(is_valid())
                .select(*REVIEW_IDENTITY, F.lit(source).alias("_source")))

    both = surviving(current, "current").unionByName(surviving(archive, "archive"))
    return (both.groupBy(*REVIEW_IDENTITY)
            .agg(F.count_if(F.col("_source") == "current").alias("current_rows"),
                 F.count_if(F.col("_source") == "archive").alias("archive_rows"))
            .select(*REVIEW_IDENTITY[:5], sentiment_label("rating").alias("sentiment"),
                    "current_rows", "archive_rows"))


# Reference SQL (DuckDB dialect) for the cleaning rules. `PARSED_EXPORT_SQL`
# types and trims the export; `REVIEWS_SQL` is R.

_RATING_TEXT = "trim(reviews_rating, ' ')"
_DATE_TEXT = "trim(reviews_date, ' ')"

PARSED_EXPORT_SQL = rf"""
SELECT *,
  trim(coalesce(reviews_text, ''), ' ') AS review_text,
  trim(coalesce(reviews_title, ''), ' ') AS review_title,
  trim(coalesce(name, ''), ' ') AS product,
  trim(coalesce(brand, ''), ' ') AS brand_t,
  trim(coalesce(primary_categories, ''), ' ') AS category,
  CASE WHEN regexp_full_match({_RATING_TEXT}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST({_RATING_TEXT} AS DOUBLE) END AS rating,
  CASE WHEN NOT regexp_full_match({_DATE_TEXT},
         '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]{{1,9}})?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)?)?')
         THEN NULL
       WHEN regexp_matches({_DATE_TEXT}, '[T ][0-9:.]+(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$')
         THEN CAST(timezone('UTC', TRY_CAST({_DATE_TEXT} AS TIMESTAMPTZ)) AS DATE)
       ELSE CAST(TRY_CAST({_DATE_TEXT} AS TIMESTAMP) AS DATE) END AS review_date
FROM review_export
"""

_VALID_SQL = ("length(review_text) > 0 AND rating IN (1, 2, 3, 4, 5) AND review_date IS NOT NULL "
              "AND length(product) > 0")

REVIEWS_SQL = f"""
SELECT id, reviews_username AS username, product, brand_t AS brand, category, rating, review_date,
       review_title, review_text,
       CASE WHEN rating IN (1, 2) THEN 'Negative' WHEN rating = 3 THEN 'Neutral' ELSE 'Positive' END AS sentiment,
       sha256(concat_ws('||', id, product, review_title, review_text, CAST(rating AS VARCHAR),
                        CAST(review_date AS VARCHAR))) AS review_id
FROM (SELECT DISTINCT id, reviews_id, name, brand_t, categories, primary_categories, reviews_date,
             reviews_rating, reviews_title, reviews_text, reviews_num_helpful, reviews_do_recommend,
             reviews_did_purchase, reviews_username, product, category, rating, review_date, review_title,
             review_text
      FROM ({PARSED_EXPORT_SQL}) WHERE {_VALID_SQL})
"""

CLEANING_REJECTS_SQL = f"""
SELECT id, reviews_rating AS raw_rating, reviews_date AS raw_date,
       list_filter([CASE WHEN length(review_text) = 0 THEN 'empty_text' END,
                    CASE WHEN rating IS NULL OR rating NOT IN (1, 2, 3, 4, 5) THEN 'bad_rating' END,
                    CASE WHEN review_date IS NULL THEN 'bad_date' END,
                    CASE WHEN length(product) = 0 THEN 'empty_product' END], lambda x: x IS NOT NULL) AS reasons
FROM ({PARSED_EXPORT_SQL}) WHERE NOT coalesce(({_VALID_SQL}), false)
"""

REVIEW_KEY_TWINS_SQL = f"""
SELECT review_id, count(*)::BIGINT AS rows, count(DISTINCT username)::BIGINT AS usernames,
       count(DISTINCT product)::BIGINT AS products
FROM ({REVIEWS_SQL}) GROUP BY review_id HAVING count(*) >= 2
"""

REVIEW_INGEST_SQL = REVIEWS_SQL

CROSS_EXPORT_DEDUP_SQL = f"""
WITH cur AS (SELECT product, review_title, review_text, rating, review_date
             FROM ({PARSED_EXPORT_SQL}) WHERE {_VALID_SQL}),
arc AS (SELECT product, review_title, review_text, rating, review_date
        FROM ({PARSED_EXPORT_SQL.replace("primary_categories", "NULL").replace("FROM review_export",
                                                                            "FROM review_export_archive")})
        WHERE {_VALID_SQL}),
u AS (SELECT *, 'current' AS src FROM cur UNION ALL SELECT *, 'archive' FROM arc)
SELECT product, review_title, review_text, rating, review_date,
       CASE WHEN rating IN (1, 2) THEN 'Negative' WHEN rating = 3 THEN 'Neutral' ELSE 'Positive' END AS sentiment,
       count_if(src = 'current')::BIGINT AS current_rows, count_if(src = 'archive')::BIGINT AS archive_rows
FROM u GROUP BY product, review_title, review_text, rating, review_date
"""

MONTHLY_SENTIMENT_COUNTS_SQL = f"""
WITH reviews AS ({REVIEWS_SQL})
SELECT strftime(review_date, '%Y-%m') AS month, sentiment, count(*)::BIGINT AS review_count
FROM reviews GROUP BY 1, 2
"""
