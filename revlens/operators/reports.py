"""Sentiment reports over the prediction store: counts, shares and scorecards.

Every report is one hash aggregation (partial aggregation before the shuffle, so
a key holding a third of all rows costs one row per map task), optionally a floor
on group size, percentages computed per group, and a rank. Groups keep keys
exactly as stored: '' and null are groups of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.numeric import percentage, rounded_ratio
from revlens.functions.parsing import LABELS
from revlens.operators.ranking import top_k, with_rank

MIN_REVIEWS = 30

COUNT_COLUMNS = ("review_count", "negative_count", "neutral_count", "positive_count")
PERCENT_COLUMNS = ("negative_percentage", "neutral_percentage", "positive_percentage")


# The groupings of `grouped_counts`, as Spark's grouping_id numbers them over GROUP_KEYS.
GROUP_KEYS = ("category", "brand", "product", "month")
GROUPINGS = {("category",): 0b0111, ("brand",): 0b1011, ("product", "brand", "category"): 0b0001, ("month",): 0b1110,
             (): 0b1111}
_GROUPING = "_grouping"


def _label_count(label: str) -> Column:
    return F.count_if(F.col("sentiment") == label).alias(f"{label.lower()}_count")


def _count_columns(with_rating: bool) -> list[Column]:
    counts = [F.count(F.lit(1)).alias("review_count")] + [_label_count(lbl) for lbl in LABELS]
    # Ratings carry one decimal: sum them as integer tenths to keep the mean exact.
    return counts + [F.sum((F.col("rating") * 10).cast("long")).alias("_rating_tenths"),
                     (F.count("rating") * 10).alias("_rated_tenths")] * with_rating


def grouped_counts(store: DataFrame) -> DataFrame:
    """The counts behind all scorecards, trends and shares, from one aggregation of the store.

    Where a report below takes a store, it also takes this table. Write it first if several do.
    """
    return (store.withColumn("month", F.date_format("review_date", "yyyy-MM"))
            .groupingSets([list(keys) for keys in GROUPINGS], *GROUP_KEYS)
            .agg(F.grouping_id().alias(_GROUPING), *_count_columns(with_rating=True)))


def _with_month(store: DataFrame) -> DataFrame:
    if _GROUPING in store.columns:
        return store
    return store.withColumn("month", F.date_format("review_date", "yyyy-MM"))


def label_counts(df: DataFrame, keys: Sequence, with_rating: bool = False) -> DataFrame:
    """Per group: review_count and the count of each label (plus rating sums)."""
    if _GROUPING in df.columns:
        return df.where(F.col(_GROUPING) == GROUPINGS[tuple(keys)])
    return df.groupBy(*keys).agg(*_count_columns(with_rating))


def add_percentages(df: DataFrame) -> DataFrame:
    """negative_, neutral_ and positive_percentage = 100 * count / review_count, unrounded."""
    return df.withColumns({f"{lbl.lower()}_percentage": percentage(f"{lbl.lower()}_count", "review_count")
                           for lbl in LABELS})


def _scorecard_unranked(store: DataFrame, keys: Sequence[str], min_reviews: int,
                        with_rating: bool = True) -> DataFrame:
    counts = label_counts(store, keys, with_rating=with_rating).where(F.col("review_count") >= min_reviews)
    out = add_percentages(counts)
    cols = [*keys, *COUNT_COLUMNS]
    if with_rating:
        out = out.withColumn("average_rating", rounded_ratio("_rating_tenths", "_rated_tenths"))
        cols.append("average_rating")
    return out.select(*cols, *PERCENT_COLUMNS)


def scorecard_order(keys: Sequence[str], metric: str = "negative_percentage") -> list[Column]:
    """Highest metric first, then keys ascending with nulls first: a total order."""
    return [F.col(metric).desc()] + [F.col(k).asc_nulls_first() for k in keys]


def scorecard(store: DataFrame, keys: Sequence[str], min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Groups with at least `min_reviews` rows ranked by negative share.

    Columns: rank, keys, label counts, average_rating (exact mean, rounded half
    away from zero to 2 places) and the three unrounded percentages.
    """
    return with_rank(_scorecard_unranked(store, keys, min_reviews), scorecard_order(keys))


def category_scorecard(store: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    return scorecard(store, ["category"], min_reviews)


def brand_scorecard(store: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    return scorecard(store, ["brand"], min_reviews)


def product_scorecard(store: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    return scorecard(store, ["product", "brand", "category"], min_reviews)


def brand_scorecard_folded(store: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Brand scorecard where spellings equal ignoring case and accents form one group.

    Grouping uses the ICU collation UNICODE_CI_AI, so the shuffle key is the
    collation key and no spelling table is built; the group shows its smallest
    spelling in binary order.
    """
    folded = store.withColumn("_brand_key", F.collate(F.col("brand"), "UNICODE_CI_AI"))
    counts = (folded.groupBy("_brand_key").agg(
        F.min(F.collate(F.col("brand"), "UTF8_BINARY")).alias("brand"),
        F.count(F.lit(1)).alias("review_count"), *[_label_count(lbl) for lbl in LABELS],
        F.sum((F.col("rating") * 10).cast("long")).alias("_rating_tenths"),
        (F.count("rating") * 10).alias("_rated_tenths"))
        .where(F.col("review_count") >= min_reviews))
    out = add_percentages(counts).withColumn("average_rating", rounded_ratio("_rating_tenths", "_rated_tenths"))
    out = out.select("brand", *COUNT_COLUMNS, "average_rating", *PERCENT_COLUMNS)
    return with_rank(out, scorecard_order(["brand"]))


def monthly_trend(store: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Label counts and shares per calendar month (yyyy-MM) with enough reviews, in time order."""
    out = _scorecard_unranked(_with_month(store), ["month"], min_reviews, with_rating=False)
    return with_rank(out, [F.col("month").asc_nulls_first()])


def sentiment_counts(store: DataFrame) -> DataFrame:
    """Rows per sentiment value present."""
    if _GROUPING in store.columns:
        labels = F.array(*[F.struct(F.lit(lbl).alias("sentiment"), F.col(f"{lbl.lower()}_count").alias("review_count"))
                           for lbl in LABELS])
        return label_counts(store, []).select(F.inline(labels)).where(F.col("review_count") > 0)
    return store.groupBy("sentiment").agg(F.count(F.lit(1)).alias("review_count"))


def _label_table(spark) -> DataFrame:
    return spark.createDataFrame([(i + 1, lbl) for i, lbl in enumerate(LABELS)],
                                 "rank int, sentiment string")


def sentiment_overview(store: DataFrame) -> DataFrame:
    """Always the three labels with count, store total and unrounded share (0 when empty)."""
    # One row per sentiment value present: a window over it is tiny.
    counts = sentiment_counts(store).withColumn("total_reviews", F.sum("review_count").over(Window.partitionBy()))
    out = _label_table(store.sparkSession).join(counts, "sentiment", "left")
    total = F.coalesce(F.max("total_reviews").over(Window.partitionBy()), F.lit(0)).cast("long")
    out = out.withColumns({"review_count": F.coalesce("review_count", F.lit(0)).cast("long"),
                           "total_reviews": total})
    return out.select("rank", "sentiment", "review_count", "total_reviews",
                      F.coalesce(percentage("review_count", "total_reviews"), F.lit(0.0)).alias("percentage"))


def sentiment_share(store: DataFrame) -> DataFrame:
    """Count and share (rounded half away from zero to 2 places) of each label present."""
    counts = sentiment_counts(store).withColumn("_total", F.sum("review_count").over(Window.partitionBy()))
    return (counts
            .select("sentiment", "review_count", rounded_ratio("review_count", "_total", scale=100).alias("percentage")))


def category_sentiment_counts(store: DataFrame) -> DataFrame:
    return store.groupBy("category", "sentiment").agg(F.count(F.lit(1)).alias("review_count"))


def category_average_rating(store: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Mean rating of categories with enough reviews, lowest first."""
    out = (store.groupBy("category")
           .agg(F.count(F.lit(1)).alias("review_count"),
                F.sum((F.col("rating") * 10).cast("long")).alias("_rating_tenths"),
                (F.count("rating") * 10).alias("_rated_tenths"))
           .where(F.col("review_count") >= min_reviews)
           .select("category", "review_count", rounded_ratio("_rating_tenths", "_rated_tenths").alias("average_rating")))
    return with_rank(out, [F.col("average_rating").asc(), F.col("category").asc_nulls_first()])


def year_month_sentiment(store: DataFrame) -> DataFrame:
    return (store.groupBy(F.year("review_date").alias("review_year"), F.month("review_date").alias("review_month"),
                          "sentiment")
            .agg(F.count(F.lit(1)).alias("review_count")))


def brand_negative_percentage(store: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Negative share per brand with enough reviews, rounded to 2 places, highest first."""
    out = (store.groupBy("brand")
           .agg(F.count(F.lit(1)).alias("review_count"), _label_count("Negative"))
           .where(F.col("review_count") >= min_reviews)
           .select("brand", "review_count",
                   rounded_ratio("negative_count", "review_count", scale=100).alias("negative_percentage")))
    return with_rank(out, scorecard_order(["brand"]))


def product_volume(store: DataFrame) -> DataFrame:
    """Rows per (product, category), busiest first."""
    out = store.groupBy("product", "category").agg(F.count(F.lit(1)).alias("review_count"))
    return with_rank(out, [F.col("review_count").desc(), F.col("product").asc_nulls_first(),
                           F.col("category").asc_nulls_first()]).select("rank", "product", "category", "review_count")


def top_negative_categories(store: DataFrame, k: int = 12, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """The first k rows of the category scorecard."""
    keys = ["category"]
    return top_k(_scorecard_unranked(store, keys, min_reviews), scorecard_order(keys), k)


def _best(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    return df.orderBy(*order).limit(1)


def most_negative_groups(store: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """The worst qualifying category, brand and product group by negative share."""
    rows = []
    for level, keys in (("category", ["category"]), ("brand", ["brand"]),
                        ("product", ["product", "brand", "category"])):
        best = _best(_scorecard_unranked(store, keys, min_reviews), scorecard_order(keys))
        subject = F.col(keys[0])
        other_brand = F.col("brand") if level == "product" else F.lit(None).cast("string")
        other_cat = F.col("category") if level == "product" else F.lit(None).cast("string")
        rows.append(best.select(F.lit(level).alias("level"), subject.alias("subject"), other_brand.alias("brand"),
                                other_cat.alias("category"), "negative_percentage", "review_count"))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def most_positive_groups(store: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """The best qualifying category and product group by positive share (ties by scorecard rank)."""
    rows = []
    for level, keys in (("category", ["category"]), ("product", ["product", "brand", "category"])):
        order = [F.col("positive_percentage").desc()] + scorecard_order(keys)
        best = _best(_scorecard_unranked(store, keys, min_reviews), order)
        other_brand = F.col("brand") if level == "product" else F.lit(None).cast("string")
        other_cat = F.col("category") if level == "product" else F.lit(None).cast("string")
        rows.append(best.select(F.lit(level).alias("level"), F.col(keys[0]).alias("subject"),
                                other_brand.alias("brand"), other_cat.alias("category"),
                                "positive_percentage", "review_count"))
    return rows[0].unionByName(rows[1])


def trend_change(store: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Negative-share change between the first and last qualifying months (no row if none)."""
    months = _scorecard_unranked(_with_month(store), ["month"], min_reviews, with_rating=False).where(F.col("month").isNotNull())
    ends = months.agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                      F.min_by("negative_percentage", "month").alias("first_negative_percentage"),
                      F.max_by("negative_percentage", "month").alias("last_negative_percentage"))
    change = F.col("last_negative_percentage") - F.col("first_negative_percentage")
    return (ends.where(F.col("first_month").isNotNull())
            .withColumn("change", change)
            .withColumn("direction", F.when(F.col("change") > 0, "increased")
                        .when(F.col("change") < 0, "decreased").otherwise("unchanged")))


# Reference SQL (DuckDB dialect, one view per table) stating what each report
# returns. Ratios of integers are rounded with the same integer formula.

_GROUP_COUNTS_SQL = """
    count(*)::BIGINT AS review_count,
    count_if(sentiment = 'Negative')::BIGINT AS negative_count,
    count_if(sentiment = 'Neutral')::BIGINT AS neutral_count,
    count_if(sentiment = 'Positive')::BIGINT AS positive_count,
    sum(CAST(rating * 10 AS BIGINT))::BIGINT AS tenths,
    (count(rating) * 10)::BIGINT AS rated_tenths"""

_SCORE_COLUMNS_SQL = """
    review_count, negative_count, neutral_count, positive_count,
    CAST((tenths * 200 + rated_tenths) // (rated_tenths * 2) AS DOUBLE) / 100 AS average_rating,
    100.0::DOUBLE * negative_count / review_count AS negative_percentage,
    100.0::DOUBLE * neutral_count / review_count AS neutral_percentage,
    100.0::DOUBLE * positive_count / review_count AS positive_percentage"""

SENTIMENT_COUNTS_SQL = """
SELECT sentiment, count(*)::BIGINT AS review_count FROM review_predictions GROUP BY sentiment
"""

SENTIMENT_OVERVIEW_SQL = """
WITH labels(rank, sentiment) AS (VALUES (1, 'Negative'), (2, 'Neutral'), (3, 'Positive')),
counts AS (SELECT sentiment, count(*)::BIGINT AS n FROM review_predictions GROUP BY sentiment),
total AS (SELECT count(*)::BIGINT AS t FROM review_predictions)
SELECT labels.rank::INTEGER AS rank, labels.sentiment, coalesce(n, 0)::BIGINT AS review_count,
       t AS total_reviews,
       CASE WHEN t > 0 THEN 100.0::DOUBLE * coalesce(n, 0) / t ELSE 0.0 END AS percentage
FROM labels LEFT JOIN counts USING (sentiment), total
"""

SENTIMENT_SHARE_SQL = """
WITH counts AS (SELECT sentiment, count(*)::BIGINT AS n FROM review_predictions GROUP BY sentiment),
total AS (SELECT count(*)::BIGINT AS t FROM review_predictions)
SELECT sentiment, n AS review_count,
       CAST((CAST(n AS HUGEINT) * 20000 + t) // (CAST(t AS HUGEINT) * 2) AS DOUBLE) / 100 AS percentage
FROM counts, total
"""

CATEGORY_SCORECARD_SQL = f"""
WITH g AS (SELECT category, {_GROUP_COUNTS_SQL} FROM review_predictions GROUP BY category HAVING count(*) >= 30),
s AS (SELECT category, {_SCORE_COLUMNS_SQL} FROM g)
SELECT row_number() OVER (ORDER BY negative_percentage DESC, category ASC NULLS FIRST)::INTEGER AS rank, *
FROM s
"""

BRAND_SCORECARD_SQL = f"""
WITH g AS (SELECT brand, {_GROUP_COUNTS_SQL} FROM review_predictions GROUP BY brand HAVING count(*) >= 30),
s AS (SELECT brand, {_SCORE_COLUMNS_SQL} FROM g)
SELECT row_number() OVER (ORDER BY negative_percentage DESC, brand ASC NULLS FIRST)::INTEGER AS rank, *
FROM s
"""

PRODUCT_SCORECARD_SQL = f"""
WITH g AS (SELECT product, brand, category, {_GROUP_COUNTS_SQL} FROM review_predictions
           GROUP BY product, brand, category HAVING count(*) >= 30),
s AS (SELECT product, brand, category, {_SCORE_COLUMNS_SQL} FROM g)
SELECT row_number() OVER (ORDER BY negative_percentage DESC, product ASC NULLS FIRST,
                          brand ASC NULLS FIRST, category ASC NULLS FIRST)::INTEGER AS rank, *
FROM s
"""

MONTHLY_TREND_SQL = """
WITH g AS (
  SELECT strftime(review_date, '%Y-%m') AS month, count(*)::BIGINT AS review_count,
         count_if(sentiment = 'Negative')::BIGINT AS negative_count,
         count_if(sentiment = 'Neutral')::BIGINT AS neutral_count,
         count_if(sentiment = 'Positive')::BIGINT AS positive_count
  FROM review_predictions GROUP BY 1 HAVING count(*) >= 30)
SELECT row_number() OVER (ORDER BY month ASC NULLS FIRST)::INTEGER AS rank, month,
       review_count, negative_count, neutral_count, positive_count,
       100.0::DOUBLE * negative_count / review_count AS negative_percentage,
       100.0::DOUBLE * neutral_count / review_count AS neutral_percentage,
       100.0::DOUBLE * positive_count / review_count AS positive_percentage
FROM g
"""

CATEGORY_SENTIMENT_COUNTS_SQL = """
SELECT category, sentiment, count(*)::BIGINT AS review_count FROM review_predictions GROUP BY category, sentiment
"""

CATEGORY_AVERAGE_RATING_SQL = """
WITH g AS (SELECT category, count(*)::BIGINT AS review_count,
                  sum(CAST(rating * 10 AS BIGINT))::BIGINT AS tenths, (count(rating) * 10)::BIGINT AS rated_tenths
           FROM review_predictions GROUP BY category HAVING count(*) >= 30),
s AS (SELECT category, review_count,
             CAST((tenths * 200 + rated_tenths) // (rated_tenths * 2) AS DOUBLE) / 100 AS average_rating FROM g)
SELECT row_number() OVER (ORDER BY average_rating ASC, category ASC NULLS FIRST)::INTEGER AS rank, * FROM s
"""

YEAR_MONTH_SENTIMENT_SQL = """
SELECT year(review_date)::INTEGER AS review_year, month(review_date)::INTEGER AS review_month, sentiment,
       count(*)::BIGINT AS review_count
FROM review_predictions GROUP BY 1, 2, 3
"""

BRAND_NEGATIVE_PERCENTAGE_SQL = """
WITH g AS (SELECT brand, count(*)::BIGINT AS n, count_if(sentiment = 'Negative')::BIGINT AS neg
           FROM review_predictions GROUP BY brand HAVING count(*) >= 30),
s AS (SELECT brand, n AS review_count,
             CAST((CAST(neg AS HUGEINT) * 20000 + n) // (CAST(n AS HUGEINT) * 2) AS DOUBLE) / 100
               AS negative_percentage FROM g)
SELECT row_number() OVER (ORDER BY negative_percentage DESC, brand ASC NULLS FIRST)::INTEGER AS rank, * FROM s
"""

PRODUCT_VOLUME_SQL = """
WITH g AS (SELECT product, category, count(*)::BIGINT AS review_count FROM review_predictions
           GROUP BY product, category)
SELECT row_number() OVER (ORDER BY review_count DESC, product ASC NULLS FIRST,
                          category ASC NULLS FIRST)::INTEGER AS rank, * FROM g
"""

TOP_NEGATIVE_CATEGORIES_SQL = f"""
SELECT * FROM ({CATEGORY_SCORECARD_SQL}) WHERE rank <= 12
"""

MOST_NEGATIVE_GROUPS_SQL = f"""
SELECT 'category' AS level, category AS subject, NULL::VARCHAR AS brand, NULL::VARCHAR AS category,
       negative_percentage, review_count FROM ({CATEGORY_SCORECARD_SQL}) WHERE rank = 1
UNION ALL
SELECT 'brand', brand, NULL, NULL, negative_percentage, review_count FROM ({BRAND_SCORECARD_SQL}) WHERE rank = 1
UNION ALL
SELECT 'product', product, brand, category, negative_percentage, review_count
FROM ({PRODUCT_SCORECARD_SQL}) WHERE rank = 1
"""

MOST_POSITIVE_GROUPS_SQL = f"""
SELECT * FROM (
  SELECT 'category' AS level, category AS subject, NULL::VARCHAR AS brand, NULL::VARCHAR AS category,
         positive_percentage, review_count FROM ({CATEGORY_SCORECARD_SQL})
  ORDER BY positive_percentage DESC, rank LIMIT 1)
UNION ALL
SELECT * FROM (
  SELECT 'product', product, brand, category, positive_percentage, review_count
  FROM ({PRODUCT_SCORECARD_SQL}) ORDER BY positive_percentage DESC, rank LIMIT 1)
"""

TREND_CHANGE_SQL = f"""
WITH m AS (SELECT * FROM ({MONTHLY_TREND_SQL}) WHERE month IS NOT NULL),
e AS (SELECT min(month) AS first_month, max(month) AS last_month,
             arg_min(negative_percentage, month) AS first_negative_percentage,
             arg_max(negative_percentage, month) AS last_negative_percentage FROM m)
SELECT *, last_negative_percentage - first_negative_percentage AS change,
       CASE WHEN last_negative_percentage - first_negative_percentage > 0 THEN 'increased'
            WHEN last_negative_percentage - first_negative_percentage < 0 THEN 'decreased'
            ELSE 'unchanged' END AS direction
FROM e WHERE first_month IS NOT NULL
"""

# Folding case and accents; DuckDB's strip_accents + lower agrees with the ICU
# collation on the Latin spellings the brands use.
BRAND_SCORECARD_FOLDED_SQL = f"""
WITH g AS (SELECT min(brand) AS brand, {_GROUP_COUNTS_SQL} FROM review_predictions
           GROUP BY lower(strip_accents(brand)) HAVING count(*) >= 30),
s AS (SELECT brand, {_SCORE_COLUMNS_SQL} FROM g)
SELECT row_number() OVER (ORDER BY negative_percentage DESC, brand ASC NULLS FIRST)::INTEGER AS rank, *
FROM s
"""
