"""What gets worse: groups whose negative share rises, and complaint terms that spread.

Both compare a period with the time before it. Changes are differences of fractions with
different denominators, so ranks are decided on exact fractions and not on rounded doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.numeric import exact_order, percentage
from revlens.operators.ranking import with_rank
from revlens.operators.reports import MIN_REVIEWS
from revlens.operators.terms import NEGATIVE_DOCS_SQL, negative_texts, terms_ctes

LEVELS = ("category", "brand", "product")
WINDOW_MONTHS = 12
RISING_TERMS_K = 10
_MIN_TEXTS = 2


def worsening_groups(store: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Categories, brands and products by the rise of their negative share over the last year.

    The recent window is the 12 calendar months up to that of the latest review, the earlier
    one the 12 before. Groups with `min_reviews` rows in both are ranked within their level,
    those that improved included. One aggregation counts all levels and both windows.
    """
    month = F.year("review_date") * 12 + F.month("review_date")
    ago = store.agg(F.max(month)).scalar() - month
    rows = store.where(F.col("review_date").isNotNull()).select(
        (ago < WINDOW_MONTHS).alias("recent"), (F.col("sentiment") == "Negative").alias("negative"),
        F.when(ago < 2 * WINDOW_MONTHS, F.array(*[F.struct(F.lit(level).alias("level"), F.col(level).alias("name"))
                                                  for level in LEVELS])).alias("groups"))
    counts = (rows.select("recent", "negative", F.inline("groups")).groupBy("level", "name").agg(
        F.count_if("recent").alias("recent_count"), F.count_if(~F.col("recent")).alias("earlier_count"),
        F.count_if(F.col("recent") & F.col("negative")).alias("_recent_negative"),
        F.count_if(~F.col("recent") & F.col("negative")).alias("_earlier_negative"))
        .where((F.col("recent_count") >= min_reviews) & (F.col("earlier_count") >= min_reviews)))
    # The change plus one, as a fraction from 0 to 2.
    both = "recent_count * earlier_count"
    first, second = exact_order(f"_recent_negative * earlier_count - _earlier_negative * recent_count + {both}", both)
    counts = counts.withColumns({
        "_first": first, "_second": second,
        "recent_negative_percentage": percentage("_recent_negative", "recent_count"),
        "earlier_negative_percentage": percentage("_earlier_negative", "earlier_count")})
    ranked = with_rank(counts, [F.col("level"), F.desc("_first"), F.desc("_second"), F.col("name").asc_nulls_first()])
    starts = ranked.groupBy("level").agg(F.min("rank").alias("_start"))  # one row for each level
    return ranked.join(F.broadcast(starts), "level").select(
        "level", (F.col("rank") - F.col("_start") + 1).alias("rank"), "name", "recent_count", "earlier_count",
        "recent_negative_percentage", "earlier_negative_percentage",
        (F.col("recent_negative_percentage") - F.col("earlier_negative_percentage")).alias("change"))


def rising_complaints(store: DataFrame, k: int = RISING_TERMS_K) -> DataFrame:
    """For each category and year, the k terms of Negative bodies whose share of texts rose most.

    A term's share is compared with that over all the category's earlier years together. It
    needs two texts in the year. A category's first year has no rows.
    """
    texts = negative_texts(store.where(F.col("review_date").isNotNull())).select(
        "category", F.year("review_date").alias("review_year"), F.array_distinct("terms").alias("terms"))

    def before(count: str, *keys: str):
        years = Window.partitionBy(*keys).orderBy("review_year").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(count).over(years), F.lit(0)).alias(f"_earlier_{count}")

    # One row for each category and year.
    years = (texts.groupBy("category", "review_year").agg(F.count(F.lit(1)).alias("texts"))
             .select(F.col("category").alias("_category"), F.col("review_year").alias("_year"), "texts",
                     before("texts", "category")).where("_earlier_texts > 0"))
    terms = (texts.select("category", "review_year", F.explode("terms").alias("term"))
             .groupBy("category", "review_year", "term").agg(F.count(F.lit(1)).alias("text_count"))
             .select("*", before("text_count", "category", "term")).where(F.col("text_count") >= _MIN_TEXTS))
    rise = "text_count * _earlier_texts - _earlier_text_count * texts"
    first, second = exact_order(rise, "texts * _earlier_texts")
    found = (terms.join(years, F.col("category").eqNullSafe(F.col("_category")) & (F.col("review_year") == F.col("_year")))
             .where(f"{rise} > 0").withColumns({"_first": first, "_second": second}))
    best = Window.partitionBy("category", "review_year").orderBy(F.desc("_first"), F.desc("_second"), "term")
    share, earlier = F.col("text_count") / F.col("texts"), F.col("_earlier_text_count") / F.col("_earlier_texts")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("category", "review_year", "rank", "term", "text_count", share.alias("share"),
                    earlier.alias("earlier_share"), (share - earlier).alias("rise")))


# Reference SQL (DuckDB dialect). Fractions are compared by 36 decimal places in whole numbers.

def _order_sql(numerator: str, denominator: str) -> str:
    scaled = f"(({numerator})::HUGEINT * {10 ** 18})"
    return f"{scaled} // ({denominator}) DESC, ({scaled} % ({denominator})) * {10 ** 18} // ({denominator}) DESC"


WORSENING_GROUPS_SQL = f"""
WITH m AS (SELECT *, year(review_date) * 12 + month(review_date) AS month FROM review_predictions
           WHERE review_date IS NOT NULL),
w AS (SELECT *, (SELECT max(month) FROM m) - month AS ago FROM m),
u AS ({" UNION ALL ".join(f"SELECT '{level}' AS level, {level} AS name, ago, sentiment FROM w" for level in LEVELS)}),
g AS (SELECT level, name, count_if(ago < 12)::BIGINT AS r, count_if(ago BETWEEN 12 AND 23)::BIGINT AS e,
             count_if(ago < 12 AND sentiment = 'Negative')::BIGINT AS rn,
             count_if(ago BETWEEN 12 AND 23 AND sentiment = 'Negative')::BIGINT AS en
      FROM u GROUP BY level, name HAVING r >= 30 AND e >= 30)
SELECT level, row_number() OVER (PARTITION BY level ORDER BY {_order_sql("rn * e - en * r + r * e", "r * e")},
                                 name NULLS FIRST)::INTEGER AS rank,
       name, r AS recent_count, e AS earlier_count, 100.0::DOUBLE * rn / r AS recent_negative_percentage,
       100.0::DOUBLE * en / e AS earlier_negative_percentage, 100.0::DOUBLE * rn / r - 100.0::DOUBLE * en / e AS change
FROM g
"""

RISING_COMPLAINTS_SQL = f"""
WITH {terms_ctes(NEGATIVE_DOCS_SQL.replace("SELECT ", "SELECT category, year(review_date) AS y, ", 1)
                 + " AND review_date IS NOT NULL", "review_id, category, y")},
texts AS (SELECT category, y, count(*) AS n FROM docs GROUP BY category, y),
t AS (SELECT category, y, term, count(DISTINCT review_id) AS c FROM occ GROUP BY category, y, term),
s AS (SELECT t.category, t.y, t.term, t.c, texts.n,
             coalesce((SELECT sum(o.c) FROM t o WHERE o.category IS NOT DISTINCT FROM t.category AND o.term = t.term
                       AND o.y < t.y), 0)::BIGINT AS ec,
             (SELECT sum(o.n) FROM texts o WHERE o.category IS NOT DISTINCT FROM t.category AND o.y < t.y)::BIGINT AS en
      FROM t JOIN texts ON texts.category IS NOT DISTINCT FROM t.category AND texts.y = t.y WHERE t.c >= 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category, y ORDER BY {_order_sql("c * en - ec * n", "n * en")}, term)
                AS rank FROM s WHERE en > 0 AND c * en - ec * n > 0)
SELECT category, y::INTEGER AS review_year, rank::INTEGER AS rank, term, c::BIGINT AS text_count, c::DOUBLE / n AS share,
       ec::DOUBLE / en AS earlier_share, c::DOUBLE / n - ec::DOUBLE / en AS rise
FROM r WHERE rank <= 10
"""
