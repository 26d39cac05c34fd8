"""Model text, term counting and frequent complaint terms.

Terms are the unigrams and bigrams of a review's model text. Counting is done
with one explode and one hash aggregation keyed by the term, so partial
aggregation combines frequent terms inside each map task and no key gets hot.
Per-document term frequencies come from the same explode: every occurrence adds
to `count`, and each document's distinct terms (array_distinct, hash based) add
to the document frequency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import counted_terms, model_text, model_text_sql, ngram_terms, term_tokens
from revlens.operators.ranking import top_k

MAX_TERMS = 5000
NEGATIVE_TERMS_K = 25
PRODUCT_TERMS_K = 15
INDICATIVE_BELOW = 3


def review_model_text(store: DataFrame) -> DataFrame:
    """review_id and the normalised, stop-word-free text of title and body."""
    return store.select("review_id", model_text("review_title", "review_text").alias("model_text"))


def with_terms(docs: DataFrame, text_col: str = "model_text", out: str = "terms") -> DataFrame:
    """Add the term array of a model-text column (two projections so the text is split once)."""
    return (docs.withColumn("_tokens", term_tokens(F.col(text_col)))
            .withColumn(out, ngram_terms(F.col("_tokens"))).drop("_tokens"))


def review_terms(store: DataFrame) -> DataFrame:
    """(review_id, term, occurrences) for every term of every stored review.

    Reviews are hash-partitioned by review_id before tokenising: the one shuffle
    moves each text once, instead of moving every (review_id, term) pair. Terms are
    counted inside each review's array, so no table of pairs is hashed or sorted.
    """
    texts = store.select("review_id", "review_title", "review_text").repartition("review_id")
    docs = with_terms(review_model_text(texts)).groupBy("review_id").agg(F.flatten(F.collect_list("terms")).alias("terms"))
    return counted_terms(docs).select("review_id", F.inline("counts"))


def negative_reviews(store: DataFrame, product: str | None = None) -> DataFrame:
    """(product, review_id, review_text) of Negative reviews with a body, for all products or one."""
    cond = (F.col("sentiment") == "Negative") & F.col("review_text").isNotNull()
    if product is not None:
        cond = cond & (F.col("product") == F.lit(product))
    return store.where(cond).select("product", "review_id", "review_text")


def negative_texts(store: DataFrame) -> DataFrame:
    """Bodies of stored Negative reviews, skipping null and empty ones, as body-only model text."""
    texts = store.where((F.col("sentiment") == "Negative") & F.col("review_text").isNotNull()
                        & (F.col("review_text") != ""))
    return with_terms(texts.withColumn("model_text", model_text(F.lit(""), F.col("review_text"))))


def _term_weights(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, term): total occurrences `count` and document frequency `df`."""
    entries = F.concat(
        F.transform("terms", lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
        F.transform(F.array_distinct("terms"),
                    lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))))
    exploded = docs.select(*keys, F.inline(entries))
    return exploded.groupBy(*keys, "term").agg(F.sum("occ").cast("long").alias("count"),
                                               F.sum("doc").cast("long").alias("df"))


def _term_order():
    return [F.col("count").desc(), F.col("term").asc()]


def negative_terms(store: DataFrame, k: int = NEGATIVE_TERMS_K) -> DataFrame:
    """Most frequent terms of Negative bodies (rank, term, count).

    A term must occur in at least 2 texts, or 1 when there is a single text; the
    text count is a scalar subquery evaluated once.
    """
    texts = negative_texts(store)
    n_texts = texts.agg(F.count(F.lit(1))).scalar()
    floor = F.when(n_texts >= 2, F.lit(2)).otherwise(F.lit(1))
    weights = _term_weights(texts, []).where(F.col("df") >= floor)
    return top_k(weights.select("term", "count"), _term_order(), min(k, MAX_TERMS))


def product_negative_terms(store: DataFrame, k: int = PRODUCT_TERMS_K) -> DataFrame:
    """negative_terms for every product at once, flagged when under 3 Negative rows.

    The document-frequency floor depends on the product's own number of texts: 2
    when it has two or more, otherwise 1 (and then every term has df 1). Both
    candidate lists are cut to k per product with a window whose row limit Spark
    applies before the shuffle, so a product holding a third of all reviews sends
    at most k rows per map task; only those small lists meet the per-product
    statistics in a join.
    """
    negative = store.where(F.col("sentiment") == "Negative")
    stats = negative.groupBy("product").agg(
        F.count(F.lit(1)).alias("negative_rows"),
        F.count_if(F.col("review_text").isNotNull() & (F.col("review_text") != "")).alias("texts"))
    weights = _term_weights(negative_texts(store), ["product"])
    by_product = Window.partitionBy("product").orderBy(*_term_order())

    def best(df: DataFrame) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(by_product)).where(F.col("rank") <= k)

    multi = best(weights.where(F.col("df") >= 2)).join(stats.where(F.col("texts") >= 2), "product")
    single = best(weights).join(stats.where(F.col("texts") == 1), "product")
    return (multi.unionByName(single)
            .select("product", F.col("rank").cast("int").alias("rank"), "term", "count",
                    (F.col("negative_rows") < INDICATIVE_BELOW).alias("indicative")))


def negative_terms_approx(store: DataFrame, k: int = NEGATIVE_TERMS_K, error: float = 0.001) -> DataFrame:
    """Approximate top-k terms of Negative bodies with count error at most `error` x total occurrences.

    Each task keeps a bounded sketch of frequent items, and only those sketches are merged.
    """
    counters = int(4 / error)
    occurrences = negative_texts(store).select(F.explode("terms").alias("term"))
    # The sketch is asked for more than k, so that ties at the end are broken as elsewhere.
    top = occurrences.select(F.explode(F.expr(f"approx_top_k(term, {2 * k}, {counters})")).alias("t"))
    return top_k(top.select(F.col("t.item").alias("term"), F.col("t.count").alias("count")), _term_order(), k)


# Reference SQL (DuckDB dialect).

def terms_ctes(docs_sql: str, key: str = "review_id") -> str:
    """CTEs `docs` (given; with key columns and `mt`), `toks`, `doc_terms` and `occ`."""
    return f"""
docs AS ({docs_sql}),
toks AS (SELECT *, list_filter(string_split(mt, ' '), lambda w: length(w) >= 2) AS toks FROM docs),
doc_terms AS (SELECT *, toks || list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])
                        AS terms FROM toks),
occ AS (SELECT {key}, unnest(terms) AS term FROM doc_terms)"""


REVIEW_MODEL_TEXT_SQL = f"""
SELECT review_id, {model_text_sql('review_title', 'review_text')} AS model_text FROM review_predictions
"""

REVIEW_TERMS_SQL = f"""
WITH {terms_ctes(f"SELECT review_id, {model_text_sql('review_title', 'review_text')} AS mt "
                  f"FROM review_predictions")}
SELECT review_id, term, count(*)::BIGINT AS occurrences FROM occ GROUP BY review_id, term
"""

NEGATIVE_DOCS_SQL = (f"SELECT review_id, product, {model_text_sql(chr(39) * 2, 'review_text')} AS mt "
                      f"FROM review_predictions WHERE sentiment = 'Negative' AND review_text IS NOT NULL "
                      f"AND review_text <> ''")

NEGATIVE_TERMS_SQL = f"""
WITH {terms_ctes(NEGATIVE_DOCS_SQL)},
n AS (SELECT count(*) AS n FROM docs),
w AS (SELECT term, count(*)::BIGINT AS count, count(DISTINCT review_id) AS df FROM occ GROUP BY term)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count DESC, term)::INTEGER AS rank, term, count
  FROM w, n WHERE df >= CASE WHEN n.n >= 2 THEN 2 ELSE 1 END)
WHERE rank <= 25
"""

PRODUCT_NEGATIVE_TERMS_SQL = f"""
WITH {terms_ctes(NEGATIVE_DOCS_SQL, "review_id, product")},
stats AS (SELECT product, count(*) AS negative_rows,
                 count_if(review_text IS NOT NULL AND review_text <> '') AS texts
          FROM review_predictions WHERE sentiment = 'Negative' GROUP BY product),
w AS (SELECT product, term, count(*)::BIGINT AS count, count(DISTINCT review_id) AS df
      FROM occ GROUP BY product, term)
SELECT * FROM (
  SELECT w.product, row_number() OVER (PARTITION BY w.product ORDER BY count DESC, term)::INTEGER AS rank,
         term, count, stats.negative_rows < 3 AS indicative
  FROM w JOIN stats ON w.product = stats.product
  WHERE df >= CASE WHEN stats.texts >= 2 THEN 2 ELSE 1 END)
WHERE rank <= 15
"""

NEGATIVE_REVIEWS_SQL = """
SELECT product, review_id, review_text FROM review_predictions
WHERE sentiment = 'Negative' AND review_text IS NOT NULL
"""
