"""Training features: the stratified split, the TF-IDF vocabulary and weights, class weights.

Reviews sharing a review_id share their title and body (both are part of the
key), so text work runs once per distinct review_id and carries a row count
(`rows`) where the row multiplicity matters: document frequencies and training
weights count every row.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.parsing import LABELS
from revlens.functions.text import model_text, model_text_sql
from revlens.operators.cleaning import REVIEWS_SQL
from revlens.operators.ranking import with_rank
from revlens.operators.terms import with_terms

SEED = 42
TEST_FRACTION_NUM, TEST_FRACTION_DEN = 1, 5   # 20% held out
MAX_FEATURES = 20000
MIN_DF = 2
# Rows per hash bucket the split aims for; only one bucket per label is ranked row by row.
_ROWS_PER_BUCKET = 10000


def label_counts(reviews: DataFrame) -> dict[str, int]:
    """Rows per label (three numbers reach the driver)."""
    rows = reviews.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n")).collect()
    return {r["sentiment"]: r["n"] for r in rows}


def test_quotas(counts: dict[str, int]) -> dict[str, int]:
    """Held-out rows per label: ceil(0.2 n) in total, shared by largest remainder.

    Remainder ties go by label order Negative, Neutral, Positive. Every label
    needs at least two rows.
    """
    small = [lbl for lbl, n in counts.items() if n < 2]
    if small:
        raise ValueError(f"each label needs at least 2 rows for a stratified split; too few: {small}")
    n = sum(counts.values())
    t = -(-n * TEST_FRACTION_NUM // TEST_FRACTION_DEN)
    order = sorted(counts, key=lambda lbl: LABELS.index(lbl) if lbl in LABELS else len(LABELS))
    base = {lbl: t * counts[lbl] // n for lbl in order}
    remainder = {lbl: t * counts[lbl] % n for lbl in order}
    left = t - sum(base.values())
    for lbl in sorted(order, key=lambda x: -remainder[x])[:left]:
        base[lbl] += 1
    return base


def stratified_split(reviews: DataFrame, seed: int = SEED) -> DataFrame:
    """Add `split` ('train' or 'test') to every row: an exact per-label quota of test rows.

    Each row gets a seeded 64-bit hash of its content; a label's test rows are its
    rows with the smallest hashes (read as unsigned). Instead of ranking a whole
    label in one task, rows are counted per (label, hash bucket) and a running
    count over that small table finds the one bucket per label that straddles the
    quota. Rows outside it are decided by their bucket alone. Inside it, rows are
    counted per hash (identical rows share one), so only one group of identical
    rows per label can straddle the quota, and only that group's rows are
    numbered, with the distributed ranker. The result depends only on the rows
    and the seed, not on partitioning. `reviews` should be a materialised table,
    since it is read more than once.
    """
    spark = reviews.sparkSession
    counts = label_counts(reviews)
    quotas = test_quotas(counts)
    n = sum(counts.values())
    bits = max(0, min(24, math.ceil(math.log2(max(n / _ROWS_PER_BUCKET, 1)))))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in reviews.columns])
    # Flipping the sign bit makes the signed order of `_h` the unsigned order of
    # the hash; buckets are its leading bits.
    hashed = reviews.withColumns({"_h": h.bitwiseXOR(F.lit(-(2 ** 63))),
                                  "_bucket": F.shiftrightunsigned(h, 64 - bits) if bits else F.lit(0)})

    quota_df = spark.createDataFrame([(lbl, q) for lbl, q in quotas.items()], "sentiment string, _quota long")
    per_bucket = hashed.groupBy("sentiment", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("sentiment").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (per_bucket.withColumn("_through", F.sum("_n").over(running))
            .join(quota_df, "sentiment")
            .where((F.col("_through") >= F.col("_quota")) & (F.col("_through") - F.col("_n") < F.col("_quota")))
            .select("sentiment", F.col("_bucket").alias("_cut"),
                    (F.col("_quota") - F.col("_through") + F.col("_n")).alias("_take")))
    # At most one row per label: broadcasting it is safe.
    tagged = hashed.join(F.broadcast(cuts), "sentiment", "left")
    outside = tagged.where(F.col("_cut").isNull() | (F.col("_bucket") != F.col("_cut"))).withColumn(
        "split", F.when(F.col("_bucket") < F.col("_cut"), F.lit("test")).otherwise(F.lit("train")))
    inside = tagged.where(F.col("_bucket") == F.col("_cut"))

    # One row per distinct hash in the boundary bucket: bounded by the bucket size.
    in_hash_order = Window.partitionBy("sentiment").orderBy("_h").rowsBetween(Window.unboundedPreceding, 0)
    groups = (inside.groupBy("sentiment", "_h", "_take").agg(F.count(F.lit(1)).alias("_m"))
              .withColumn("_before", F.sum("_m").over(in_hash_order) - F.col("_m"))
              .select("sentiment", "_h", "_m",
                      F.least(F.greatest(F.col("_take") - F.col("_before"), F.lit(0)), F.col("_m")).alias("_tests")))
    inside = inside.join(F.broadcast(groups), ["sentiment", "_h"])
    whole = inside.where((F.col("_tests") == 0) | (F.col("_tests") == F.col("_m"))).withColumn(
        "split", F.when(F.col("_tests") > 0, F.lit("test")).otherwise(F.lit("train")))
    # Rows of the (at most one per label) group of identical rows that straddles the
    # quota are interchangeable: number them and send the first `_tests` to test.
    partial = with_rank(inside.where((F.col("_tests") > 0) & (F.col("_tests") < F.col("_m"))),
                        [F.col("sentiment").asc()], name="_r")
    first_rank = partial.groupBy("sentiment").agg(F.min("_r").alias("_r0"))
    partial = partial.join(F.broadcast(first_rank), "sentiment").withColumn(
        "split", F.when(F.col("_r") - F.col("_r0") < F.col("_tests"), F.lit("test")).otherwise(F.lit("train")))
    cols = [*reviews.columns, "split"]
    return outside.select(*cols).unionByName(whole.select(*cols)).unionByName(partial.select(*cols))


def documents(reviews: DataFrame) -> DataFrame:
    """One row per review_id with its row count, label and term array.

    The aggregation hash-partitions by review_id; the per-document steps after it
    (term counts, norms, vectors, scores) reuse that partitioning without
    another shuffle.
    """
    docs = reviews.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.any_value("sentiment").alias("sentiment"),
        F.any_value("review_title").alias("review_title"),
        F.any_value("review_text").alias("review_text"))
    return with_terms(docs.withColumn("model_text", model_text("review_title", "review_text"))).drop(
        "review_title", "review_text", "model_text")


def training_documents(rows: DataFrame) -> DataFrame:
    """Training instances: one per distinct (model text, label) with its row count and terms.

    Rows with the same model text have the same feature vector, so merging them
    and adding their counts leaves document frequencies and the weighted training
    objective unchanged while every solver pass touches fewer instances. The
    `review_id` column holds a digest of the label and text as the instance key.
    """
    texts = rows.select(model_text("review_title", "review_text").alias("model_text"), "sentiment")
    grouped = texts.groupBy("model_text", "sentiment").agg(F.count(F.lit(1)).alias("rows"))
    keyed = grouped.withColumn("review_id", F.sha2(F.concat_ws("|", "sentiment", "model_text"), 256))
    return with_terms(keyed).select("review_id", "rows", "sentiment", "terms")


def tfidf_vocabulary(train_docs: DataFrame, train_rows: int, max_features: int = MAX_FEATURES,
                     min_df: int = MIN_DF) -> DataFrame:
    """(term, index, df, total_count, idf) from training documents weighted by their row counts.

    The top-`max_features` cut is an `orderBy().limit()`, so memory stays bounded
    by the cut whatever the corpus size, and the result is safe to broadcast.
    """
    entries = F.concat(
        F.transform("terms", lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
        F.transform(F.array_distinct("terms"),
                    lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))))
    stats = (train_docs.select("rows", F.inline(entries))
             .groupBy("term").agg(F.sum(F.col("occ") * F.col("rows")).cast("long").alias("total_count"),
                                  F.sum(F.col("doc") * F.col("rows")).cast("long").alias("df"))
             .where(F.col("df") >= min_df))
    kept = stats.orderBy(F.col("total_count").desc(), F.col("term").asc()).limit(max_features)
    idf = F.log((F.lit(1.0) + F.lit(train_rows)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return kept.select("term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("index"),
                       "df", "total_count", idf.alias("idf"))


def weigher(vocabulary: DataFrame) -> Callable[[pa.Array], tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """For tasks: from an array of term lists, the row, term, vocabulary index and weight of every known term, by row.

    Weights are sublinear TF x IDF, L2-normalised by row. The vocabulary is bounded by its feature cap, so
    every task gets all of it.
    """
    rows = vocabulary.select("term", "index", "idf").collect()
    known = vocabulary.sparkSession.sparkContext.broadcast((
        pa.array([r["term"] for r in rows], pa.string()), np.array([r["index"] for r in rows], np.int64), np.array([r["idf"] for r in rows], np.float64)))

    def weigh(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        terms, index, idf = known.value
        place = pc.index_in(pc.list_flatten(texts), value_set=terms, skip_nulls=True)
        place = place.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        row = pc.list_parent_indices(texts).to_numpy(zero_copy_only=False).astype(np.int64)[place >= 0]
        entries, times = np.unique(row * max(len(terms), 1) + place[place >= 0], return_counts=True)
        row, place = np.divmod(entries, max(len(terms), 1))
        raw = (1.0 + np.log(times)) * idf[place]
        return row, terms.take(pa.array(place)), index[place], raw / np.sqrt(np.bincount(row, raw * raw, len(texts)))[row]

    return weigh


def tfidf_vectors(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add `vector`: the arrays term, index and weight of a document's sublinear TF x IDF, L2-normalised.

    Terms outside the vocabulary are dropped; a document with none of them has empty arrays. Each
    document is weighed where it is: its terms are neither shuffled nor sorted.
    """
    weigh = weigher(vocabulary)

    @F.arrow_udf("term array<string>, index array<int>, weight array<double>")
    def vectors(texts: pa.Array) -> pa.Array:
        row, term, index, weight = weigh(texts)
        starts = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
        parts = {"term": term, "index": pa.array(index, pa.int32()), "weight": pa.array(weight, pa.float64())}
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(starts, p) for p in parts.values()], list(parts))

    return docs.withColumn("vector", vectors("terms"))


def tfidf_weights(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(review_id, term, index, weight): a row for each entry of `tfidf_vectors`. No two documents may share a review_id."""
    vectors = tfidf_vectors(docs.select("review_id", "terms"), vocabulary)
    entries = F.arrays_zip("vector.term", "vector.index", "vector.weight")
    return vectors.select("review_id", F.inline(entries).alias("term", "index", "weight"))


def class_weights(train_rows: DataFrame) -> DataFrame:
    """(sentiment, rows, weight) with weight = |T| / (labels present x rows)."""
    counts = train_rows.groupBy("sentiment").agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    total = F.sum("rows").over(everything)
    present = F.count(F.lit(1)).over(everything)
    return counts.select("sentiment", "rows", (total / (present * F.col("rows"))).alias("weight"))


def split_leakage(split_rows: DataFrame) -> DataFrame:
    """Held-out rows whose body also appears on the training side.

    One aggregation keyed by a digest of the body; partial aggregation collapses
    the short generic bodies that repeat most.
    """
    per_body = split_rows.groupBy(F.sha2(F.col("review_text"), 256).alias("_body")).agg(
        F.count_if(F.col("split") == "test").alias("_test"), F.count_if(F.col("split") == "train").alias("_train"))
    return per_body.agg(
        F.sum("_test").cast("long").alias("test_rows"),
        F.coalesce(F.sum(F.when(F.col("_train") > 0, F.col("_test"))), F.lit(0)).cast("long")
        .alias("leaked_test_rows"),
        F.count_if((F.col("_train") > 0) & (F.col("_test") > 0)).alias("shared_bodies"))


# Reference SQL (DuckDB dialect) for the features of all of R.

def _review_terms_sql() -> str:
    return f"""
reviews AS ({REVIEWS_SQL}),
numbered AS (SELECT row_number() OVER () AS row_no, * FROM reviews),
toks AS (SELECT row_no, review_id,
                list_filter(string_split({model_text_sql('review_title', 'review_text')}, ' '),
                            lambda w: length(w) >= 2) AS toks FROM numbered),
doc_terms AS (SELECT row_no, review_id,
                     toks || list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]) AS terms
              FROM toks),
occ AS (SELECT row_no, review_id, unnest(terms) AS term FROM doc_terms)"""


TFIDF_VOCABULARY_SQL = f"""
WITH {_review_terms_sql()},
n AS (SELECT count(*) AS n FROM reviews),
stats AS (SELECT term, count(DISTINCT row_no)::BIGINT AS df, count(*)::BIGINT AS total_count FROM occ
          GROUP BY term HAVING count(DISTINCT row_no) >= 2),
kept AS (SELECT * FROM stats ORDER BY total_count DESC, term LIMIT 20000)
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS index, df, total_count,
       ln((1.0 + n.n) / (1.0 + df)) + 1.0 AS idf
FROM kept, n
"""

TFIDF_WEIGHTS_SQL = f"""
WITH {_review_terms_sql()},
vocab AS ({TFIDF_VOCABULARY_SQL}),
one AS (SELECT DISTINCT review_id, row_no FROM occ),
firsts AS (SELECT review_id, min(row_no) AS row_no FROM one GROUP BY review_id),
tf AS (SELECT o.review_id, o.term, count(*) AS tf FROM occ o JOIN firsts f ON o.row_no = f.row_no
       GROUP BY o.review_id, o.term),
raw AS (SELECT tf.review_id, tf.term, (1 + ln(tf.tf)) * vocab.idf AS raw FROM tf JOIN vocab USING (term))
SELECT review_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight FROM raw
"""

def _class_weights_sql() -> str:
    return f"""
WITH reviews AS ({REVIEWS_SQL}),
c AS (SELECT sentiment, count(*)::BIGINT AS rows FROM reviews GROUP BY sentiment)
SELECT sentiment, rows, (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight FROM c
"""


CLASS_WEIGHTS_SQL = _class_weights_sql()
