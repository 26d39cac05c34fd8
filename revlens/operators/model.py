"""The sentiment classifier: training instances, saving, loading and scoring.

The classifier minimises sum_i w(y_i) * cross-entropy_i + 0.5 * ||W||^2 with unpenalised
intercepts. Training instances are distinct texts weighted by class weight times row
count, which is the same objective as one instance per row.

A review's score for a label is the sum of weight x coefficient over its vocabulary
terms plus the intercept. Every task has the coefficients (bounded by the vocabulary
cap) and scores whole reviews where they are, so that no table of terms is shuffled.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.parsing import LABELS
from revlens.functions.text import is_blank, model_text
from revlens.operators.features import tfidf_vectors, tfidf_weights, weigher
from revlens.operators.terms import with_terms

TOP_TERMS = 20
TOP_OVERALL = 30
REASONS_K = 5


def training_instances(docs: DataFrame, vocabulary: DataFrame, class_weight: DataFrame) -> DataFrame:
    """(review_id, label, weight, terms, values) per training document; label is its place in LABELS.

    A document without a known term has empty arrays. The arrays are bounded by the vocabulary size.
    """
    label = F.array_position(F.array(*[F.lit(lbl) for lbl in LABELS]), F.col("sentiment")) - 1
    cw = class_weight.select("sentiment", F.col("weight").alias("_cw"))
    return (tfidf_vectors(docs, vocabulary).join(F.broadcast(cw), "sentiment")
            .select("review_id", label.cast("int").alias("label"), (F.col("_cw") * F.col("rows")).alias("weight"),
                    F.col("vector.index").alias("terms"), F.col("vector.weight").alias("values")))


def coefficient_table(coefs: np.ndarray, vocabulary: DataFrame) -> DataFrame:
    """(term, index, coef array ordered by label) from the fitted labels x terms matrix.

    The matrix is bounded by the feature cap.
    """
    rows = [(j, column) for j, column in enumerate(coefs.T.tolist())]
    table = vocabulary.sparkSession.createDataFrame(rows, "index int, coef array<double>")
    return vocabulary.select("term", "index").join(table, "index")


def coefficient_rows(coefs: DataFrame, intercepts: list[float]) -> DataFrame:
    """(sentiment, term, coefficient) plus one intercept row per label with term null."""
    spark = coefs.sparkSession
    per_term = coefs.select("term", F.posexplode("coef").alias("_c", "coefficient")).select(
        F.element_at(F.array(*[F.lit(lbl) for lbl in LABELS]), F.col("_c") + 1).alias("sentiment"),
        "term", "coefficient")
    icpt = spark.createDataFrame([(LABELS[i], None, float(b)) for i, b in enumerate(intercepts)],
                                 "sentiment string, term string, coefficient double")
    return per_term.unionByName(icpt)


def score_documents(docs: DataFrame, vocabulary: DataFrame, coefs: DataFrame, intercepts: list[float],
                    key: str = "review_id") -> DataFrame:
    """(key, predicted_sentiment) for every document, including those with no known term."""
    weigh = weigher(vocabulary)
    rows = coefs.select("index", "coef").collect()  # bounded by the vocabulary, as the table that `weigh` sends is
    table = np.zeros((len(LABELS), 1 + max((r["index"] for r in rows), default=0)))
    for r in rows:
        table[:, r["index"]] = r["coef"]
    sent = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("string")
    def label(texts: pa.Array) -> pa.Array:
        row, _, index, weight = weigh(texts)
        scores = [np.bincount(row, weight * of_label[index], len(texts)) + b for of_label, b in zip(sent.value, intercepts)]
        return pa.array(LABELS, pa.string()).take(pa.array(np.argmax(scores, 0)))

    return docs.select(key, label("terms").alias("predicted_sentiment"))


def top_terms_per_class(coef_rows: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """The k largest signed coefficients per label (rank, term, coefficient)."""
    by_label = Window.partitionBy("sentiment").orderBy(F.col("coefficient").desc(), F.col("term").asc())
    return (coef_rows.where(F.col("term").isNotNull())
            .withColumn("rank", F.row_number().over(by_label)).where(F.col("rank") <= k)
            .select("sentiment", F.col("rank").cast("int").alias("rank"), "term", "coefficient"))


def top_terms_overall(per_class: DataFrame, k: int = TOP_OVERALL) -> DataFrame:
    """The k largest coefficients among the per-label top terms, labelled 'Sentiment: term'."""
    order = [F.col("coefficient").desc(), F.col("sentiment").asc(), F.col("term").asc()]
    best = per_class.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       F.concat_ws(": ", "sentiment", "term").alias("term_label"), "sentiment", "term", "coefficient")


def request_documents(requests: DataFrame) -> DataFrame:
    """Scorable requests as documents: body only, model text of an empty title and the body."""
    texts = requests.where(~is_blank("review_text"))
    return with_terms(texts.select("request_id", model_text(F.lit(""), F.col("review_text")).alias("model_text")))


def score_requests(model: "SentimentModel", requests: DataFrame) -> DataFrame:
    """(request_id, predicted_sentiment); blank texts get null."""
    scored = model.score(request_documents(requests), key="request_id")
    return requests.select("request_id").join(scored, "request_id", "left")

def prediction_reasons(model: "SentimentModel", requests: DataFrame, k: int = REASONS_K) -> DataFrame:
    """(request_id, rank, term, contribution, predicted_sentiment): the k terms that speak most for each label given.

    A term's contribution is its weight times the label's coefficient; only positive ones
    count. Blank texts, and texts in which no term speaks for the label, have no rows.
    """
    docs = request_documents(requests).withColumnRenamed("request_id", "review_id")
    place = F.array_position(F.array(*[F.lit(lbl) for lbl in LABELS]), F.col("predicted_sentiment")).cast("int")
    most = Window.partitionBy("review_id").orderBy(F.desc("contribution"), "term")
    return (tfidf_weights(docs, model.vocabulary).join(model.score(docs), "review_id")
            .join(F.broadcast(model.coefficients.select("index", "coef")), "index")  # bounded by the vocabulary
            .withColumn("contribution", F.col("weight") * F.element_at("coef", place)).where(F.col("contribution") > 0)
            .withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= k)
            .select(F.col("review_id").alias("request_id"), "rank", "term", "contribution", "predicted_sentiment"))


class SentimentModel:
    """A fitted vocabulary and classifier, saved as Parquet tables."""

    def __init__(self, vocabulary: DataFrame, coefficients: DataFrame, intercepts: list[float]):
        self.vocabulary = vocabulary
        self.coefficients = coefficients
        self.intercepts = intercepts

    def save(self, path: str) -> None:
        self.vocabulary.write.mode("errorifexists").parquet(os.path.join(path, "vocabulary"))
        self.coefficients.write.mode("errorifexists").parquet(os.path.join(path, "coefficients"))
        meta = self.vocabulary.sparkSession.createDataFrame(
            [(json.dumps({"labels": list(LABELS), "intercepts": self.intercepts}),)], "value string")
        meta.coalesce(1).write.mode("errorifexists").text(os.path.join(path, "meta"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        """Load saved artifacts; a missing part raises FileNotFoundError naming it."""
        parts = {}
        for name in ("vocabulary", "coefficients", "meta"):
            try:
                parts[name] = (spark.read.text(os.path.join(path, name)) if name == "meta"
                               else spark.read.parquet(os.path.join(path, name)))
            except AnalysisException as exc:
                if exc.getCondition() != "PATH_NOT_FOUND":
                    raise
                raise FileNotFoundError(f"saved model artifact '{name}' not found under {path}") from exc
        meta = json.loads(parts["meta"].first()["value"])
        return cls(parts["vocabulary"], parts["coefficients"], [float(b) for b in meta["intercepts"]])

    def score(self, docs: DataFrame, key: str = "review_id") -> DataFrame:
        return score_documents(docs, self.vocabulary, self.coefficients, self.intercepts, key)
