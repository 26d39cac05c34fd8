"""Physical-plan properties that matter at scale."""

from __future__ import annotations

from revlens.operators import cleaning, features, model, products, reports, terms
from revlens.sources.tables import review_export, review_predictions

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_text_and_reports_stay_in_the_jvm(spark, sf_small):
    raw = review_export(spark, sf_small)
    st = review_predictions(spark, sf_small)
    for df in (cleaning.clean_reviews(raw), terms.review_terms(st), reports.category_sentiment_counts(st),
               terms.negative_terms(st), products.product_labels(st)):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES), text


def test_report_scan_reads_only_needed_columns(spark, sf_small):
    text = plan(reports.category_sentiment_counts(review_predictions(spark, sf_small)))
    assert "ReadSchema: struct<category:string,sentiment:string>" in text


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf_small):
    st = review_predictions(spark, sf_small)
    for df in (products.recent_reviews(st), terms.product_negative_terms(st)):
        text = plan(df)
        assert "WindowGroupLimit" in text and "Partial" in text


def test_global_top_k_is_bounded(spark, sf_small):
    text = plan(terms.negative_terms(review_predictions(spark, sf_small)))
    assert "TakeOrderedAndProject" in text


def test_per_review_steps_reuse_the_review_partitioning(spark, sf_small):
    docs = features.documents(cleaning.clean_reviews(review_export(spark, sf_small)))
    vocab = spark.createDataFrame([("great", 0, 1.0)], "term string, index int, idf double")
    text = plan(features.tfidf_weights(docs, vocab))
    shuffles = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    # One shuffle to deduplicate raw rows, one to group by review_id; none after.
    assert len(shuffles) == 2, shuffles


def test_documents_are_weighed_where_they_are(spark):
    docs = spark.createDataFrame([("k", ["great", "great", "tablet"])], "review_id string, terms array<string>")
    vocab = spark.createDataFrame([("great", 0, 1.0)], "term string, index int, idf double")
    text = plan(features.tfidf_weights(docs, vocab))
    assert "Exchange" not in text and "Sort" not in text, text


def test_review_terms_shuffles_texts_once(spark, sf_small):
    text = plan(terms.review_terms(review_predictions(spark, sf_small)))
    shuffles = [line for line in text.splitlines() if "Exchange" in line]
    assert len(shuffles) == 1 and "hashpartitioning(review_id" in shuffles[0], shuffles


def test_reviews_are_scored_without_shuffling_their_terms(spark):
    docs = spark.createDataFrame([("a", ["good", "good", "odd"]), ("b", ["bad"]), ("c", [])], "review_id string, terms array<string>")
    vocabulary = spark.createDataFrame([("bad", 0, 1.0), ("good", 1, 2.0)], "term string, index int, idf double")
    coefs = spark.createDataFrame([(0, [3.0, 0.0, -3.0]), (1, [-3.0, 0.0, 3.0])], "index int, coef array<double>")
    scored = model.score_documents(docs, vocabulary, coefs, [0.0, 1.0, 0.0])
    assert dict(scored.collect()) == {"a": "Positive", "b": "Negative", "c": "Neutral"}
    assert "Exchange" not in plan(scored) and "Generate" not in plan(scored)
