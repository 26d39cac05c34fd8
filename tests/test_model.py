"""Split, features, classifier, scoring and evaluation."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.functions.parsing import LABELS
from revlens.operators import features
from revlens.operators import model as model_ops
from revlens.plans import model_jobs
from revlens.sources.sinks import write_table
from tests.oracle import assert_matches_sql, normalized


def test_quotas_largest_remainder():
    assert features.test_quotas({"Negative": 10, "Neutral": 10, "Positive": 80}) == \
        {"Negative": 2, "Neutral": 2, "Positive": 16}
    # t = ceil(0.2 * 7) = 2; base 0/0/1, remainders 6/6/2 -> one extra to the first tie (Negative).
    assert features.test_quotas({"Negative": 2, "Neutral": 2, "Positive": 3}) == \
        {"Negative": 1, "Neutral": 0, "Positive": 1}
    with pytest.raises(ValueError):
        features.test_quotas({"Negative": 1, "Neutral": 5, "Positive": 5})


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_split_exact_and_partition_free(spark, request, which, scratch_dir):
    tables = request.getfixturevalue(which)
    reviews = write_table(model_jobs.clean_reviews(model_jobs.review_export(spark, tables)), scratch_dir + "/r")
    quotas = features.test_quotas(features.label_counts(reviews))
    one = features.stratified_split(reviews)
    got = {r.sentiment: r.n for r in one.where("split = 'test'").groupBy("sentiment")
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {k: v for k, v in quotas.items() if v}
    assert one.count() == reviews.count()
    reshuffled = write_table(reviews.repartition(7, "review_text"), scratch_dir + "/r7")
    other = features.stratified_split(reshuffled)
    key = ["review_id", "username", "split"]
    assert normalized(one.select(*key).collect()) == normalized(other.select(*key).collect())


def test_bucketed_split_matches_single_bucket(spark, sf_mid, scratch_dir, monkeypatch):
    reviews = write_table(model_jobs.clean_reviews(model_jobs.review_export(spark, sf_mid)), scratch_dir + "/r")
    coarse = features.stratified_split(reviews)
    monkeypatch.setattr(features, "_ROWS_PER_BUCKET", 50)
    fine = features.stratified_split(reviews)
    key = ["review_id", "username", "split"]
    assert sorted(coarse.select(*key).collect()) == sorted(fine.select(*key).collect())


@pytest.mark.parametrize("name,sql", [("tfidf_vocabulary", features.TFIDF_VOCABULARY_SQL),
                                      ("tfidf_weights", features.TFIDF_WEIGHTS_SQL),
                                      ("class_weights", features.CLASS_WEIGHTS_SQL)])
def test_features_match_sql(spark, sf_mid, name, sql):
    assert_matches_sql(getattr(model_jobs, name)(spark, sf_mid), sql, sf_mid)


def test_weights_are_unit_norm(spark, sf_mid):
    w = model_jobs.tfidf_weights(spark, sf_mid)
    norms = w.groupBy("review_id").agg(F.sum(F.col("weight") ** 2).alias("s"))
    assert norms.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


@pytest.fixture(scope="module")
def fitted(spark, sf_mid):
    return model_jobs.fit(spark, sf_mid)


def _matrices(run, docs):
    """(keys, features, labels, weights, coefficients, intercepts) of documents as plain arrays."""
    size = run.model.vocabulary.count()
    class_weight = features.class_weights(run.split.where("split = 'train'"))
    rows = model_ops.training_instances(docs, run.model.vocabulary, class_weight).collect()
    x = np.zeros((len(rows), size))
    for i, r in enumerate(rows):
        x[i, r["terms"]] = r["values"]
    coefs = np.zeros((3, size))
    for r in run.model.coefficients.collect():
        coefs[:, r["index"]] = r.coef
    return ([r.review_id for r in rows], x, np.array([r.label for r in rows]), np.array([r.weight for r in rows]),
            coefs, np.array(run.model.intercepts))


def test_relational_scoring_equals_matrix_product(fitted):
    docs = features.documents(fitted.split)
    keys, x, _, _, coefs, intercepts = _matrices(fitted, docs)
    want = dict(zip(keys, (x @ coefs.T + intercepts).argmax(1)))
    got = {r.review_id: LABELS.index(r.predicted_sentiment) for r in fitted.model.score(docs).collect()}
    assert got == want


def test_coefficients_are_at_the_optimum(fitted):
    """The objective is strongly convex with modulus 1, so the gradient's norm bounds each coefficient's error."""
    _, x, labels, weights, coefs, intercepts = _matrices(fitted, features.documents(fitted.split.where("split = 'train'")))
    scores = x @ coefs.T + intercepts
    shares = np.exp(scores - scores.max(1, keepdims=True))
    shares /= shares.sum(1, keepdims=True)
    excess = weights[:, None] * (shares - np.eye(3)[labels])
    assert np.linalg.norm(excess.T @ x + coefs) <= 1.01e-4
    assert np.abs(excess.sum(0)).max() <= 1.01e-4


def test_blank_requests_get_null(spark, sf_mid, fitted):
    got = {r.request_id: r.predicted_sentiment for r in model_jobs.score_new_text(spark, sf_mid).collect()}
    raw = {r.request_id: r.review_text for r in model_jobs.scoring_requests(spark, sf_mid).collect()}
    assert set(got) == set(raw)
    for rid, text in raw.items():
        blank = text is None or text.strip() == "" or all(c.isspace() for c in text)
        assert (got[rid] is None) == blank, (rid, text)


def test_reasons_add_up_to_the_label(spark, fitted):
    """All contributions for a label and its intercept are its score; the positive ones are ranked."""
    texts = ["great tablet, love it", "great tablet, love it", "battery died and the screen broke", " ", None, "zzzyx qqq"]
    requests = spark.createDataFrame(list(enumerate(texts)), "request_id long, review_text string")
    reasons = defaultdict(list)
    for r in model_ops.prediction_reasons(fitted.model, requests, k=10 ** 6).orderBy("request_id", "rank").collect():
        reasons[r.request_id].append((r.rank, r.term, r.contribution, r.predicted_sentiment))
    assert set(reasons) <= {0, 1, 2} and reasons[0] and reasons[0] == reasons[1]
    coefs = {r.term: r.coef for r in fitted.model.coefficients.collect()}
    weights = defaultdict(dict)
    docs = model_ops.request_documents(requests).withColumnRenamed("request_id", "review_id")
    for r in features.tfidf_weights(docs, fitted.model.vocabulary).collect():
        weights[r.review_id][r.term] = r.weight
    for request in (0, 2):
        scores = [b + sum(w * coefs[t][i] for t, w in weights[request].items()) for i, b in enumerate(fitted.model.intercepts)]
        best = int(np.argmax(scores))
        expected = sorted(((-w * coefs[t][best], t) for t, w in weights[request].items() if w * coefs[t][best] > 0))
        assert [(t, label) for _, t, _, label in reasons[request]] == [(t, LABELS[best]) for _, t in expected]
        assert np.allclose([c for _, _, c, _ in reasons[request]], [-c for c, _ in expected])
    few = model_ops.prediction_reasons(fitted.model, requests, k=1)
    assert sorted(r["rank"] for r in few.collect()) == [1] * len(reasons)


def test_missing_model_fails_clearly(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match="vocabulary"):
        model_ops.SentimentModel.load(spark, scratch_dir + "/nothing")


def test_split_with_many_identical_rows(spark, scratch_dir):
    # Made-up reviews: 60 identical Positive rows plus distinct ones, so the quota
    # boundary falls inside a group of identical rows.
    rows = [("i", "u", "p", "b", "c", 5.0, "2019-01-01", "t", "same", "Positive", "k")] * 60
    rows += [(f"i{j}", "u", "p", "b", "c", 5.0, "2019-01-01", "t", f"x{j}", "Positive", f"k{j}") for j in range(30)]
    rows += [(f"n{j}", "u", "p", "b", "c", 1.0, "2019-01-01", "t", f"y{j}", "Negative", f"m{j}") for j in range(10)]
    df = spark.createDataFrame(rows, "id string, username string, product string, brand string, category string, "
                                     "rating double, review_date string, review_title string, review_text string, "
                                     "sentiment string, review_id string")
    reviews = write_table(df.withColumn("review_date", F.to_date("review_date")), scratch_dir + "/r")
    out = features.stratified_split(reviews)
    got = {r.sentiment: r.n for r in out.where("split = 'test'").groupBy("sentiment")
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == features.test_quotas({"Positive": 90, "Negative": 10})
    assert out.count() == 100


def test_split_leakage_brute_force(spark, fitted):
    got = features.split_leakage(fitted.split).first()
    rows = fitted.split.select("review_text", "split").collect()
    train_bodies = {r.review_text for r in rows if r.split == "train"}
    test_rows = [r.review_text for r in rows if r.split == "test"]
    assert got.test_rows == len(test_rows)
    assert got.leaked_test_rows == sum(1 for t in test_rows if t in train_bodies)
    assert got.shared_bodies == len(set(test_rows) & train_bodies)


def test_top_terms_brute_force(spark, fitted):
    coef_rows = model_jobs._coefficient_rows(fitted)
    rows = [r for r in coef_rows.collect() if r.term is not None]
    per_class = model_ops.top_terms_per_class(coef_rows).collect()
    for label in ("Negative", "Neutral", "Positive"):
        want = sorted((r for r in rows if r.sentiment == label), key=lambda r: (-r.coefficient, r.term))[:20]
        got = sorted((r for r in per_class if r.sentiment == label), key=lambda r: r["rank"])
        assert [r.term for r in got] == [r.term for r in want]
    overall = model_ops.top_terms_overall(model_ops.top_terms_per_class(coef_rows)).collect()
    want = sorted(per_class, key=lambda r: (-r.coefficient, r.sentiment, r.term))[:30]
    assert [r.term_label for r in sorted(overall, key=lambda r: r["rank"])] == \
        [f"{r.sentiment}: {r.term}" for r in want]


def test_confusion_over_all_rows_counts_every_row(spark, fitted):
    conf = model_jobs.confusion_all_scored_rows(fitted).collect()
    assert len(conf) == 9 and sum(r.review_count for r in conf) == fitted.split.count()
