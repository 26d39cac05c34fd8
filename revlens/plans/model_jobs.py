"""Model jobs: split, features, fitting, scoring, evaluation and the model artifacts.

`fit` runs the whole training flow once and writes every intermediate that is
read more than once (R, the split, training documents, vocabulary, model) to a
run folder under the checkpoint root, so later stages read files instead of
recomputing lineage, and a lost executor costs one stage, not the run. Fits are
remembered per session and input, so report jobs over the same model reuse it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.parsing import LABELS
from revlens.operators import evaluation, features, solver
from revlens.operators import model as model_ops
from revlens.operators.cleaning import clean_reviews
from revlens.session import new_work_dir
from revlens.sources import saved_models
from revlens.sources.sinks import write_json, write_table
from revlens.sources.tables import REVIEW_EXPORT, review_export, review_predictions, scoring_requests, table_path


@dataclass
class FittedRun:
    folder: str
    reviews: DataFrame          # R
    split: DataFrame            # R + split
    trained: model_ops.SentimentModel  # as fitted, before saving
    model: model_ops.SentimentModel    # as loaded from model_dir
    model_dir: str
    train_rows: int


_FITS: dict[tuple, FittedRun] = {}


def _fit_key(spark: SparkSession, tables_dir: str, holdout: bool) -> tuple:
    """Names a fit by session and input files; it changes when a file is added, removed or rewritten."""
    files = spark.read.parquet(table_path(tables_dir, REVIEW_EXPORT)).select(
        F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file"))
    version = files.distinct().agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0]
    return spark.sparkContext.applicationId, tables_dir, version, holdout


def train_model(train: DataFrame, folder: str) -> model_ops.SentimentModel:
    """Vocabulary, class weights and classifier from the given rows of R and nothing else."""
    docs = write_table(features.training_documents(train), f"{folder}/train_documents")
    vocabulary = write_table(features.tfidf_vocabulary(docs, train.count()), f"{folder}/vocabulary")
    instances = write_table(model_ops.training_instances(docs, vocabulary, features.class_weights(train)),
                            f"{folder}/instances")
    coefs, intercepts = solver.fit(instances, len(LABELS), vocabulary.count())
    return model_ops.SentimentModel(vocabulary, model_ops.coefficient_table(coefs, vocabulary), intercepts.tolist())


def fit(spark: SparkSession, tables_dir: str, holdout: bool = True, folder: str | None = None) -> FittedRun:
    """Clean the export, split (or train on all of R), build features and fit the classifier.

    A model that left rows out for testing becomes the current one of `tables_dir`.
    """
    key = _fit_key(spark, tables_dir, holdout)
    if folder is None and key in _FITS:
        return _FITS[key]
    folder = folder or new_work_dir(spark, "training")
    reviews = write_table(clean_reviews(review_export(spark, tables_dir)), f"{folder}/reviews")
    if holdout:
        split = write_table(features.stratified_split(reviews), f"{folder}/split")
    else:
        split = reviews.withColumn("split", F.lit("train"))
    train = split.where(F.col("split") == "train")
    trained = train_model(train, folder)
    model_dir = f"{folder}/model"
    trained.save(model_dir)
    if holdout:
        saved_models.publish(spark, tables_dir, model_dir)
    run = FittedRun(folder, reviews, split, trained, model_ops.SentimentModel.load(spark, model_dir), model_dir,
                    train.count())
    _FITS[key] = run
    return run


def _predictions(run: FittedRun) -> DataFrame:
    """predicted_sentiment per review_id of R."""
    return run.model.score(features.documents(run.split))


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R with its train/test split, written once (or taken from a training run of this session)."""
    key = _fit_key(spark, tables_dir, holdout=True)
    if key in _FITS:
        return _FITS[key].split
    folder = new_work_dir(spark, "stratified_split")
    reviews = write_table(clean_reviews(review_export(spark, tables_dir)), f"{folder}/reviews")
    return write_table(features.stratified_split(reviews), f"{folder}/split")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_rows(spark, tables_dir).select("review_id", "sentiment", "split")


def split_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.split_leakage(split_rows(spark, tables_dir))


def _all_rows_features(spark: SparkSession, tables_dir: str):
    reviews = write_table(clean_reviews(review_export(spark, tables_dir)),
                          f"{new_work_dir(spark, 'features')}/reviews")
    docs = features.documents(reviews)
    return reviews, docs, features.tfidf_vocabulary(docs, reviews.count())


def tfidf_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary built from all of R."""
    return _all_rows_features(spark, tables_dir)[2]


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of every review of R over the vocabulary of all of R."""
    _, docs, vocabulary = _all_rows_features(spark, tables_dir)
    return features.tfidf_weights(docs, vocabulary).select("review_id", "term", "weight")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.class_weights(clean_reviews(review_export(spark, tables_dir)))


def _coefficient_rows(run: FittedRun) -> DataFrame:
    return model_ops.coefficient_rows(run.model.coefficients, run.model.intercepts)


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients (and intercept rows) of the classifier fitted on all of R; the model is saved."""
    return _coefficient_rows(fit(spark, tables_dir, holdout=False))


def top_terms_per_class(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_work_dir(spark, "top_terms")
    top = model_ops.top_terms_per_class(_coefficient_rows(fit(spark, tables_dir, holdout=False)))
    return write_table(top, f"{out_dir}/top_terms")


def top_terms_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_class = model_ops.top_terms_per_class(_coefficient_rows(fit(spark, tables_dir, holdout=False)))
    return model_ops.top_terms_overall(per_class)


def score_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every row of R with its split and prediction; held-out and all-row predictions are written."""
    run = fit(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "score_reviews")
    scored = (run.split.join(_predictions(run), "review_id")
              .select("review_id", "sentiment", "split", "predicted_sentiment"))
    everything = write_table(scored, f"{out_dir}/predictions")
    write_table(everything.where(F.col("split") == "test"), f"{out_dir}/test_predictions")
    return everything


def holdout_confusion(scored: DataFrame) -> DataFrame:
    """Confusion counts over the held-out rows of (sentiment, split, predicted_sentiment)."""
    return evaluation.confusion(scored.where(F.col("split") == "test").select(
        F.col("sentiment").alias("actual"), F.col("predicted_sentiment").alias("predicted")))


def _scored_holdout(run: FittedRun) -> DataFrame:
    """The held-out rows with their predictions; no other row is scored."""
    test = run.split.where(F.col("split") == "test")
    return test.join(run.model.score(features.documents(test)), "review_id")


def confusion_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holdout_confusion(_scored_holdout(fit(spark, tables_dir)))


def model_save_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the model as trained next to those of the model loaded from disk."""
    run = fit(spark, tables_dir)
    docs = features.documents(run.split)
    first = run.trained.score(docs)
    second = run.model.score(docs).withColumnRenamed("predicted_sentiment", "reloaded_sentiment")
    return first.join(second, "review_id")


def metrics_document(run: FittedRun, conf: DataFrame) -> DataFrame:
    """One row holding the evaluation metrics, the per-label report and the confusion grid as nested columns.

    `conf` holds the confusion counts of the held-out rows; it is read several times, so it should be written.
    """
    metrics = evaluation.evaluation_metrics(conf).withColumn("train_rows", F.lit(run.train_rows).cast("long"))
    report = evaluation.classification_report(conf).agg(
        F.collect_list(F.struct("label", "precision", "recall", "f1_score", "support")).alias("report"))
    grid = conf.agg(F.collect_list(F.struct("actual", "predicted", "review_count")).alias("confusion"))
    features_n = run.model.vocabulary.agg(F.count(F.lit(1)).alias("features"))
    return (metrics.select(F.struct(*metrics.columns).alias("metrics"))
            .withColumn("report", report.scalar()).withColumn("confusion", grid.scalar())
            .withColumn("features", features_n.scalar()))


def label_counts_document(reviews: DataFrame) -> DataFrame:
    """One row: a map from label to its number of rows in R."""
    counts = reviews.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.map_from_entries(F.collect_list(F.struct("sentiment", "n"))).alias("label_counts"))


def metrics_json_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the metrics and label-count documents as JSON; returns (document, json) as written."""
    run = fit(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "metrics_json")
    conf = write_table(holdout_confusion(_scored_holdout(run)), f"{out_dir}/confusion")
    write_json(metrics_document(run, conf), f"{out_dir}/metrics")
    write_json(label_counts_document(run.reviews), f"{out_dir}/sentiment_distribution")
    return (spark.read.text(f"{out_dir}/metrics").select(F.lit("metrics").alias("document"),
                                                         F.col("value").alias("json"))
            .unionByName(spark.read.text(f"{out_dir}/sentiment_distribution")
                         .select(F.lit("sentiment_distribution").alias("document"), F.col("value").alias("json"))))


def score_new_text(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score submitted texts with a saved model, by default the current one of `tables_dir`; nothing is fitted."""
    model = model_ops.SentimentModel.load(spark, model_dir or saved_models.current(spark, tables_dir))
    return model_ops.score_requests(model, scoring_requests(spark, tables_dir))


def train_and_score_new_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train (unless this session has) and save the model, then score the submitted texts with it."""
    fit(spark, tables_dir)
    return score_new_text(spark, tables_dir)


def prediction_reasons(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """The terms behind the label of each submitted text, by a saved model as in `score_new_text`."""
    model = model_ops.SentimentModel.load(spark, model_dir or saved_models.current(spark, tables_dir))
    return model_ops.prediction_reasons(model, scoring_requests(spark, tables_dir))


def train_and_give_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train (unless this session has) and save the model, then name the terms behind each label."""
    fit(spark, tables_dir)
    return prediction_reasons(spark, tables_dir)


def later_reviews_backtest(spark: SparkSession, tables_dir: str, cut: str = "2018-01-01",
                           out_dir: str | None = None) -> DataFrame:
    """Train on the reviews before `cut` and count, month by month, how many later ones are labelled right.

    Later reviews have no part in vocabulary, weights or class weights.
    """
    out_dir = out_dir or new_work_dir(spark, "later_reviews_backtest")
    reviews = write_table(clean_reviews(review_export(spark, tables_dir)), f"{out_dir}/reviews")
    is_past = F.col("review_date") < F.lit(cut).cast("date")
    past, later = reviews.where(is_past), reviews.where(~is_past)
    counts = features.label_counts(past)
    if len(counts) < 2:
        raise ValueError(f"reviews before {cut} must have at least two labels to train on; they have {sorted(counts)}")
    majority = max(LABELS, key=lambda label: counts.get(label, 0))  # the first of equals
    model = train_model(past, out_dir)
    model.save(f"{out_dir}/model")
    scored = later.join(model.score(features.documents(later)), "review_id")
    return write_table(evaluation.monthly_hits(scored, majority), f"{out_dir}/months")


def confusion_all_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs, _ = evaluation.store_pairs(review_predictions(spark, tables_dir))
    return evaluation.confusion(pairs)


def evaluation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs, unscored = evaluation.store_pairs(review_predictions(spark, tables_dir))
    return evaluation.evaluation_metrics(evaluation.confusion(pairs), unscored)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs, _ = evaluation.store_pairs(review_predictions(spark, tables_dir))
    return evaluation.classification_report(evaluation.confusion(pairs))


def confusion_all_scored_rows(run: FittedRun) -> DataFrame:
    """Actual against predicted over training and held-out rows of R together."""
    pairs = run.split.join(_predictions(run), "review_id").select(
        F.col("sentiment").alias("actual"), F.col("predicted_sentiment").alias("predicted"))
    return evaluation.confusion(pairs)


def confusion_scored_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts over every row of R (training and held-out) after a training run."""
    return confusion_all_scored_rows(fit(spark, tables_dir))
