"""Jobs that maintain the prediction store: quarantine, upserts and their accounts, exports, streaming merge, scans."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revlens.functions.parsing import LABELS
from revlens.operators import store as store_ops
from revlens.operators.cleaning import clean_reviews
from revlens.operators.features import documents
from revlens.operators.model import SentimentModel
from revlens.plans.model_jobs import fit
from revlens.session import new_work_dir
from revlens.sources import saved_models, snapshots
from revlens.sources.sinks import write_table
from revlens.sources.tables import (PREDICTION_UPDATES, prediction_updates, review_export, review_export_archive,
                                    review_predictions, table_path)
from revlens.streaming.merge import merged_store, start_merge_stream


def store_conform(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the incoming rows that break store rules, with their violations, to a quarantine table."""
    out_dir = out_dir or new_work_dir(spark, "store_conform")
    rejects = store_ops.store_conform(prediction_updates(spark, tables_dir))
    return write_table(rejects, os.path.join(out_dir, "quarantine"))


ACCOUNT = ("submitted_rows", "quarantined_rows", "inserted_keys", "updated_keys", "store_rows", "negative_count",
           "neutral_count", "positive_count")


def merge_into_store(spark: SparkSession, tables_dir: str, updates: DataFrame, out_dir: str,
                     first: DataFrame | None = None) -> DataFrame:
    """Merge scored reviews into the current store under `out_dir` and commit the next snapshot.

    The first merge starts from `first`, by default `review_predictions`, every later one from
    the newest complete snapshot. Rows that break store rules go to a quarantine version of
    their own, and the merge's account (see ACCOUNT) to `accounts`. A run that fails leaves the
    store as it was and can be repeated.
    """
    current = current_store(spark, tables_dir, out_dir, first)
    rejects = snapshots.commit(store_ops.store_conform(updates), os.path.join(out_dir, "quarantine"))
    winners = snapshots.commit(store_ops.winning_rows(updates), os.path.join(out_dir, "winners"))
    # The write itself counts what it changes, so the account takes no further pass over the store.
    seen = Observation()
    merged = store_ops.with_changes(current, winners).observe(
        seen, F.count_if(F.col("change") == "inserted").alias("inserted_keys"),
        F.count_if(F.col("change") == "updated").alias("updated_keys"), F.count(F.lit(1)).alias("store_rows"),
        *[F.count_if(F.col("sentiment") == label).alias(f"{label.lower()}_count") for label in LABELS])
    store = snapshots.commit(store_ops.scan_friendly(merged.drop("change")), os.path.join(out_dir, "store"))
    account = {"submitted_rows": updates.count(), "quarantined_rows": rejects.count(), **seen.get}
    snapshots.commit(spark.createDataFrame([tuple(account[c] for c in ACCOUNT)], ", ".join(f"{c} bigint" for c in ACCOUNT)),
                     os.path.join(out_dir, "accounts"))
    return store


def current_store(spark: SparkSession, tables_dir: str, out_dir: str, first: DataFrame | None = None) -> DataFrame:
    """The newest complete snapshot under `out_dir`; before the first merge `first` or else `review_predictions`."""
    newest = snapshots.read_current(spark, os.path.join(out_dir, "store"))
    if newest is not None:
        return newest
    return review_predictions(spark, tables_dir) if first is None else first


def store_batch_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the waiting batches one run at a time, oldest first, and account for each run.

    Every run starts from the store that the one before left, and the last leaves the current store.
    Of the stores written here, only the last two stay: the older one for readers that have opened it.
    """
    out_dir = out_dir or new_work_dir(spark, "store_batch_runs")
    updates = prediction_updates(spark, tables_dir)
    runs, written, store = [], [], os.path.join(out_dir, "store")
    for batch in updates.select("batch_id").distinct().orderBy("batch_id").collect():  # one row for each run
        merge_into_store(spark, tables_dir, updates.where(F.col("batch_id") == batch.batch_id), out_dir)
        runs.append(snapshots.read_current(spark, os.path.join(out_dir, "accounts"))
                    .select(F.lit(batch.batch_id).cast("long").alias("batch_id"), *ACCOUNT).first())
        written.append(snapshots.newest_version(spark, store))
        if len(written) > 2:
            snapshots.discard(spark, store, written.pop(0))
    return spark.createDataFrame(runs, ", ".join(f"{c} bigint" for c in ("batch_id", *ACCOUNT)))


def load_export(spark: SparkSession, export: DataFrame, tables_dir: str, out_dir: str) -> DataFrame:
    """Clean a raw export, label it with the saved model and merge it into the store under `out_dir`.

    Nothing is fitted: without a saved model for `tables_dir` the run stops. The first store is empty.
    """
    model = SentimentModel.load(spark, saved_models.current(spark, tables_dir))
    folder = new_work_dir(spark, "load_export")
    reviews = write_table(clean_reviews(export), f"{folder}/reviews")
    scored = reviews.join(model.score(documents(reviews)), "review_id")
    updates = write_table(store_ops.scored_updates(scored), f"{folder}/updates")
    empty = review_predictions(spark, tables_dir).limit(0)
    return merge_into_store(spark, tables_dir, updates, out_dir, first=empty)


def export_history_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train once, then load the older and the current export into one store, each in a session of its own."""
    out_dir = out_dir or new_work_dir(spark, "export_history_load")
    fit(spark, tables_dir)
    for export in (review_export_archive, review_export):
        session = spark.newSession()
        load_export(session, export(session, tables_dir), tables_dir, out_dir)
    return current_store(spark, tables_dir, out_dir)


def prediction_store_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine bad rows, upsert the rest and commit the result as a new store snapshot."""
    return merge_into_store(spark, tables_dir, prediction_updates(spark, tables_dir),
                            out_dir or new_work_dir(spark, "prediction_store_merge"))


def prediction_stream_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the update batches into the store until the input is consumed; return the final snapshot."""
    out_dir = out_dir or new_work_dir(spark, "prediction_stream_merge")
    query = start_merge_stream(spark, table_path(tables_dir, PREDICTION_UPDATES), out_dir)
    query.awaitTermination()
    final = merged_store(spark, review_predictions(spark, tables_dir), out_dir)
    return snapshots.commit(store_ops.scan_friendly(final), os.path.join(out_dir, "store"))


def store_scan(spark: SparkSession, tables_dir: str, product: str, first_date: dt.date | str,
               last_date: dt.date | str, sentiment: str | None = None) -> DataFrame:
    return store_ops.store_scan(review_predictions(spark, tables_dir), product, first_date, last_date, sentiment)


def store_scan_busiest_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drill-down scan for the product with the most stored reviews over its whole date span.

    The parameters are found by one small aggregation; the scan then binds them
    like any caller-supplied values.
    """
    store = review_predictions(spark, tables_dir)
    top = (store.groupBy("product").agg(F.count(F.lit(1)).alias("n"), F.min("review_date").alias("d1"),
                                        F.max("review_date").alias("d2"))
           .orderBy(F.col("n").desc(), F.col("product").asc()).limit(1).collect())
    if not top:
        return store.limit(0).select(*store_ops.STORE_COLUMNS)
    return store_ops.store_scan(store, top[0]["product"], top[0]["d1"], top[0]["d2"])
