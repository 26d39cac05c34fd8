"""Hard negatives: rows of other labels that score almost as high as a positive.

An anchor's positives ask for overlapping windows of scores, each ending at the positive's
own score. These upper limits cut the scores into disjoint slots. Every task keeps the best
few rows of each slot, which combine across tasks. From a limit downwards, the slots'
rows in turn are then the best rows below it, so one scan answers all of an anchor's windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import written

_NONE = np.iinfo(np.int64).min
_HELD_ROWS = 1 << 20
_LARGEST = float(1 << 20)
_HITS = "anchor long, slot int, score long, key long"


def _packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Blocks of up to `size` rows of (row, key, label, x, limits), each column one array or byte string."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.iloc[at:at + size]
                yield pd.DataFrame({name: [{
                    "row": part["row"].to_numpy(), "key": part["key"].to_numpy(), "label": part["label"].to_numpy(),
                    "x": np.stack(part["x"]).astype(np.int64).tobytes(),
                    "limits": np.stack(part["limits"]).astype(np.int64).tobytes()}]})

    kind = "struct<row: array<bigint>, key: array<bigint>, label: array<bigint>, x: binary, limits: binary>"
    return rows.select("row", "key", "label", "x", "limits").mapInPandas(pack, f"{name} {kind}")


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; doubles add whole numbers exactly up to 2**53."""
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _first(hits: np.ndarray, keep: int) -> np.ndarray:
    """The `keep` best of each (anchor, slot) among columns of (anchor, slot, score, key)."""
    hits = hits[:, np.lexsort((hits[3], -hits[2], hits[1], hits[0]))]
    starts = np.flatnonzero(np.append(True, (hits[:2, 1:] != hits[:2, :-1]).any(0)))
    place = np.arange(hits.shape[1]) - np.repeat(starts, np.diff(np.append(starts, hits.shape[1])))
    return hits[:, place < keep]


def _best_rows(anchors: DataFrame, rows: DataFrame, same_label: bool, keep: int) -> DataFrame:
    """The `keep` best rows in each slot of each anchor, over all blocks of rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((4, 0), np.int64)
        for batch in batches:
            for asked, others in zip(batch["asked"], batch["others"]):
                a, b = (np.frombuffer(s["x"], np.int64).reshape(len(s["row"]), -1) for s in (asked, others))
                limits = np.frombuffer(asked["limits"], np.int64).reshape(len(a), -1)
                score = _scores(a, b)
                usable = np.equal.outer(asked["label"], others["label"]) == same_label
                usable &= np.not_equal.outer(asked["row"], others["row"])
                slot = (score[:, :, None] <= limits[:, None]).sum(2)  # how many limits it stays within
                for s in range(1, limits.shape[1] + 1):
                    mine = np.where(usable & (slot == s), score, _NONE)
                    # Rows below the last kept score of this block can't be among the best; equal ones can.
                    least = np.partition(mine, -keep, 1)[:, -keep, None] if keep < len(b) else _NONE
                    i, j = np.nonzero((mine >= least) & (mine > _NONE))
                    found = np.stack([np.asarray(asked["row"])[i], np.full(len(i), s), mine[i, j], np.asarray(others["key"])[j]])
                    held = _first(np.hstack([held, found]), keep) if len(i) else held
                if held.shape[1] > _HELD_ROWS:
                    yield pd.DataFrame(held.T, columns=["anchor", "slot", "score", "key"])
                    held = held[:, :0]
        yield pd.DataFrame(held.T, columns=["anchor", "slot", "score", "key"])

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "key")
    found = anchors.crossJoin(rows).mapInPandas(run, _HITS)  # blocks, not rows
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= keep)


def mine(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
         grid: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80,
         anchor_block: int = 256, row_block: int = 2_048) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `anchors` is a condition on `vectors` that picks the stated set of anchors. Scores are
    inner products of the components times `grid`, rounded down, so they are whole numbers.
    An anchor's positives are its best `positives` other rows of the same label. Each gets the
    best `negatives` rows of other labels that score at most as high as the positive and at
    least `least_percent` of that. Equal scores go by key.

    Rows take no part if the key, label or vector is null, if a component is null, non-finite
    or beyond 2**20, or if the vector doesn't have the most frequent length. Rows that repeat
    a key are rows of their own. An anchor without positives, or a positive without such
    negatives, has no rows.
    """
    spark = vectors.sparkSession
    sound = vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()
                           & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < _LARGEST)) & (F.size(vector) > 0))
    x = F.transform(vector, lambda c: F.floor(c.cast("double") * grid).cast("long"))
    table = written(sound.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"),
        F.col(label).cast("long").alias("label"), x.alias("x"), F.coalesce(anchors, F.lit(False)).alias("asked")), "anchors-and-rows")
    length = table.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if length is None:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    table = table.filter(F.size("x") == length.d)
    no_limit = F.array(F.lit(np.iinfo(np.int64).max))
    asked = table.filter("asked").withColumn("limits", no_limit)
    others = written(_packed(table.withColumn("limits", no_limit), row_block, "others"), "row-blocks")

    near = written(_best_rows(_packed(asked, anchor_block, "asked"), others, True, positives), "positives")
    near = near.select("anchor", "place", F.col("score").alias("positive_score"), F.col("key").alias("positive_id"))
    scores = near.groupBy("anchor").agg(F.sort_array(F.collect_list("positive_score"), asc=False).alias("scores"))
    # Places without a positive get a limit below every score.
    padded = F.slice(F.concat("scores", F.array_repeat(F.lit(_NONE), positives)), 1, positives)
    limited = asked.join(scores, asked["row"] == scores["anchor"]).withColumn("limits", padded)
    slots = _best_rows(_packed(limited, anchor_block, "asked"), others, False, negatives)

    best = slots.groupBy("anchor").agg(F.array_sort(F.collect_list(  # at most positives x negatives rows
        F.struct((-F.col("score")).alias("below"), F.col("key").alias("negative_id"), "slot"))).alias("best"))
    # A row in slot s is within the limits of the first s positives.
    below = F.slice(F.filter("best", lambda c: c["slot"] >= F.col("place")), 1, negatives)
    out = (near.join(best, "anchor").join(asked.select(F.col("row").alias("anchor"), F.col("key").alias("anchor_id")), "anchor")
           .select("anchor_id", "positive_id", "positive_score", F.posexplode(below).alias("at", "n")))
    return (out.select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), "n.negative_id", "positive_score",
                       (-F.col("n.below")).alias("negative_score"))
            .filter(F.col("negative_score") * 100 >= F.col("positive_score") * least_percent))
