"""Nearest vectors by multi-index hashing.

Vectors become binary codes: the signs of their components after learned rotations. The
code is cut into bytes, each indexed on its own. If two codes differ in at most r of their
bits, some byte differs in at most r / bytes of its bits, so probing the values near each
of the query's bytes retrieves every code within the radius. Those are ranked by the inner
product of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import written

_VALUES = np.arange(256, dtype=np.uint8)
_APART = np.bitwise_count(_VALUES[:, None] ^ _VALUES)  # bits in which two bytes differ


@dataclass(frozen=True)
class BinaryCodes:
    """Centre, rotations and search radius."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, rotations: int = 2, neighbours: int = 20, recall: float = 0.98,
                rounds: int = 20, seed: int = 0) -> BinaryCodes:
    """Rotations that bring the sample close to the corners of a cube, and the radius that finds its neighbours.

    Neighbours within the sample are further away than those among all rows, so the radius
    errs on the wide side for the full table.
    """
    rng = np.random.default_rng(seed)
    dims, centre = sample.shape[1], sample.mean(0)
    middle, found = sample - centre, []
    for _ in range(rotations):
        turn = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(middle.T @ np.where(middle @ turn > 0, 1.0, -1.0))
            turn = u @ v
        found.append(turn)
    rotation = np.hstack(found)
    codes = BinaryCodes(centre, rotation[:, :rotation.shape[1] // 8 * 8], 0)
    packed, asked = codes.encode(sample), rng.permutation(len(sample))[:500]
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    k = min(neighbours, len(sample) - 1)
    radius = codes.rotation.shape[1]
    if k > 0:
        near = np.argpartition(-scores, k - 1, 1)[:, :k]
        apart = np.bitwise_count(packed[near] ^ packed[asked][:, None]).sum(2)
        radius = int(np.quantile(apart, recall, method="higher"))
    return BinaryCodes(codes.centre, codes.rotation, radius)


class _Index:
    """The codes of some rows, listed by the value of each byte."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.ends = np.stack([np.bincount(c, minlength=256).cumsum() for c in codes.T]) if len(codes) else None

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from `code` in at most `radius` bits."""
        hit, reach = np.zeros(len(self.codes), bool), radius // len(code)
        for at, byte in enumerate(code):
            ends = self.ends[at]
            for value in np.flatnonzero(_APART[byte] <= reach):
                hit[self.order[ends[value - 1] if value else 0:ends[value], at]] = True
        rows = np.flatnonzero(hit)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1) <= radius]


def _search(names: np.ndarray, queries: np.ndarray, codes: BinaryCodes, keep: int):
    """For each query, the `keep` best rows of each task."""
    asked = codes.encode(queries)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [(np.zeros(0, np.int64), np.zeros(0))] * len(names)
        for batch in batches:
            if not len(batch):
                continue
            vectors, ids = np.stack(batch["vector"]).astype(np.float64), batch["id"].to_numpy()
            index = _Index(codes.encode(vectors))
            for i, code in enumerate(asked):
                rows = index.within(code, codes.radius)
                score = (vectors[rows] * queries[i]).sum(1)
                all_ids, all_scores = np.append(held[i][0], ids[rows]), np.append(held[i][1], score)
                best = np.lexsort((all_ids, -all_scores))[:keep]
                held[i] = all_ids[best], all_scores[best]
        sizes = [len(h[0]) for h in held]
        if sum(sizes):
            yield pd.DataFrame({"query": np.repeat(names, sizes), "id": np.concatenate([h[0] for h in held]),
                                "score": np.concatenate([h[1] for h in held])})
    return run


def nearest(vectors: DataFrame, queries, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            sample_rows: int = 5_000, block_rows: int = 4_096) -> DataFrame:
    """(query_id, rank, key, score): each query's k nearest other rows by inner product, ties to the smaller key.

    `queries` is a condition on `vectors` that picks the stated query set. The codes are
    learned on `sample_rows` rows; every row is indexed. Queries go to the tasks in blocks
    of `block_rows`, each block needing one pass. Equal vectors are searched and found
    once, with the k + 1 smallest of their keys, which is all that a result can show.

    Vectors that are null, zero, hold null or non-finite components, or don't have the
    sample's length take no part. A query with fewer than k others within the radius is
    answered by comparing it with every row.
    """
    spark = vectors.sparkSession
    sound = vectors.filter(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                           & F.exists(vector, lambda x: x != 0)).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    lengths = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    sound = sound.filter(F.size("vector") == lengths.n)
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    table = written(sound.withColumn("place", place).filter(F.col("place") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids"), F.min("id").alias("id")), "distinct-vectors")
    asked = written(vectors.filter(queries).select(F.col(key).alias("query_id"), F.col(vector).alias("vector"))
                    .join(table, "vector").select("query_id", "id"), "queries")

    sample = table.select("vector").orderBy(F.xxhash64("id")).limit(sample_rows).toPandas()
    codes = learn_codes(np.stack(sample["vector"]).astype(np.float64), neighbours=k)
    found = []

    def search(block, codes):
        run = _search(np.array([r.id for r in block]), np.array([r.vector for r in block], np.float64), codes, k + 1)
        return table.select("id", "vector").mapInPandas(run, "query long, id long, score double")

    def passes(rows, codes):
        block = []
        for row in rows.toLocalIterator():
            block.append(row)
            if len(block) == block_rows:
                found.append(written(search(block, codes), "found"))
                block = []
        if block:
            found.append(written(search(block, codes), "found"))

    wanted = table.join(asked.select("id").distinct(), "id", "left_semi").select("id", "vector")
    passes(wanted, codes)
    first = Window.partitionBy("query").orderBy(F.desc("score"), "id")

    def best_of_all_tasks(rows):
        ranked = rows.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1)
        return written(ranked.drop("n"), "best")

    hits = best_of_all_tasks(reduce(DataFrame.unionByName, found,
                                    spark.createDataFrame([], "query long, id long, score double")))
    held = hits.join(table.select("id", F.size("ids").alias("n")), "id").groupBy("query").agg(F.sum("n").alias("n"))
    short = wanted.join(held.filter(F.col("n") > k), wanted["id"] == held["query"], "left_anti")
    full = BinaryCodes(codes.centre, codes.rotation, codes.rotation.shape[1])
    found = [hits.join(short.select("id").withColumnRenamed("id", "query"), "query", "left_anti")]
    passes(short, full)
    each = best_of_all_tasks(reduce(DataFrame.unionByName, found)).join(table.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias(key))
    first = Window.partitionBy("query").orderBy(F.desc("score"), key)
    each = each.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1)
    out = asked.join(each, asked["id"] == each["query"]).filter(F.col("query_id") != F.col(key))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return out.select("query_id", rank.alias("rank"), key, "score").filter(F.col("rank") <= k)
