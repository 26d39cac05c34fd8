"""Whitening of embeddings with a covariance from exact sums of squares.

Vectors become whole numbers on a fine grid, so every sum is exact and doesn't depend on
how Spark deals out the rows. By polarisation, squares alone give the covariances: for
centred dimensions a and b, the squares of a + b add up to those of a, those of b and twice
their products. The small covariance matrix is then decomposed, and each row projected.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import written

GRID = 64          # steps to a unit
SHIFT = 1_000_000  # keeps the usual values positive
_LIMB = 21         # bits; products of two limbs can be added half a million times
_ROWS = 1 << 12
_LARGEST = float(1 << 40)


def square_sums(values: np.ndarray) -> list[int]:
    """The exact sum of squares of each column of whole numbers below 2**62, for up to 2**19 rows."""
    size = np.abs(values)
    low, middle, high = size & ((1 << _LIMB) - 1), size >> _LIMB & ((1 << _LIMB) - 1), size >> 2 * _LIMB

    def total(a, b):
        return np.einsum("ij,ij->j", a, b).tolist()

    parts = zip(total(low, low), total(low, middle), total(middle, middle), total(low, high), total(middle, high),
                total(high, high))
    return [ll + (lm << _LIMB + 1) + (mm + 2 * lh << 2 * _LIMB) + (mh << 3 * _LIMB + 1) + (hh << 4 * _LIMB)
            for ll, lm, mm, lh, mh, hh in parts]


def _centred(x: pd.Series, n: int, sums: np.ndarray) -> np.ndarray:
    """n times the distance from the mean, in whole numbers."""
    return np.stack(x.to_numpy()) * n - sums


def _covariance(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance matrix of the rows of `fit` (x), divisor n."""
    dims = len(sums)

    def squares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [[0] * (dims - i) for i in range(dims)]
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                z = _centred(batch["x"][start:start + _ROWS], n, sums)
                for i in range(dims):
                    pairs = z[:, i:] + z[:, i:i + 1]
                    pairs[:, 0] = z[:, i]  # the dimension alone
                    held[i] = [a + b for a, b in zip(held[i], square_sums(pairs))]
        yield pd.DataFrame([(i, i + k, Decimal(v)) for i, row in enumerate(held) for k, v in enumerate(row)],
                           columns=["i", "j", "total"])

    totals = {(r.i, r.j): int(r.total) for r in fit.mapInPandas(squares, "i int, j int, total decimal(38,0)")
              .groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}  # one row for each pair of dimensions
    matrix = np.empty((dims, dims))
    for (i, j), total in totals.items():
        product = 2 * total if i == j else total - totals[i, i] - totals[j, j]
        matrix[i, j] = matrix[j, i] = product / (2 * n ** 3)
    return matrix


def _whitened_covariance(fit: DataFrame, n: int, sums: np.ndarray, axes: np.ndarray) -> np.ndarray:
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros((axes.shape[1],) * 2)
        for batch in batches:
            if len(batch):
                w = _centred(batch["x"], n, sums) / n @ axes
                held += w.T @ w
        i, j = np.indices(held.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "total": held.ravel()})

    rows = fit.mapInPandas(products, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    out = np.zeros((axes.shape[1],) * 2)
    for r in rows.collect():
        out[r.i, r.j] = r.total / n
    return out


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error), a row for each vector and component.

    The covariance is that of the n different vectors, so copies don't weigh more.
    `deviation` is the squared distance from the mean times n squared, exact, or null if it
    doesn't fit a long. `explained` is the component's share of all variance, and
    `identity_error` how far the covariance of the whitened values is from the identity.

    Vectors that are null, hold null or non-finite entries or entries beyond 2**40, or don't
    have the most frequent length take no part. Rows that repeat a key or vector all stay.
    Directions without variance have no component: a table of equal vectors gives no rows.
    """
    spark = vectors.sparkSession
    sound = vectors.filter(F.col(vector).isNotNull() & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < _LARGEST))
                           & (F.size(vector) > 0))
    grid = F.transform(vector, lambda c: F.floor(c.cast("double") * GRID).cast("long") + SHIFT)
    table = written(sound.select(F.col(key).alias("key"), grid.alias("x")), "grid-vectors")
    kind = table.schema["key"].dataType.simpleString()
    empty = spark.createDataFrame([], f"`{key}` {kind}, component int, n long, deviation long, whitened double, "
                                      "explained double, identity_error double")
    length = table.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if length is None:
        return empty
    table = table.filter(F.size("x") == length.d)
    fit = written(table.select("x").distinct(), "different-vectors")
    n = fit.count()
    totals = fit.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("s")).collect()
    sums = np.array([r.s for r in sorted(totals)], np.int64)

    covariance = _covariance(fit, n, sums)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    kept = min(components, int((values > values[0] * length.d * 1e-14).sum()))
    if not kept:
        return empty
    axes = directions[:, :kept] / np.sqrt(values[:kept])
    explained = (values[:kept] / np.trace(covariance)).tolist()
    error = float(np.abs(_whitened_covariance(fit, n, sums, axes) - np.eye(kept)).max())

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(x: pd.Series) -> pd.DataFrame:
        z = _centred(x, n, sums)
        far = [v if v < 1 << 63 else None for v in square_sums(z.T)]
        return pd.DataFrame({"deviation": pd.array(far, "Int64"), "whitened": list(z / n @ axes)})

    shares = F.array(*[F.lit(v) for v in explained])
    return (table.select("key", project("x").alias("p"))
            .select("key", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened"))
            .select(F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))
