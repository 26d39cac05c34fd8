"""Ranks and top-k lists that stay distributed.

`row_number()` over a window without `partitionBy` moves every row into one task.
Report keys such as products grow with the data, so `with_rank` numbers rows of any size: a range-partitioned sort, a
reliable checkpoint so every read sees the same partitions in the same order,
then per-partition positions plus an offset table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import checkpoint_root

_POS = "_pos"
_PART = "_part"
_OFFSET = "_offset"
_ROW_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def with_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Prepend a 1-based int rank following `order`, which must be a total order."""
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    numbered = ordered.withColumn(_POS, F.monotonically_increasing_id()).withColumn(
        _PART, F.shiftright(F.col(_POS), _ROW_BITS))
    sizes = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: small by construction, so broadcasting it is safe.
    offsets = sizes.select(_PART, (F.sum("_size").over(Window.orderBy(_PART)) - F.col("_size")).alias(_OFFSET))
    rank = (F.col(_OFFSET) + F.col(_POS) - F.shiftleft(F.col(_PART), _ROW_BITS) + 1).cast("int")
    return numbered.join(F.broadcast(offsets), _PART).select(rank.alias(name), *df.columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows by `order`, ranked 1..k.

    `orderBy().limit(k)` plans as TakeOrderedAndProject: each task keeps its own
    best k and only those meet in the final task, so memory is bounded by k.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias(name), *df.columns)

