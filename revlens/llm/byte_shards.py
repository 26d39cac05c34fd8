"""Shards of bounded size by extendible hashing.

Documents are dealt by the leading bits of a hash of their key. A shard over the byte
limit is split on the next bit, and only such a shard, until every one fits. The
directory then maps each hash prefix to its shard.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import written

# Bits counted beyond the expected depth, so that one pass settles nearly all shards.
_SPARE_BITS = 5
_HASH_BITS = 63


def _prefix(bits, depth) -> F.Column:
    return F.expr(f"shiftrightunsigned({bits}, {_HASH_BITS - depth})")


def _split(cells: DataFrame, low: int, high: int, max_bytes: int) -> DataFrame:
    """For each cell (cell, bytes, docs) of `high` bits, the least depth from `low` on whose shard fits.

    A shard also counts as done when it holds a single document. Null where even the cell is too large.
    """
    levels = cells.select("cell", "bytes", "docs", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"))
    levels = levels.withColumn("prefix", F.expr(f"shiftright(cell, {high} - depth)"))
    done = (levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs"))
            .filter((F.col("shard_bytes") <= max_bytes) | (F.col("shard_docs") == 1)))
    best = (levels.join(done, ["depth", "prefix"]).groupBy("cell")
            .agg(F.min(F.struct("depth", "prefix", "shard_bytes", "shard_docs")).alias("shard")))
    return cells.select("cell").join(best, "cell", "left").select("cell", "shard.*")


def directory(sized: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """Directories (cell, depth, prefix, shard_bytes, shard_docs) of rising depth over (bits, bytes).

    The first covers all documents. Cells that it cannot settle, where a few documents fill
    more than a shard, are split further in the next one, and so on. Rows left at the last
    bit share one key and are kept together.
    """
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    low, high = 0, min(_HASH_BITS, ceil(log2(max(1.0, total / max_bytes))) + _SPARE_BITS)
    found, rest = [], sized
    while True:
        cells = (rest.groupBy(_prefix("bits", high).alias("cell"))
                 .agg(F.sum("bytes").alias("bytes"), F.count("*").alias("docs")))
        if high == _HASH_BITS:
            max_bytes = max(max_bytes, 2**62)
        table = written(_split(written(cells, "shard-cells"), low, high, max_bytes), "shard-directory")
        found.append((high, table))
        unsettled = table.filter("depth IS NULL")
        if unsettled.isEmpty():
            return found
        rest = rest.join(unsettled.select("cell"), _prefix("bits", high) == F.col("cell"), "left_semi")
        low, high = high + 1, min(_HASH_BITS, high + 12)


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add (n_bytes, shard, shard_bytes) to every document; all rows and columns stay.

    `shard` is the hash prefix as a bit string after `b`; a document's shard depends only
    on its key and the limit. Every shard holds at most `max_bytes` of UTF-8 text, except
    one that a single larger document fills alone. A null text has no bytes; null keys and
    repeated keys are told apart by their text, and only rows equal in both always stay together.
    Columns already named n_bytes, shard or shard_bytes are replaced.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.col(key), F.col(text)), 1)
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    sized = written(docs.select(bits.alias("bits"), n_bytes.alias("bytes")), "shard-sizes")
    tables = directory(sized, max_bytes)
    out = docs.drop("n_bytes", "shard", "shard_bytes").withColumns({"_bits": bits, "n_bytes": n_bytes})
    shards = []
    for i, (depth, table) in enumerate(tables):
        name = F.concat(F.lit("b"), F.when(F.col("depth") == 0, "").otherwise(
            F.expr("lpad(bin(prefix), depth, '0')")))
        entry = table.filter("depth IS NOT NULL").select(
            F.col("cell").alias(f"_cell{i}"), F.struct(name.alias("shard"), "shard_bytes").alias(f"_shard{i}"))
        out = out.join(entry, _prefix("_bits", depth) == F.col(f"_cell{i}"), "left")
        shards.append(F.col(f"_shard{i}"))
    out = out.withColumn("_shard", reduce(lambda a, b: F.coalesce(a, b), shards))
    return out.select(*(c for c in docs.columns if c not in ("n_bytes", "shard", "shard_bytes")), "n_bytes",
                      "_shard.shard", "_shard.shard_bytes")
