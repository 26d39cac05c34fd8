"""Mixing sources to target weights by capped water-filling.

Each source should give a share of the mix in proportion to its weight, but no source is
repeated more than `max_epochs` times. Sources that would exceed that are clamped there
and the excess goes to the others by weight, until no source is above its cap. Each
document is then taken as many whole times as its source's rate allows, and a seeded
draw decides which documents are taken once more.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
_BUCKET_BITS = 12


def word_count(text) -> F.Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_level(sources: DataFrame, total: float) -> float:
    """Words per unit of weight at which the sources (weight, cap) together give `total`.

    Every pass clamps the sources that the level has reached and shares out what they
    leave; only two sums reach the driver. Infinite if all sources are clamped.
    """
    level = 0.0
    while True:
        clamped = F.col("cap") <= F.col("weight") * F.lit(level)
        got = sources.agg(F.sum(F.when(clamped, F.col("cap"))).alias("given"),
                          F.sum(F.when(~clamped, F.col("weight"))).alias("open")).first()
        if not got.open:
            return inf
        risen = (total - (got.given or 0.0)) / got.open
        if risen <= level * (1 + 1e-12):
            return level
        level = risen


def ranked_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Weights dealt in turn to the sources by code point, null last. One row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))


def mix(docs: DataFrame, weights, share: float = 1.0, max_epochs: float = 2.0, seed: int = 0,
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How many words of each document the mix takes.

    `weights` maps the table of sources (source, source_size) to the same with a column
    weight. `share` is the size of the mix as a part of all words. Returns per document
    (key, source, size, source_size, target, taken); taken counts repeats. A source's
    taken words equal its target to the word: of the last document drawn only a part counts.

    A null text has size 0 and is never taken; null is a source of its own. Repeated keys
    are drawn together but counted each. An empty table gives an empty result. A source
    of any size is spread over many tasks: the running sums that the draw needs are
    taken within ranges of the draw's hash and offset by the ranges before.
    """
    sized = written(docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                                word_count(F.col(text)).alias("size")), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = written(weights(sizes).withColumn("weight", F.col("weight").cast("double"))
                      .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))), "mix-sources")
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = fill_level(sources, total)
    target = F.col("cap") if level == inf else F.least("cap", F.col("weight") * F.lit(level))
    plan = (sources.withColumn("target", target)
            .withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
            .withColumn("rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")))

    drawn = (sized.withColumn("draw", F.xxhash64(F.lit(seed), "key"))
             .withColumn("bucket", F.shiftrightunsigned("draw", 64 - _BUCKET_BITS)))
    in_source = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (drawn.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
               .withColumn("offset", F.coalesce(F.sum("held").over(in_source), F.lit(0))).drop("held"))
    in_bucket = (Window.partitionBy("source", "bucket").orderBy("draw", "key", "size")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d, o, p = drawn.withColumn("upto", F.sum("size").over(in_bucket)).alias("d"), offsets.alias("o"), plan.alias("p")
    joined = (d.join(o, F.col("d.source").eqNullSafe(F.col("o.source")) & (F.col("d.bucket") == F.col("o.bucket")))
              .join(p, F.col("d.source").eqNullSafe(F.col("p.source"))))
    before = F.col("offset") + F.col("upto") - F.col("size")
    once_more = F.greatest(F.lit(0), F.least("size", F.col("rest") - before))
    return joined.select(F.col("d.key").alias(key), F.col("d.source").alias(source), "size", "source_size", "target",
                         (F.col("whole") * F.col("size") + once_more).cast("long").alias("taken"))


def repeat_documents(docs: DataFrame, taken: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix itself: each document as often as `taken` says, with the columns of `docs`.

    Texts stay whole: the one document of a source that the mix takes for a part of its
    words comes once more if that part is at least half, so a source misses its target by
    at most half a document. Rows that share a key, or have none, come equally often.
    Documents with no words are left out.
    """
    rates = (taken.groupBy(F.col(key).alias("_key"))
             .agg(F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("_copies")).filter("_copies > 0"))
    each = docs.join(rates, docs[key].eqNullSafe(F.col("_key")))
    return each.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)
