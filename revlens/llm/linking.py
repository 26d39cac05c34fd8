"""From candidates that share a bucket to groups of linked items."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import written


def connected(edges: DataFrame) -> DataFrame:
    """(id, root) for every id in `edges` (a, b); root is the smallest id it is connected to.

    Alternates two steps until nothing changes: link every larger neighbour to the
    smallest one, then every smaller neighbour likewise. The number of passes grows with
    the logarithm of the longest chain, and no step gathers the neighbours of an id.
    """
    now, seen = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a > b").distinct(), "links"), None
    while True:
        size = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if size == seen:
            return now.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
                now.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
        seen = size
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
            .alias("e")).select("e.*").filter("a > b").distinct())
        now = written(smaller, "links")


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (id, root) once `links` (a, b) connect some of them."""
    if links.isEmpty():
        return groups
    return connected(groups.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(links))


def link_candidates(members: DataFrame, items: DataFrame, similarity: float,
                    near: Callable[[Column, Column], Column]) -> DataFrame:
    """(id, root) for every linked id. `members` has (bucket, id); ids that share a bucket are candidates.

    `near` says whether two rows of `items` (id, size, ...) are near enough; it is asked only if
    the smaller size is at least `similarity` of the larger, as those of near items are.

    First each member is compared with the smallest of all its buckets, then with the
    smallest of each bucket that it isn't connected to. In the buckets that still hold
    unconnected members, each of those is compared with the members of other groups. So every
    pair is either compared or connected already: no link between groups is lost, and a
    large group of copies costs a comparison for each copy, not for each pair. No id may be
    twice in a bucket.
    """
    dealt = members.select("bucket", "id").repartition("bucket")  # one shuffle serves the counts and the join
    heads = dealt.groupBy("bucket").agg(F.min("id").alias("head"), F.count("id").alias("n"))
    shared = written(dealt.join(heads, "bucket").filter("n > 1").select("bucket", "id", "head"), "shared-buckets")
    # The candidates grow with the corpus, so they are never broadcast.
    wanted = written(items.join(shared.select("id").distinct().hint("merge"), "id", "left_semi"), "candidates")
    left = wanted.select(F.col("id").alias("a"), F.struct("*").alias("x"))
    right = wanted.select(F.col("id").alias("b"), F.struct("*").alias("y"))

    def alike(x: Column, y: Column) -> Column:
        return F.least(x, y) >= similarity * F.greatest(x, y) - 1e-9

    def linked(pairs: DataFrame) -> DataFrame:
        both = pairs.distinct().join(left, "a").join(right, "b")
        both = both.filter(alike(F.col("x.size"), F.col("y.size")) & near(F.col("x"), F.col("y")))
        return written(both.select("a", "b"), "near-pairs")

    # The smallest of all its heads connects most members, so that few other heads are left to compare.
    stars = shared.filter("id > head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    groups = connected(linked(stars.groupBy("b").agg(F.min("a").alias("a"))))
    of_a, of_b = (groups.select(F.col("id").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
    apart = F.coalesce("root_a", "a") != F.coalesce("root_b", "b")
    groups = merged(groups, linked(stars.join(of_a, "a", "left").join(of_b, "b", "left").filter(apart).select("a", "b")))

    placed = shared.join(groups, "id", "left").select("bucket", "id", "head", F.coalesce("root", "id").alias("root"))
    main = (placed.groupBy("bucket", "root").count().groupBy("bucket")
            .agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("groups"))
            .filter("groups > 1").drop("groups"))
    mixed = written(placed.join(main, "bucket").filter("id > head").join(wanted.select("id", "size"), "id"),
                    "mixed-buckets")
    x, y = mixed.filter("root != main").alias("x"), mixed.alias("y")
    rest = x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.root") != F.col("y.root"))
                  & alike(F.col("x.size"), F.col("y.size"))
                  & ((F.col("y.root") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))))
    more = linked(rest.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")))
    return merged(groups, more)
