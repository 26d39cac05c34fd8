"""Removing repeated and nearly repeated lines across documents.

Lines are normalised and grouped by their text, and each distinct one gets several MinHashes
of its pairs of neighbouring words. Lines that agree in two MinHashes of a set are compared
by edit distance. Of every group of linked lines one occurrence stays. All of it runs as
built-in expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.linking import link_candidates
from revlens.llm.tables import written

# Lines that differ in a fifth of their words have about 0.4 of their pairs of words in common. They agree in two
# MinHashes of at least one set in more than 98 of 100 cases; with a tenth of the words changed nearly always.
_SETS = 6
_SET_SIZE = 4
_SHORT = 8  # lines of up to so many words also count by their single words
# The least `hash XOR mask` picks each feature with equal likelihood, and differs from mask to mask.
_MASKS = [(i << 64) // (_SETS * _SET_SIZE) - (1 << 63) + 0x5DEECE66D1234567 // (i + 7) for i in range(_SETS * _SET_SIZE)]


def normalised(line) -> F.Column:
    """Lower-case letters and digits; everything between them as one space."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def _minhashes(lines: DataFrame) -> DataFrame:
    """(line, m0, m1, ...) from (line, norm)."""
    tokens = F.split("norm", " ")
    pairs = lines.select("line", F.explode(F.arrays_zip(
        tokens.alias("a"), F.slice(tokens, 2, 2**31 - 1).alias("b"))).alias("p")).select("line", F.xxhash64("p.a", "p.b").alias("f"))
    singles = (lines.filter(F.regexp_count("norm", F.lit(" ")) < _SHORT)
               .select("line", F.explode(tokens).alias("word")).select("line", F.xxhash64("word").alias("f")))
    return pairs.unionByName(singles).groupBy("line").agg(
        *(F.min(F.col("f").bitwiseXOR(F.lit(mask))).alias(f"m{i}") for i, mask in enumerate(_MASKS)))


def _buckets(lines: DataFrame) -> DataFrame:
    """(bucket, id): one bucket for each two MinHashes of a set."""
    chosen = [two for first in range(0, _SETS * _SET_SIZE, _SET_SIZE)
              for two in combinations(range(first, first + _SET_SIZE), 2)]
    keys = [F.xxhash64(F.lit(n), f"m{i}", f"m{j}") for n, (i, j) in enumerate(chosen)]
    return lines.select(F.explode(F.array(*keys)).alias("bucket"), F.col("line").alias("id"))


def repeated_lines(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, places): the line numbers, from 0, to drop from each document that repeats lines.

    Lines count as the same if at most 1 - `similarity` of their words, or of their normalised
    characters, must change; groups join all that are linked. Lines that share few pairs of words, because
    many of their words differ by a letter, may be missed. The occurrence with the smallest
    key, then the first in its document, stays. Lines are not compared by characters if
    twice that share of their words must change. Lines without letters or digits are never
    dropped. Rows need a key that no other row has.
    """
    lines = docs.select(F.col(key).alias("doc"), F.posexplode(F.split(text, "\n")).alias("place", "body"))
    lines = lines.withColumn("norm", normalised("body")).filter("norm != ''")
    lines = lines.select("doc", "place", F.xxhash64("norm").alias("line"), "norm")

    distinct = written(lines.groupBy("line", "norm").agg(F.count("*").alias("n")), "distinct-lines")

    def within(a: F.Column, b: F.Column, share: float, least: int) -> F.Column:
        longest = F.greatest(F.length(a), F.length(b))
        few = F.greatest(F.lit(least), F.floor(longest * F.lit(round(share, 9)))).cast("int")
        return F.call_function("levenshtein", a, b, few) >= 0

    def near(x: F.Column, y: F.Column) -> F.Column:
        # Words come first: comparing long lines by characters takes thousands of times as long.
        few = 1 - similarity
        return within(x["words"], y["words"], few, 0) | (
            within(x["words"], y["words"], 2 * few, 1) & within(x["norm"], y["norm"], few, 0))

    # One character of some 55,000 stands for each word.
    codes = F.transform(F.split("norm", " "), lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(word), F.lit(0xD700)) + 0x100), 4, "0"))
    texts = distinct.select(F.col("line").alias("id"), F.length("norm").alias("size"), "norm",
                            F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE").alias("words"))
    groups = link_candidates(_buckets(_minhashes(distinct)), texts, similarity, near)
    placed = lines.select("doc", "place", "line").join(groups.withColumnRenamed("id", "line"), "line", "left").select(
        "doc", "place", F.coalesce("root", "line").alias("root"))
    kept = placed.groupBy("root").agg(F.min(F.struct("doc", "place")).alias("kept"), F.count("*").alias("n"))
    again = placed.join(kept.filter("n > 1"), "root").filter(F.struct("doc", "place") != F.col("kept"))
    return again.groupBy(F.col("doc").alias(key)).agg(F.sort_array(F.collect_list("place")).alias("places"))


def without_repeated_lines(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without repeated lines, and how many each lost (lines_removed).

    All rows and columns stay; a document may end up empty. Null texts stay null. A column
    already named lines_removed is replaced.
    """
    drops = repeated_lines(docs, similarity, key, text).withColumnsRenamed({key: "_key", "places": "_places"})
    joined = docs.drop("lines_removed").join(drops, F.col(key) == F.col("_key"), "left")
    rest = F.array_except(F.sequence(F.lit(0), F.size(F.split(text, "\n")) - 1), "_places")
    # As the argument of a function the lines are split once, not again for each line that stays.
    cut = F.transform(F.array(F.split(text, "\n")), lambda lines: F.array_join(
        F.transform(rest, lambda i: F.get(lines, i)), "\n"))[0]
    body = F.when(F.col("_places").isNull(), F.col(text)).otherwise(cut)
    kept = [body.alias(c) if c == text else F.col(c) for c in docs.columns if c != "lines_removed"]
    return joined.select(*kept, F.coalesce(F.array_size("_places"), F.lit(0)).alias("lines_removed"))
