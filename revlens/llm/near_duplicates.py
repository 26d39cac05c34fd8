"""Near-duplicate documents by order MinHash.

A document's pairs of neighbouring words are labelled with their occurrence, so that repeats
differ. Each of several sketches takes the few pairs with the smallest hashes and keeps them
in the order of the text. Two documents agree in a sketch with a likelihood that falls with
their edit distance, not just with the pairs they lack. Documents that share a sketch are
aligned word by word within a band.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from math import floor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.edit_distance import within
from revlens.llm.linking import link_candidates
from revlens.llm.rolling import Substrings, scramble
from revlens.llm.tables import written

SKETCHES = 80
# (words of a shingle, shingles picked for a sketch, words of the longest text that gets such sketches).
# A fifth of the words may change, scattered over the text. That leaves hardly a run of five words, but 0.64 of the
# pairs: 0.98 of such documents then agree in at least one sketch. Texts of up to 30 words have too few pairs for that.
_KINDS = ((2, 4, None), (2, 2, 30))
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, SKETCHES, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
_UPPER = np.uint64(0xFFFFFFFF00000000)
_PIECE = 1 << 13  # shingles hashed at a time, to bound memory
_READ_WORDS = 1 << 18  # remembered while texts are compared
_WORDS = re.compile(r"[^\W_]+")


def words(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def sketches(tokens: list[str]) -> np.ndarray:
    """One hash for each sketch, more for short texts; a text without words has no sketch."""
    if not tokens:
        return np.zeros(0, np.int64)
    data = np.frombuffer(" ".join(tokens).encode("utf-8", "replace") + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    text = Substrings(data)
    return np.concatenate([_drawn(_shingles(text, starts, ends, size), picked)
                           for size, picked, longest in _KINDS if longest is None or len(tokens) <= longest])


def _shingles(text: Substrings, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of `size` words, in the order of the text; a shorter text is one run."""
    last = ends[size - 1:] if len(ends) >= size else ends[-1:]
    grams = text.between(starts[:len(last)], last)
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    fresh = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    if not fresh.all():  # the n-th occurrence of a shingle counts as a shingle of its own
        at = np.arange(len(grams))
        occurrence = at - np.maximum.accumulate(np.where(fresh, at, 0))
        later = scramble(ranked + occurrence.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019))
        grams[order] = np.where(occurrence > 0, later, ranked)  # first ones match those of texts without repeats
    return grams


def _drawn(grams: np.ndarray, picked: int) -> np.ndarray:
    """For each sketch, one hash of the `picked` shingles that come first in its order."""
    least = np.zeros((SKETCHES, 0), np.uint64)  # upper half: hash, lower half: place in the text
    for start in range(0, len(grams), _PIECE):
        piece = grams[start:start + _PIECE]
        places = np.arange(start, start + len(piece), dtype=np.uint64)
        least = np.hstack((least, piece * _FACTORS & _UPPER | places))
        if least.shape[1] > picked:
            least = np.partition(least, picked - 1, 1)[:, :picked]
    places = np.sort(least & ~_UPPER, 1).astype(np.int64)
    out = np.arange(SKETCHES, dtype=np.uint64)
    for column in grams[places].T:  # in the order of the text
        out = scramble(out * np.uint64(0x9FB21C651E98DF25) + column)
    return out.view(np.int64)


def _sketched(text: str) -> F.Column:
    @F.pandas_udf("words int, copy binary, sketches array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for body in texts:
            tokens = words(body)
            copy = hashlib.blake2b(" ".join(tokens).encode("utf-8", "replace"), digest_size=16).digest()
            rows.append((len(tokens), copy, sketches(tokens)))
        return pd.DataFrame(rows, columns=["words", "copy", "sketches"])
    return sketch(text)


class _Read:
    """Texts as words, and as a set in which the n-th occurrence of a word is an element of its own."""

    def __init__(self):
        self.seen: dict[str, tuple[list[str], set]] = {}
        self.size = 0

    def __call__(self, text: str) -> tuple[list[str], set]:
        found = self.seen.get(text)
        if found is None:
            tokens, times = words(text), Counter()
            bag = set()
            for word in tokens:
                times[word] += 1
                bag.add(word if times[word] == 1 else (word, times[word]))
            if self.size > _READ_WORDS:
                self.seen.clear()
                self.size = 0
            found = self.seen[text] = tokens, bag
            self.size += len(tokens)
        return found


def _aligned(similarity: float):
    @F.pandas_udf("boolean")
    def near(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        read = _Read()
        for left, right in batches:
            out = []
            for a, b in zip(left, right):
                (x, in_x), (y, in_y) = read(a), read(b)
                longest = max(len(x), len(y))
                limit = floor((1 - similarity) * longest + 1e-9)
                # Every word without a partner costs an edit, wherever it stands.
                out.append(longest - len(in_x & in_y) <= limit and within(x, y, limit) is not None)
            yield pd.Series(out, dtype=bool)
    return near


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, group_id) for every document; group_id is the smallest key of its group.

    Two documents are near duplicates if at most 1 - `similarity` of the longer one's words
    must change to get the other; groups join all that are connected. Case and punctuation
    don't count. Copies are grouped first and take part once. A text that is null or has no
    words is alone in its group. Keys must be whole numbers; rows with a null key are left
    out, and rows that repeat a key count as one document for each different text.
    """
    docs = docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    table = written(docs.select("id", _sketched("text").alias("s")).select("id", "s.*"), "sketches")
    firsts = written(table.filter("words > 0").groupBy("copy").agg(
        F.min("id").alias("id"), F.first("words").alias("words"), F.first("sketches").alias("sketches")), "distinct-texts")
    members = firsts.select(F.posexplode("sketches").alias("n", "hash"), "id").select(
        F.xxhash64("n", "hash").alias("bucket"), "id")

    aligned = _aligned(similarity)

    # Of rows that repeat a key, any text serves to compare it.
    texts = docs.join(firsts.select("id", F.col("words").alias("size")), "id")
    groups = link_candidates(members, texts, similarity, lambda x, y: aligned(x["text"], y["text"]))
    of_copy = (firsts.select("copy", F.col("id").alias("first")).join(groups, F.col("first") == F.col("id"), "left")
               .select("copy", F.coalesce("root", "first").alias("root")))
    out = table.join(of_copy, (table["copy"] == of_copy["copy"]) & (table["words"] > 0), "left")
    return out.groupBy(F.col("id").alias(key)).agg(F.coalesce(F.min("root"), F.min("id")).alias("group_id"))


def first_of_each_group(docs: DataFrame, groups: DataFrame, key: str = "doc_id") -> DataFrame:
    """Only the document with the smallest key of each group, with all its columns. Rows without a key stay."""
    return docs.join(groups.filter(F.col(key) != F.col("group_id")).select(key), key, "left_anti")
