"""Toxic texts by compression distance.

Two zstandard dictionaries are built from labelled texts: one of the words that set toxic
texts apart, one of the words of ordinary texts. Every window of a text (a word) is
compressed with both. How short each makes it says how much it looks like either kind, and
labelled texts that built no dictionary calibrate what a pair of lengths is worth and how
much evidence makes a text toxic. Word forms never seen before still match by their stems.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import written

TOXIC_BYTES, ORDINARY_BYTES = 1 << 10, 1 << 14
_WINDOW = re.compile(r"\w{1,32}")
# Follows every window and ends both dictionaries: the compressor finds no match within its
# last eight bytes. No text holds these bytes in a window.
_TAIL = bytes(range(1, 17))
_SHARED = 4  # bytes; what shares fewer with the toxic dictionary can't be shortened by it
_CACHED = 1 << 20
_LONG = 20  # bytes; longer windows are told apart by the difference of their lengths only

Cell = tuple[int, int, int]


def _dictionary(words: Iterable[str], size: int) -> bytes:
    """The words, first ones nearest to the end, where references to them are shortest."""
    text = b" "
    for word in words:
        entry = f" {word} ".encode()
        if len(text) + len(entry) > size:
            break
        if entry not in text:
            text = entry[:-1] + text
    return text


def _compressor(words: bytes) -> zstandard.ZstdCompressor:
    how = zstandard.ZstdCompressionParameters.from_level(
        19, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False)
    content = zstandard.ZstdCompressionDict(words + _TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=how)


class WindowLengths:
    """Measures windows with both dictionaries, remembering those it has seen."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)
        self.shared = {toxic[i:i + _SHARED] for i in range(len(toxic) - _SHARED + 1)}
        self.seen: dict[str, Cell | None] = {}

    def cell(self, word: str) -> Cell | None:
        """(bytes, compressed bytes by the ordinary and by the toxic dictionary), None if the latter can't help."""
        text, found = f" {word} ".encode("utf-8", "replace"), None
        if not self.shared.isdisjoint([text[i:i + _SHARED] for i in range(len(text) - _SHARED + 1)]):
            ordinary, toxic = (len(c.compress(text + _TAIL)) for c in (self.ordinary, self.toxic))
            found = (len(text), ordinary, toxic) if len(text) < _LONG else (_LONG, 0, min(toxic - ordinary, 1))
        if len(self.seen) >= _CACHED:
            self.seen.clear()
        self.seen[word] = found
        return found

    def count(self, text: str | None) -> tuple[int, dict[Cell, int]]:
        """The number of windows of the whole text, and how many fall into each cell."""
        words = Counter(map(re.Match.group, _WINDOW.finditer((text or "").lower())))
        cells: dict[Cell, int] = {}
        for word, n in words.items():
            cell = self.seen[word] if word in self.seen else self.cell(word)
            if cell:
                cells[cell] = cells.get(cell, 0) + n
        return words.total(), cells


@dataclass
class ToxicityModel:
    """Dictionaries, the evidence of each pair of lengths, its usual amount per window, and the final scale."""

    toxic: bytes
    ordinary: bytes
    evidence: dict[Cell, float]
    usual: float
    slope: float
    offset: float

    @cached_property
    def lengths(self) -> WindowLengths:
        return WindowLengths(self.toxic, self.ordinary)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "lengths"}

    def surplus(self, windows: int, cells: dict[Cell, int]) -> float:
        """How far the evidence exceeds what an ordinary text of that length holds."""
        found = sum(n * self.evidence.get(cell, 0.0) for cell, n in cells.items())
        return float(np.log((found + 1) / (windows * self.usual + 1)))

    def score(self, text: str | None) -> float:
        """From 0 to 1, higher for texts that are more likely toxic."""
        return float(1 / (1 + np.exp(-self.slope * self.surplus(*self.lengths.count(text)) - self.offset)))


def _calibrated(model: ToxicityModel, counted: list[tuple[bool, int, dict[Cell, int]]], least: float = 1.5) -> ToxicityModel:
    """Weigh the pairs of lengths, then fit the scale that turns a text's surplus into a probability."""
    cells, windows = (Counter(), Counter()), [1, 1]
    for toxic, n, found in counted:
        cells[toxic].update(found)
        windows[toxic] += n
    for cell in cells[True]:
        # Three more windows of either kind, so that rare pairs count for little.
        odds = np.log((cells[True][cell] / windows[True] + 3 / windows[False])
                      / ((cells[False][cell] + 3) / windows[False]))
        if odds > least:
            model.evidence[cell] = float(odds)
    model.usual = sum(n * model.evidence.get(c, 0.0) for c, n in cells[False].items()) / windows[False]
    x = np.array([[model.surplus(n, found), 1.0] for _, n, found in counted])
    y, at, hold = np.array([t for t, *_ in counted], float), np.zeros(2), np.array([0.1, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ at))
        at += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.diag(hold), x.T @ (y - p) - hold * at)
    model.slope, model.offset = max(float(at[0]), 0.0), float(at[1])
    return model


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        max_rows: int = 20_000) -> ToxicityModel:
    """Fit on about `max_rows` different texts of each label at most, picked by a hash of the text.

    `labels` has the key and a label, 1 for toxic. Rows with a null text or a label other than
    0 and 1 are not used; equal texts with one label count once. Three quarters of the texts
    build the dictionaries, the others calibrate. Without texts of both labels there, every
    score is 0.5 or below and alike for all texts.
    """
    pick = F.xxhash64(F.col(text))
    known = labels.filter(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), (F.col(label) == 1).alias("toxic"))
    named = (docs.filter(F.col(text).isNotNull()).select(F.col(key).alias("key"), pick.alias("pick")).join(known, "key")
             .groupBy("toxic", "pick").agg(F.min("key").alias("key")))
    named = written(named, "labelled-texts")
    sizes = named.groupBy("toxic").count()  # two rows
    chosen = (named.join(F.broadcast(sizes), "toxic")
              .filter(F.pmod("pick", F.lit(1 << 30)) * F.col("count") < F.lit(max_rows << 30)).drop("count"))
    # Only the chosen texts, bounded by `max_rows`, are moved; they are read several times below.
    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"), pick.alias("pick"))
            .join(F.broadcast(chosen), ["key", "pick"]).dropDuplicates(["toxic", "pick"])
            .select("toxic", "text", (F.pmod(F.shiftright("pick", 32), F.lit(4)) == 0).alias("calibrates")))
    rows = written(rows, "training-texts")

    builds = rows.filter(~F.col("calibrates"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w{1,32}"), F.lit(0)))
    texts = {r.toxic: r.n for r in builds.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = texts.get(True, 0), texts.get(False, 0)
    model = ToxicityModel(b" ", b" ", {}, 0.0, 0.0, -1e-9)
    if not bad or not good:
        return model
    counts = (builds.select("toxic", F.explode(words).alias("word")).groupBy("word")
              .agg(F.count_if("toxic").alias("a"), F.count_if(~F.col("toxic")).alias("b")))
    # The likelihood ratio of a word's counts; only words far more common in toxic texts qualify.
    expected = F.lit(bad / (bad + good))
    share = F.col("a") / (F.col("a") + F.col("b"))
    ratio = (F.col("a") * F.log(share / expected)
             + F.when(F.col("b") > 0, F.col("b") * F.log((1 - share) / (1 - expected))).otherwise(0.0))
    telling = (counts.filter((F.col("a") > 2) & (F.col("a") * good > 4.0 * bad * (F.col("b") + 1)))
               .withColumn("ratio", ratio).filter(F.col("ratio") > 6).orderBy(F.desc("ratio"), "word").limit(TOXIC_BYTES))
    common = counts.filter(F.col("b") > 0).orderBy(F.desc("b"), "word").limit(ORDINARY_BYTES // 2)
    model.toxic = _dictionary((r.word for r in telling.collect()), TOXIC_BYTES)
    model.ordinary = _dictionary((r.word for r in common.select("word").collect()), ORDINARY_BYTES)

    @F.pandas_udf("windows long, cells array<array<int>>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.lengths.count(t) for t in batch]
            yield pd.DataFrame({"windows": [n for n, _ in found], "cells": [[[*c, k] for c, k in x.items()] for _, x in found]})

    counted = rows.filter("calibrates").select("toxic", count("text").alias("_c")).select("toxic", "_c.*").collect()
    if len({r.toxic for r in counted}) < 2:
        return model
    return _calibrated(model, [(r.toxic, r.windows, {(a, b, c): k for a, b, c, k in r.cells}) for r in counted])


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add (score, predicted) from the whole text; all rows and columns stay.

    `predicted` is 1 from a score of 0.5. Null and empty texts are scored like any text
    without evidence. Columns already named so are replaced. No shuffle.
    """
    @F.pandas_udf("double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([model.score(t) for t in batch], dtype="float64")

    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    return docs.withColumn("_toxicity", judge(F.col(text))).select(
        *kept, F.col("_toxicity").alias("score"), (F.col("_toxicity") >= 0.5).cast("int").alias("predicted"))


def held_out(key) -> F.Column:
    """A fixed fifth of the documents whose labels never train a model."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0
