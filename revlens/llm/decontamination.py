"""Finding benchmark items in documents, also with a few edits.

An item with a budget of k edits is cut into k + 1 pieces. If a document holds the item
within the budget, at least one piece is there unchanged. Such hits are looked up by
hash, and each is verified by bit-parallel edit distance around the place where the whole
item would be.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.edit_distance import best_match
from revlens.llm.rolling import Substrings

_FLAT = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_FILTER_BITS = 22


def flattened(text: str | None) -> np.ndarray:
    """Lower-case UTF-8 bytes, with each run of ASCII punctuation and white space as one space."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace").translate(_FLAT), np.uint8)
    keep = data != 32
    keep[1:] |= data[:-1] != 32
    return data[keep]


class Items:
    """The pieces of a block of benchmark items, indexed by the hash of their first bytes."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items, pieces = [], []
        for name, text in items:
            flat = flattened(text).tobytes().strip()
            if not flat:
                continue
            budget = int(len(flat) * error_rate)
            cuts = np.linspace(0, len(flat), budget + 2).astype(int)
            pieces += [(len(self.items), a, b - a) for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
            self.items.append((name, flat, budget))
        # One index for each power of two, so that a short piece doesn't shorten what the others are looked up by.
        self.indexes: dict[int, tuple[dict[int, list[tuple[int, int, int]]], np.ndarray]] = {}
        for item, start, length in pieces:
            size = 1 << length.bit_length() - 1
            index, maybe = self.indexes.setdefault(size, ({}, np.zeros(1 << _FILTER_BITS, bool)))
            piece = np.frombuffer(self.items[item][1][start:start + size], np.uint8)
            found = int(Substrings(piece).windows(size)[0])
            index.setdefault(found, []).append((item, start, length))
            maybe[found >> 64 - _FILTER_BITS] = True

    def found(self, text: str | None) -> dict[int, int]:
        """The items that the whole text holds, each with its least number of edits."""
        data = flattened(text)
        parts, body, out, tried = Substrings(data), data.tobytes(), {}, set()
        for size, (index, maybe) in self.indexes.items():
            hashes = parts.windows(size)
            for at in np.flatnonzero(maybe[hashes >> np.uint64(64 - _FILTER_BITS)]).tolist():
                for item, start, length in index.get(int(hashes[at]), ()):
                    name, flat, budget = self.items[item]
                    begin = at - start
                    if out.get(name) == 0 or (item, begin) in tried or body[at:at + length] != flat[start:start + length]:
                        continue
                    tried.add((item, begin))
                    if not budget:
                        if {body[begin - 1:begin], body[begin + length:begin + length + 1]} <= {b"", b" "}:
                            out[name] = 0
                        continue
                    around = body[max(0, begin - budget):begin + len(flat) + budget]
                    edits = 0 if flat in around else best_match(flat, around)[0]
                    if edits <= budget:
                        out[name] = min(edits, out.get(name, edits))
        return out


def _blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in benchmark.select(item, text).filter(F.col(text).isNotNull()).distinct().toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, key: str = "doc_id",
               text: str = "text", item: str = "item_id", item_text: str = "text",
               block_bytes: int = 4_000_000) -> DataFrame:
    """(key, item, edits) for every benchmark item that a document holds.

    An item counts as held if at most `error_rate` of its characters must change; case,
    punctuation and spacing don't count. Items too short for a single edit must be there as
    whole words. Null items and those without letters or digits are never held. The benchmark is the stated query set:
    it is compared in blocks of `block_bytes`, each sent to all tasks and needing one pass
    over the documents. A null text holds nothing; an empty table gives an empty result.
    """
    def search(block):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            items = Items(block, error_rate)
            for batch in batches:
                yield pd.DataFrame([(doc, name, edits) for doc, body in zip(batch["doc"], batch["body"])
                                    for name, edits in items.found(body).items()], columns=["doc", "item", "edits"])
        return run

    rows = docs.select(F.col(key).alias("doc"), F.col(text).alias("body")).filter("body IS NOT NULL")
    schema = "doc long, item long, edits int"
    parts = [rows.mapInPandas(search(b), schema) for b in _blocks(benchmark, item, item_text, block_bytes)]
    found = reduce(DataFrame.unionByName, parts, docs.sparkSession.createDataFrame([], schema))
    return found.withColumnsRenamed({"doc": key, "item": item})


def without_items(docs: DataFrame, found: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns. Rows without a key stay."""
    return docs.join(found.select(key), key, "left_anti")
