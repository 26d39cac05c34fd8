"""Removing long strings that occur more than once, by a distributed suffix sort.

Every string of `length` bytes is filed under one short substring of it, the one with the
least hash. Neighbouring strings mostly share it, so that a few suffixes stand for all
strings of a document. Suffixes under a substring that occurs once can't repeat and are
left out. The others are sorted where they are, and sent as front-coded runs; a loser tree
merges the runs and yields each suffix's longest match on the way. That settles nearly all
strings: equal suffixes repeat, and a string that reaches past the longest match doesn't.
What is left, around the ends of repeated passages, is counted by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.loser_tree import merge_runs, pack_run, unpack_run
from revlens.llm.rolling import Substrings
from revlens.llm.tables import written

_PLACE_BITS = 24
_PIECE = 1 << (_PLACE_BITS - 1)
_PARTITION_ENTRIES = 20_000
_RUN_BYTES = 64 << 20


def filed(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(hash, place, first, last): the substrings chosen, and the starts of the strings filed under each."""
    gram = length // 2
    span = length - gram + 1
    for begin in range(0, len(data) - length + 1, _PIECE):
        piece = data[begin:begin + _PIECE + length - 1]
        hashes = Substrings(piece).windows(gram)
        # The leftmost of equal hashes wins, as its place is the smaller.
        least = hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        reach = 1
        while reach * 2 <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if span > reach:
            least = np.minimum(least[:reach - span], least[span - reach:])
        place = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        last = np.append(first[1:], len(place)) - 1
        yield hashes[place[first]].view(np.int64), place[first] + begin, first + begin, last + begin


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _list_substrings(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(doc, h) for doc, text in zip(batch["doc"], batch["body"]) for h, *_ in filed(_bytes(text), length)]
            if found:
                yield pd.DataFrame({"gram": np.concatenate([h for _, h in found]),
                                    "doc": np.repeat([d for d, _ in found], [len(h) for _, h in found])})
    return run


def _sorted_runs(length: int, parts: int):
    """Front-coded runs of the suffixes filed under repeated substrings, one for each partition."""
    def pack(held):
        rows = []
        for part, entries in held.items():
            strings = sorted(entries)
            where = [entries[s] for s in strings]
            rows.append((part, pack_run(strings), np.array([len(w) for w in where], np.int32).tobytes(),
                         np.array([x for w in where for x in w], np.int64).tobytes()))
        return pd.DataFrame(rows, columns=["part", "run", "counts", "places"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = {}, 0
        for batch in batches:
            for doc, text, grams in zip(batch["doc"], batch["body"], batch["grams"]):
                data = _bytes(text)
                body, wanted = data.tobytes(), np.sort(grams)
                for h, place, first, last in filed(data, length):
                    at = np.minimum(np.searchsorted(wanted, h), len(wanted) - 1)
                    for i in np.flatnonzero(wanted[at] == h).tolist():
                        a, p, q = int(place[i]), int(first[i]), int(last[i])
                        # The suffix from the substring on, then what precedes it and how long that is.
                        entry = body[a:q + length] + body[p:a] + (q + length - a).to_bytes(4, "big")
                        held.setdefault(int(h[i]) % parts, {}).setdefault(entry, []).extend((doc, p, q))
                        size += len(entry) + 100
                if size > _RUN_BYTES:
                    yield pack(held)
                    held, size = {}, 0
        if held:
            yield pack(held)
    return run


def _merged(length: int):
    """Spans of starts that are settled as repeated, and hashes of the strings still open."""
    def resolve(runs: pd.DataFrame) -> pd.DataFrame:
        counts = [np.frombuffer(c, np.int32) // 3 for c in runs["counts"]]
        places = [np.frombuffer(p, np.int64).reshape(-1, 3) for p in runs["places"]]
        nth, offset = [0] * len(runs), [0] * len(runs)
        settled, opened = [], []

        def close(entry, before, after, where):
            """One distinct suffix, with the matches to its neighbours and all its places."""
            if len(where) > 1:
                settled.append(where)
            size = int.from_bytes(entry[-4:], "big")
            left = len(entry) - 4 - size
            longest = min(size, max(before, after))
            # Its strings start `left` bytes before the substring at most; those that end in the match are open.
            n = min(size + left - length, longest + left - length) + 1
            if n > 0:
                data = np.frombuffer(entry[size:-4] + entry[:size], np.uint8)[:n + length - 1]
                opened.append((Substrings(data).windows(length).view(np.int64), *(where[0, :2] if len(where) == 1 else (-1, -1))))

        last, shared_before, where = None, 0, None
        for shared, entry, run in merge_runs([unpack_run(r) for r in runs["run"]]):
            n = counts[run][nth[run]]
            mine = places[run][offset[run]:offset[run] + n]
            nth[run] += 1
            offset[run] += n
            if entry == last:
                where = np.concatenate((where, mine))
                continue
            if last is not None:
                close(last, shared_before, shared, where)
            last, shared_before, where = entry, shared, mine
        if last is not None:
            close(last, shared_before, 0, where)
        spans = np.concatenate(settled) if settled else np.zeros((0, 3), np.int64)
        sizes = [len(h) for h, *_ in opened]
        starts = [np.arange(p, p + n) if p >= 0 else np.full(n, -1) for (_, _, p), n in zip(opened, sizes)]
        return pd.DataFrame({
            "hash": np.concatenate([np.zeros(len(spans), np.int64), *(h for h, *_ in opened)]),
            "doc": np.concatenate([spans[:, 0], np.repeat(np.array([d for _, d, _ in opened], np.int64), sizes)]),
            "first": np.concatenate([spans[:, 1], *starts]), "last": np.concatenate([spans[:, 2], *starts]),
            "open": np.arange(len(spans) + sum(sizes)) >= len(spans)})
    return resolve


def repeated_starts(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc, spans): the spans (first, last) of places in each document (doc, body) where a repeated string starts."""
    listed = written(docs.mapInPandas(_list_substrings(length), "gram long, doc long"), "substrings")
    often = listed.groupBy("gram").count().filter("count > 1")
    wanted = written(listed.join(often, "gram").groupBy("doc").agg(F.collect_set("gram").alias("grams")), "repeated-substrings")
    parts = ceil((wanted.agg(F.sum(F.size("grams"))).first()[0] or 1) / _PARTITION_ENTRIES)
    runs = docs.join(wanted, "doc").select("doc", "body", "grams").mapInPandas(
        _sorted_runs(length, parts), "part int, run binary, counts binary, places binary")
    merged = written(runs.groupBy("part").applyInPandas(
        _merged(length), "hash long, doc long, first long, last long, open boolean"), "merged-suffixes")
    unsure = merged.filter("open")
    again = unsure.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    found = merged.filter("NOT open").unionByName(unsure.filter("doc >= 0 AND first >= 0").join(again, "hash", "left_semi"))
    return found.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept, kept_sha256) for every document.

    Every byte is removed that a string of `length` bytes covers which also starts anywhere
    else in the table, in the same document too; overlaps count. Matches never cross
    documents, and all strings are judged on the input. `kept` holds the remaining bytes. A
    null text has no bytes. Keys must be unique whole numbers of 0 or more.
    """
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for body, first, last in zip(texts, firsts, lasts):
            data = _bytes(body)
            edges = np.zeros(len(data) + 1, np.int64)
            if first is not None:
                np.add.at(edges, np.asarray(first), 1)
                np.add.at(edges, np.asarray(last) + length, -1)
            gone = edges.cumsum()[:-1] > 0
            kept = data[~gone].tobytes()
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), runs, kept, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    bodies = docs.select(F.col(key).alias("doc"), F.col(text).alias("body"))
    spans = written(repeated_starts(bodies.filter(F.octet_length("body") >= length), length), "repeated-starts")
    joined = bodies.join(spans, "doc", "left")
    return joined.select(F.col("doc").alias(key), cut("body", "spans.first", "spans.last").alias("cut")).select(key, "cut.*")
