"""Sorted runs of byte strings: front coding, and merging without comparing known prefixes again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the longest common prefix, of which `known` bytes are known to agree."""
    size = min(len(a), len(b))
    while known < size:
        x, y = a[known:known + 64], b[known:known + 64]
        if x != y:
            n = min(len(x), len(y))
            differ = int.from_bytes(x[:n], "big") ^ int.from_bytes(y[:n], "big")
            return known + n - (differ.bit_length() + 7) // 8
        known += 64
    return size


def pack_run(strings: list[bytes]) -> bytes:
    """A sorted run as shared prefix lengths and the rest of each string, compressed."""
    shared, rests, last = [], [], b""
    for s in strings:
        n = common_prefix(last, s)
        shared.append(n)
        rests.append(s[n:])
        last = s
    head = np.array([len(strings), *shared, *map(len, rests)], np.uint32).tobytes()
    return zstandard.ZstdCompressor(level=3).compress(head + b"".join(rests))


def unpack_run(data: bytes) -> Iterator[tuple[int, bytes]]:
    """(prefix shared with the string before, string) in order."""
    body = zstandard.ZstdDecompressor().decompress(data)
    n = int(np.frombuffer(body, np.uint32, 1)[0])
    sizes = np.frombuffer(body, np.uint32, 2 * n, 4).tolist()
    at, last = 4 + 8 * n, b""
    for shared, rest in zip(sizes[:n], sizes[n:]):
        last = last[:shared] + body[at:at + rest]
        at += rest
        yield shared, last


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int]]:
    """(prefix shared with the string before, string, run), over all runs in order.

    Each inner node of the tree keeps the loser of its match, with the prefix that it shares
    with the last string put out. Of two strings the one that shares more with that string
    comes first; only strings that share equally much are compared, from there on.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2

    def pull(run):
        shared, string = next(runs[run], (0, None)) if run < len(runs) else (0, None)
        return shared, string, run

    def match(a, b):
        """(winner, loser)"""
        if a[1] is None or b[1] is None:
            return (a, b) if b[1] is None else (b, a)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        n = common_prefix(a[1], b[1], a[0])
        first, second = (a, b) if (a[1][n:n + 1], a[2]) <= (b[1][n:n + 1], b[2]) else (b, a)
        return first, (n, second[1], second[2])

    losers, winners = [None] * leaves, [None] * leaves + [pull(i) for i in range(leaves)]
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = match(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while best[1] is not None:
        yield best
        node = (best[2] + leaves) // 2
        best = pull(best[2])
        while node:
            best, losers[node] = match(best, losers[node])
            node //= 2
