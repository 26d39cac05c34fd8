"""Bit-parallel edit distance: one column of the distance table per machine operation.

Python's integers hold a column of any height, so the same few operations serve patterns
of any length.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence


def _masks(pattern: Sequence[Hashable]) -> dict[Hashable, int]:
    """For each symbol, the places where the pattern has it, as bits."""
    places: dict[Hashable, list[int]] = {}
    for i, symbol in enumerate(pattern):
        places.setdefault(symbol, []).append(i)
    if len(places) * 8 > len(pattern):
        return {s: sum(1 << i for i in at) for s, at in places.items()}
    masks = {}
    for symbol, at in places.items():
        bits = bytearray(len(pattern) // 8 + 1)
        for i in at:
            bits[i >> 3] |= 1 << (i & 7)
        masks[symbol] = int.from_bytes(bits, "little")
    return masks


def best_match(pattern: Sequence[Hashable], text: Sequence[Hashable]) -> tuple[int, int]:
    """(distance, end) of the substring of `text` nearest to `pattern`, the first of equal ones."""
    m = len(pattern)
    masks, full, last = _masks(pattern), (1 << m) - 1, 1 << (m - 1)
    up, down, score = full, 0, m
    best, end = m, 0
    for j, symbol in enumerate(text, 1):
        eq = masks.get(symbol, 0)
        x = eq | down
        diagonal = (((eq & up) + up) ^ up) | x
        rise = down | ~(diagonal | up) & full
        fall = up & diagonal
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
            if score < best:
                best, end = score, j
        rise, fall = rise << 1, fall << 1
        up = (fall | ~(diagonal | rise)) & full
        down = rise & diagonal & full
    return best, end


def within(a: Sequence[Hashable], b: Sequence[Hashable], limit: int) -> int | None:
    """The edit distance of a and b, or None if it is over `limit`.

    Only the band of the table within `limit` of its diagonal is computed: its bits move
    down the pattern by one place with every symbol of the other text.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > limit:
        return None
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    a, b = a[start:], b[start:]
    same = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), len(b))
    a, b = a[:len(a) - same], b[:len(b) - same]
    if not b:
        return len(a)
    m = len(a)
    limit = min(limit, m)
    width = 2 * limit + 1
    full, top = (1 << width) - 1, 1 << (width - 1)
    masks = _masks(a)
    # Bit i of column j stands for row j - limit + i of the table.
    up, down = full & ~((1 << limit) - 1), 0
    score = limit  # of the band's lowest row, later of the table's last row
    for j, symbol in enumerate(b, 1):
        eq, by = masks.get(symbol, 0), j - limit - 1
        eq = (eq >> by if by >= 0 else eq << -by) & full
        diagonal = ((((eq & up) + up) ^ up) | eq | down) & full
        rise = (down | ~(diagonal | up)) & full
        fall = diagonal & up
        if j + limit <= m:
            score += not diagonal & top
        else:
            row = 1 << (m - j + limit)
            score += bool(rise & row) - bool(fall & row)
        half = diagonal >> 1
        up = (fall | ~(half | rise)) & full
        down = half & rise
    return score if score <= limit else None
