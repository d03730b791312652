"""Spans of text that overlap others."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable
from itertools import accumulate


def overlap_test(spans: Iterable[tuple[str, int, int]]) -> Callable[[int, int], bool]:
    """Whether a stretch (start, end) overlaps any of the spans, in logarithmic time."""
    ordered = sorted((start, end) for _, start, end in spans)
    starts = [start for start, _ in ordered]
    furthest = list(accumulate((end for _, end in ordered), max))

    def overlaps(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and furthest[before - 1] > start

    return overlaps
