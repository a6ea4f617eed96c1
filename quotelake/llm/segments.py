"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive index range from ``first`` to ``last``, with the cumulative scores before and after it."""

    first: int
    last: int
    before: float
    after: float
    lower: int


def find_maximal_segments(
    cumulative_scores: Iterable[tuple[float, float]],
) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those to its left and right, ordered by position.

    Only positive-scoring items can start or end a segment, so the input covers only those, each as the cumulative
    score of the full sequence before and after the item. ``lower`` is a back-pointer to the nearest earlier segment
    with a lower starting score, which lets the search skip the segments in between.
    """
    segments: list[Segment] = []
    for last, (before, after) in enumerate(cumulative_scores):
        first, lower = last, len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].before >= before:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].after >= after:
                break
            to_merge = segments[lower]
            del segments[lower:]
            first = to_merge.first
            before = to_merge.before
            lower = to_merge.lower
        segments.append(Segment(first, last, before, after, lower))
    return segments
