"""Collinear chaining and alignment of the matches between two sequences of words."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

EDIT_PENALTY = 3
"""Penalty per edit. An alignment otherwise scores one point per aligned word."""

SCORE_DROP = 24
"""X-drop threshold: extension stops once the score falls more than this below the best score."""


class Match(NamedTuple):
    """An exact match of ``length`` words at ``start`` in a document and ``source_start`` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def stop(self) -> int:
        return self.start + self.length

    @property
    def source_stop(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """Two aligned word spans and the number of word edits used to transform one into the other."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    edits: int


class PrefixMaximum:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, min_value: tuple):
        self._least = min_value
        self._nodes = [min_value] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        node = index + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], value)
            node += node & -node

    def among_first(self, prefix_length: int) -> tuple:
        best = self._least
        while prefix_length:
            best = max(best, self._nodes[prefix_length])
            prefix_length &= prefix_length - 1
        return best


def chain(matches: Sequence[Match], gap_cost: float) -> list[list[Match]]:
    """Partition matches into collinear chains, with the highest-scoring chain first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either sequence.
    The gap cost decomposes into one term per match, so a single sweep over the document, with a
    Fenwick tree over source positions, finds each match's best predecessor in logarithmic time.
    """
    if len(matches) == 1:
        return [list(matches)]
    matches = sorted(matches)
    source_stops = sorted({match.source_stop for match in matches})
    score_tree = PrefixMaximum(len(source_stops), (float("-inf"), -1))
    pending = sorted(range(len(matches)), key=lambda i: -matches[i].stop)
    scores, predecessors = [], []
    for match in matches:
        while (candidate := matches[pending[-1]]).stop <= match.start:
            i = pending.pop()
            adjusted_score = scores[i] + gap_cost * (
                candidate.stop + candidate.source_stop
            )
            score_tree.offer(
                bisect_left(source_stops, candidate.source_stop), (adjusted_score, i)
            )
        adjusted_score, best_index = score_tree.among_first(
            bisect_right(source_stops, match.source_start)
        )
        gain = adjusted_score - gap_cost * (match.start + match.source_start)
        scores.append(match.length + max(gain, 0))
        predecessors.append(best_index if gain > 0 else None)

    chains, unused = [], set(range(len(matches)))
    for match_index in sorted(unused, key=lambda i: -scores[i]):
        reversed_chain = []
        while match_index in unused:
            unused.remove(match_index)
            reversed_chain.append(matches[match_index])
            match_index = predecessors[match_index]
        if reversed_chain:
            chains.append(reversed_chain[::-1])
    return chains


def align(
    words: list[int], source: list[int], matches: Sequence[Match]
) -> Iterator[Alignment]:
    """Align the gaps in a chain and extend its ends, splitting the chain at gaps too dissimilar to bridge."""
    stop = source_stop = 0
    is_bridged = False
    for match, next_match in zip(
        matches, [*matches[1:], Match(len(words), len(source), 0)], strict=True
    ):
        if not is_bridged:
            left_context = (
                words[stop : match.start][::-1],
                source[source_stop : match.source_start][::-1],
            )
            left_length, source_left_length, edits = _extend_alignment(
                *left_context, bridging=False
            )
            start = match.start - left_length
            source_start = match.source_start - source_left_length
        gap = (
            words[match.stop : next_match.start],
            source[match.source_stop : next_match.source_start],
        )
        right_length, source_right_length, gap_edits = _extend_alignment(
            *gap, bridging=next_match.length > 0
        )
        stop = match.stop + right_length
        source_stop = match.source_stop + source_right_length
        edits = edits + gap_edits
        is_bridged = next_match.length > 0 and (stop, source_stop) == next_match[:2]
        if not is_bridged:
            yield Alignment(start, stop, source_start, source_stop, edits)


def find_accepted_alignments(
    words: list[int], source: list[int], matches: Sequence[Match], predicate: Callable
) -> Iterator[Alignment]:
    """For each starting match, yield the longest match-to-match alignment satisfying ``predicate(length, edits)``."""
    gaps = (
        (words[a.stop : b.start], source[a.source_stop : b.source_start])
        for a, b in pairwise(matches)
    )
    edits = np.cumsum([0, *(_extend_alignment(*gap, bridging=True)[2] for gap in gaps)])
    starts, source_starts, lengths = np.array(
        [_expand_exact_match(words, source, match) for match in matches]
    ).T
    stops = starts + lengths
    source_stops = source_starts + lengths
    for first, (start, source_start) in enumerate(
        zip(starts, source_starts, strict=True)
    ):
        span_lengths = np.minimum(
            stops[first:] - start, source_stops[first:] - source_start
        )
        if len(
            end_indices := first
            + np.flatnonzero(predicate(span_lengths, edits[first:] - edits[first]))
        ):
            last = end_indices[stops[end_indices].argmax()]
            fields = (
                start,
                stops[last],
                source_start,
                source_stops[last],
                edits[last] - edits[first],
            )
            yield Alignment(*map(int, fields))


def _expand_exact_match(words: list[int], source: list[int], match: Match) -> Match:
    """Extend a match in both directions to a maximal exact match."""
    start = match.start
    diagonal = match.source_start - match.start
    while (
        start > max(0, -diagonal) and words[start - 1] == source[start - 1 + diagonal]
    ):
        start -= 1
    return Match(
        start,
        start + diagonal,
        _find_next_mismatch(words, source, match.stop, diagonal) - start,
    )


def _extend_alignment(
    words: list[int], source: list[int], bridging: bool
) -> tuple[int, int, int]:
    """Align the prefixes of two sequences and return both aligned lengths and the edit count.

    Tracks the furthest-reaching point on each diagonal for 0, 1, 2, ... edits (Ukkonen, 1985). The alignment
    ends at the best-scoring point, or at the end of both sequences if ``bridging`` is set and it reaches them.
    """
    position = _find_next_mismatch(words, source, 0, 0)
    last_diagonal = len(source) - len(words)
    wavefront = {0: position}
    best = (position, position, 0)
    best_score = position
    for edits in count():
        if wavefront.get(last_diagonal) == len(words):
            return (len(words), len(source), edits) if bridging else best
        penalty = EDIT_PENALTY * (edits + 1)
        previous = wavefront
        wavefront = {}
        for diagonal in range(
            max(min(previous) - 1, -len(words)), min(max(previous) + 1, len(source)) + 1
        ):
            candidates = (
                previous.get(diagonal, -2) + 1,
                previous.get(diagonal + 1, -2) + 1,
                previous.get(diagonal - 1, -1),
            )
            position = min(max(candidates), len(words), len(source) - diagonal)
            if position < max(0, -diagonal):
                continue
            position = _find_next_mismatch(words, source, position, diagonal)
            score = position + min(diagonal, 0) - penalty
            if score > best_score:
                best = (position, position + diagonal, edits + 1)
                best_score = score
            if score >= best_score - SCORE_DROP:
                wavefront[diagonal] = position
        if not wavefront:
            return best


def _find_next_mismatch(
    words: list[int], source: list[int], position: int, diagonal: int
) -> int:
    """Return the first index at or after ``position`` where the sequences differ along ``diagonal`` or one ends."""
    limit = min(len(words), len(source) - diagonal)
    while position < limit and words[position] == source[position + diagonal]:
        position += 1
    return position
