"""Vectorized seed-and-extend alignment: check whether a seed shared by two texts extends to a matching passage.

A seed's *context window* is a row of word codes centred on the seed. A *side* is the left or right
part of the window, read outwards from the seed, with one column per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import TYPE_CHECKING

import numpy as np

from cardvigil.llm.chaining import EDIT_PENALTY, Alignment

if TYPE_CHECKING:
    from cardvigil.llm.passages import PassageSettings

_WORD_CLASSES = 4096
_PAIRS_PER_BATCH = 1 << 15


class Aligner:
    """Extends seeds to matching passages. Always finds a match if one of at most ``2 * min_words`` words exists."""

    def __init__(self, settings: PassageSettings, seed_words: int):
        self.settings = settings
        self.seed_words = seed_words
        self.reach = 2 * settings.min_words - seed_words
        self._band = band = int(settings.edit_rate * 2 * settings.min_words)
        self._never = np.min_scalar_type(2 * self.reach + 3).type(self.reach + 1)

        # Index the cells of the banded edit distance matrix by antidiagonal (total words consumed from both texts).
        self._sweeps, cells = [], {(0, 0): 0}
        for antidiag in range(2, 2 * self.reach + 1):
            width = min(band, antidiag - 2, 2 * self.reach - antidiag)
            if (width := width - (antidiag - width) % 2) >= 0:
                self._sweeps.append((antidiag, width, len(cells)))
                for diagonal in range(-width, width + 1, 2):
                    cells[(antidiag - diagonal) // 2, (antidiag + diagonal) // 2] = len(
                        cells
                    )
        self._used, self._source_used = np.array(list(cells)).T
        self._next = np.array([cells.get((i + 1, j + 1), -1) for i, j in cells])

    def share_enough_words(
        self, targets: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        """Prefilter all target-source pairs with a cheap lower bound that has no false negatives.

        Each word missing from the source costs an edit, and a word found only further from the seed costs
        the edits needed to reach it.
        """
        window_size = 2 * self.reach + self.seed_words
        edit_cost = int(min(1 / self.settings.edit_rate + 1e-6, window_size + 1))
        dtype = np.min_scalar_type(-4 * (edit_cost + 1) * window_size)
        columns = np.arange(len(sources))
        nearest_costs = np.full(
            (2, _WORD_CLASSES, len(sources)), edit_cost * window_size, dtype
        )
        for table, side in zip(
            nearest_costs, self._sides(sources % _WORD_CLASSES), strict=True
        ):
            for length in range(self.reach, 0, -1):
                table[side[length - 1], columns] = edit_cost * length

        def check_batch(batch: np.ndarray) -> np.ndarray:
            left, right = map(
                partial(self._least_debts, edit_cost), nearest_costs, self._sides(batch)
            )
            return np.add(left, right[::-1], out=left).min(axis=0) <= self.seed_words

        batches = np.array_split(
            targets % _WORD_CLASSES, len(targets) * len(sources) // _PAIRS_PER_BATCH + 1
        )
        return np.vstack([check_batch(batch) for batch in batches])

    def passages(
        self,
        targets: np.ndarray,
        sources: np.ndarray,
        row_filter: Callable[[int], bool],
    ) -> Iterator[tuple[int, Alignment]]:
        """Yield the index and best alignment, relative to the seed, of each matching row that passes ``row_filter``."""
        sides = (
            np.ascontiguousarray(np.hstack(self._sides(windows)))
            for windows in (targets, sources)
        )
        edits = self._edits_up_to_equal_words(*sides)
        min_edits = np.array(
            [
                edits[0],
                *(
                    edits[cell : cell + width + 1].min(axis=0)
                    for _, width, cell in self._sweeps
                ),
            ]
        )
        lengths = np.array([0, *(antidiag / 2 for antidiag, _, _ in self._sweeps)])
        edit_rate = self.settings.edit_rate
        budgets = (edit_rate * lengths).astype(np.float32)
        seed_budget = edit_rate * self.seed_words + 0.001
        is_candidate = self._may_pass(
            *np.hsplit(min_edits, 2), lengths, budgets, seed_budget
        )
        for row in filter(row_filter, np.flatnonzero(is_candidate).tolist()):
            if alignment := self._best(
                edits[:, row].astype(np.int32),
                edits[:, len(targets) + row].astype(np.int32),
            ):
                yield row, alignment

    def _sides(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return windows[:, self.reach - 1 :: -1].T, windows[:, -self.reach :].T

    def _least_debts(
        self, edit_cost: int, nearest_costs: np.ndarray, side: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on a side's cost for each minimum length: ``edit_cost`` per edit, minus its length."""
        min_extension = self.settings.min_words - self.seed_words
        min_costs = np.zeros(
            (min_extension + 1, side.shape[1], nearest_costs.shape[1]),
            nearest_costs.dtype,
        )
        running_cost = min_costs[0].copy()
        for length, words in enumerate(side, 1):
            running_cost += edit_cost
            match_cost = np.maximum(nearest_costs.take(words, axis=0), running_cost)
            running_cost += edit_cost
            np.minimum(running_cost, match_cost, out=running_cost)
            match_cost -= (edit_cost + 1) * length
            if length <= min_extension:
                min_costs[length] = match_cost
            else:
                np.minimum(min_costs[-1], match_cost, out=min_costs[-1])
        for length in reversed(range(min_extension)):
            np.minimum(min_costs[length], min_costs[length + 1], out=min_costs[length])
        return min_costs

    def _may_pass(
        self,
        left: np.ndarray,
        right: np.ndarray,
        lengths: np.ndarray,
        budgets: np.ndarray,
        seed_budget: float,
    ) -> np.ndarray:
        """Check whether the two sides can form a passage, given their minimum edit distances at ``lengths``.

        ``budgets`` holds the edits allowed per side at each length; both sides share an additional ``seed_budget``.
        """
        min_extension = self.settings.min_words - self.seed_words
        lengths = lengths.tolist()
        slack, right_slack = np.full(
            (2, *left[0].shape), -budgets[-1] - seed_budget - 1, budgets.dtype
        )
        right_idx = len(lengths)
        for left_idx, length in enumerate(lengths):
            while right_idx and length + lengths[right_idx - 1] >= min_extension:
                right_idx -= 1
                np.maximum(
                    right_slack, budgets[right_idx] - right[right_idx], out=right_slack
                )
            np.maximum(
                slack, budgets[left_idx] - left[left_idx] + right_slack, out=slack
            )
        return slack >= -seed_budget

    def _edits_up_to_equal_words(
        self, target: np.ndarray, source: np.ndarray
    ) -> np.ndarray:
        """Compute the edit distance per cell and pair. Cells ending in a mismatch exceed any valid distance."""
        edits = np.zeros((len(self._used), target.shape[1]), self._never.dtype)
        mid = self._band + 1
        wavefront = np.repeat(
            abs(np.arange(-mid, mid + 1)).astype(edits.dtype)[:, None],
            target.shape[1],
            axis=1,
        )
        wavefront[[0, -1]] = self._never
        for antidiag, width, cell in self._sweeps:
            span = slice((antidiag - width) // 2 - 1, (antidiag + width) // 2)
            low = mid - width
            high = mid + width
            mismatch = (target[span][::-1] != source[span]).view(np.uint8)
            current = wavefront[low : high + 1 : 2]
            adjacent_min = np.minimum(
                wavefront[low - 1 : high : 2], wavefront[low + 1 : high + 2 : 2]
            )
            np.minimum(current + mismatch, adjacent_min + 1, out=current)
            np.add(current, mismatch * self._never, out=edits[cell : cell + width + 1])
        return edits

    def _best(self, left: np.ndarray, right: np.ndarray) -> Alignment | None:
        """Return the top-scoring passage that covers the seed's exact-match run and has such a run at each end."""
        match_masks = left < self._never, right < self._never
        starts, ends = (
            np.flatnonzero(mask & ~np.append(mask, False)[self._next])
            for mask in match_masks
        )
        n_target = self._used
        n_source = self._source_used
        seed_words = self.seed_words
        ends = ends[n_target[ends] >= n_target[right == 0].max()]
        lengths = seed_words + np.minimum(
            n_target[starts, None] + n_target[ends],
            n_source[starts, None] + n_source[ends],
        )
        edits = left[starts, None] + right[ends]
        rows, columns = np.nonzero(self.settings.accepts(lengths, edits))
        if not len(rows):
            return None
        best = (lengths[rows, columns] - EDIT_PENALTY * edits[rows, columns]).argmax()
        start = starts[rows[best]]
        end = ends[columns[best]]
        bounds = (
            -n_target[start],
            seed_words + n_target[end],
            -n_source[start],
            seed_words + n_source[end],
        )
        return Alignment(*map(int, bounds), int(left[start] + right[end]))
