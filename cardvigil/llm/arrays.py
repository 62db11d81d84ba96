"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

from itertools import pairwise

import numpy as np


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return starts, np.diff(starts, append=len(keys))


def reduce_over_runs(
    ufunc: np.ufunc, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Reduce ``values`` over each run of equal keys and repeat the result for every element of the run."""
    starts, lengths = find_runs(keys)
    return np.repeat(ufunc.reduceat(values, starts), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def split_by_weight(weights: np.ndarray, target_weight: int) -> list[slice]:
    """Split items into contiguous slices whose weights each sum to about ``target_weight``."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            [
                *find_runs((np.cumsum(weights) - weights) // target_weight)[0],
                len(weights),
            ]
        )
    ]
