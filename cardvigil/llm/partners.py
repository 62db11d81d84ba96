"""Filter out chance seed matches before any words are shuffled for comparison.

An edit only breaks the seeds that contain it, so a real passage has several nearby seeds that all occur in the same
other document. Each document is hashed to one bit of a small bitmask, and each seed occurrence is *marked* with the
bits of the other documents that contain the seed. Hash collisions only cause extra work.
"""

from __future__ import annotations

from math import ceil

import numpy as np

from cardvigil.llm.arrays import reduce_over_runs, find_runs
from cardvigil.llm.surroundings import Aligner
from cardvigil.llm.words import hash_ngrams

MARK_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("others", "<u4")])
_MASK_BITS = 32
_DOCUMENT_GAP = 1 << 16


def build_marks(occurrences: np.ndarray) -> np.ndarray:
    """Build one `MARK_DTYPE` record per seed occurrence."""
    order, keys, doc_bits = _sort_by_seed_and_bit(occurrences)
    run_lengths = find_runs(keys)[1]
    marks = np.empty(len(occurrences), MARK_DTYPE)
    marks["doc_id"], marks["start"] = (
        occurrences["doc_id"][order],
        occurrences["start"][order],
    )
    marks["others"] = reduce_over_runs(np.bitwise_or, doc_bits, keys // _MASK_BITS) & ~(
        doc_bits * np.repeat(run_lengths == 1, run_lengths)
    )
    return marks


def compute_partner_masks(occurrences: np.ndarray) -> np.ndarray:
    """Return each occurrence's bitmask of documents with which it starts a matching run.

    A run starts where the preceding words differ, or where either occurrence has no preceding word.
    """
    order, keys, doc_bits = _sort_by_seed_and_bit(occurrences)
    prev_words = np.where(
        occurrences["start"] > 0, np.maximum(occurrences["before"], 1), 0
    )[order]
    min_prev_words = reduce_over_runs(np.minimum, prev_words, keys)
    single_context_bits = doc_bits * (
        (min_prev_words > 0)
        & (min_prev_words == reduce_over_runs(np.maximum, prev_words, keys))
    )
    context_keys = keys // _MASK_BITS << 32 | prev_words
    context_order = np.argsort(context_keys)
    same_context_masks = reduce_over_runs(
        np.bitwise_or, single_context_bits[context_order], context_keys[context_order]
    )
    partner_masks = np.empty_like(doc_bits)
    partner_masks[order[context_order]] = (
        reduce_over_runs(np.bitwise_or, doc_bits, keys // _MASK_BITS)[context_order]
        & ~same_context_masks
    )
    return partner_masks


def filter_supported(
    aligner: Aligner, occurrences: np.ndarray, marks: np.ndarray
) -> np.ndarray:
    """Keep the occurrences that share enough nearby seeds with one of their ``partners``.

    ``marks`` must include all marks of the occurrences' documents. ``partners`` is narrowed to candidate
    sources, which also contain the seed covering the occurrence's first unmatched word.
    """
    doc_ids = np.unique(marks["doc_id"])
    positions, queries = (
        np.searchsorted(doc_ids, records["doc_id"]) << 32 | records["start"]
        for records in (marks, occurrences)
    )
    order = np.argsort(positions)
    positions = positions[order]
    other_masks = marks["others"][order]
    unmatched_positions = queries + np.maximum(
        occurrences["open_from"].astype(np.int64) - aligner.seed_words + 1, 0
    )
    queries = np.searchsorted(positions, queries)
    unmatched_idx = np.searchsorted(positions, unmatched_positions, "right") - 1
    source_masks = other_masks[unmatched_idx] * (
        (positions[unmatched_idx] == unmatched_positions)
        & (occurrences["open_from"] >= 0)
    )

    partner_masks = np.zeros_like(other_masks)
    is_supported = np.zeros(len(marks), bool)
    partner_masks[queries] = occurrences["partners"]
    positions = np.cumsum(np.minimum(np.diff(positions, prepend=0), _DOCUMENT_GAP))
    for bit in np.uint32(1) << np.arange(_MASK_BITS, dtype=np.uint32):
        shared_idx = np.flatnonzero(other_masks & bit != 0)
        candidate_idx = np.flatnonzero(partner_masks[shared_idx] & bit != 0)
        supported_idx = shared_idx[
            candidate_idx[
                _is_in_dense_region(aligner, positions[shared_idx], candidate_idx)
            ]
        ]
        is_supported[supported_idx], partner_masks[supported_idx] = True, 0
    occurrences = occurrences.compress(is_supported[queries])
    occurrences["partners"] &= source_masks[is_supported[queries]]
    return occurrences


def is_paired(occurrences: np.ndarray) -> np.ndarray:
    """Return whether each occurrence may have a source among ``occurrences``, or be one.

    Expects the output of `filter_supported`, sorted by key.
    """
    doc_bits = np.uint32(1) << _hash_to_bit_indices(occurrences)
    present_masks, source_masks = (
        reduce_over_runs(np.bitwise_or, masks, occurrences["key"])
        for masks in (doc_bits, occurrences["partners"])
    )
    return (occurrences["partners"] & present_masks | doc_bits & source_masks) != 0


def _is_in_dense_region(
    aligner: Aligner, positions: np.ndarray, candidate_idx: np.ndarray
) -> np.ndarray:
    """Return whether each candidate seed lies in a region with enough seeds for a passage of that length."""
    seed_words = aligner.seed_words
    min_density = 1 - seed_words * aligner.settings.edit_rate
    min_seeds = max(
        ceil(min_density * aligner.settings.min_words - seed_words + 1 - 1e-6), 1
    )
    surplus = np.arange(len(positions)) - min_density * positions
    padding = np.full(min_seeds, -np.inf)
    prefix_max = np.append(np.maximum.accumulate(-surplus), padding)
    suffix_max = np.append(np.maximum.accumulate(surplus[::-1])[::-1], padding)
    max_surplus = np.max(
        [
            prefix_max[candidate_idx - offset]
            + suffix_max[candidate_idx + min_seeds - 1 - offset]
            for offset in range(min_seeds)
        ],
        axis=0,
    )
    starts, stops = (
        np.searchsorted(positions, positions[candidate_idx] + offset)
        for offset in (-aligner.reach, aligner.reach + 1)
    )
    return (stops - starts >= min_seeds) & (
        max_surplus + (1 - min_density) * seed_words >= -0.01
    )


def _sort_by_seed_and_bit(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort by seed and document bit, plus the composite keys and bits in that order."""
    bit_indices = _hash_to_bit_indices(occurrences)
    keys = occurrences["key"].astype(np.uint64) * _MASK_BITS + bit_indices
    order = np.argsort(keys)
    return order, keys[order], np.uint32(1) << bit_indices[order]


def _hash_to_bit_indices(occurrences: np.ndarray) -> np.ndarray:
    return (
        (hash_ngrams(occurrences["doc_id"], 1).view(np.uint64) >> 32) * _MASK_BITS >> 32
    ).astype(np.uint32)
