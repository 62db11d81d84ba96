"""Generate candidate pairs of seed occurrences from the n-grams around them, avoiding an all-pairs comparison.

An edit changes at most k n-grams of k words, so two texts with a matching passage share many n-grams. If the *common*
n-grams around a seed, such as those on the same line, fall short of that bound, a pair must also share rare ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cardvigil.llm.arrays import split_by_weight, concat_ranges, find_runs
from cardvigil.llm.surroundings import Aligner
from cardvigil.llm.words import hash_ngrams

# An n-gram is common if it exceeds both this count and this fraction of its group. These only affect performance.
_COMMON_COUNT, _COMMON_SHARE = 4, 1 / 32
_HITS_PER_STEP = 1 << 18
_OCCURRENCES_PER_STEP = 256


class PhraseIndex:
    """N-gram index over the context windows (``words``) of seed occurrences, sorted by zero-based group id.

    Two occurrences can pair only if they are in the same group and are preceded by different words. ``may_pair``
    flags occurrences that share enough n-grams with all such candidates combined, and ``needed`` is the number
    of rare n-grams that a single candidate must share.
    """

    def __init__(self, aligner: Aligner, words: np.ndarray, group_ids: np.ndarray):
        self._aligner = aligner
        self._size = max(aligner.seed_words - 1, 1)
        self._least_share = 1 - self._size * aligner.settings.edit_rate
        occurrences, positions, run_starts, counts = self._repeated(words, group_ids)

        prev_words = words[:, aligner.reach - 1].copy()[occurrences]
        min_prev_word = np.minimum.reduceat(prev_words, run_starts)
        is_shared = (min_prev_word != np.maximum.reduceat(prev_words, run_starts)) | (
            min_prev_word == 0
        )
        is_rare = (
            counts
            <= np.maximum(_COMMON_SHARE * np.bincount(group_ids), _COMMON_COUNT)[
                group_ids[occurrences[run_starts]]
            ]
        )
        shared_mask, common_mask = np.zeros((2, *words.shape), bool)
        shared_mask.ravel()[positions[np.repeat(is_shared, counts)]] = True
        common_mask.ravel()[positions[np.repeat(is_shared & ~is_rare, counts)]] = True

        min_shared = (
            self._least_share * aligner.settings.min_words - self._size + 1 - 1e-6
        )
        self.may_pair = (
            self._shortfall(
                shared_mask, np.count_nonzero(shared_mask, axis=1) >= min_shared
            )
            <= 0
        )
        self.needed = self._shortfall(common_mask, self.may_pair)
        is_indexed = np.repeat(is_shared & is_rare, counts) & self.may_pair[occurrences]
        self._uses = occurrences[is_indexed]
        self._phrases = np.repeat(run_starts, counts)[is_indexed]

    def pairs(
        self, is_target: np.ndarray, is_source: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted batches of (target, earlier source) pairs that share at least ``needed`` rare n-grams."""
        run_starts, counts = find_runs(self._phrases)
        source_mask = is_source[self._uses]
        sources = self._uses[source_mask]
        source_offsets = np.cumsum(source_mask) - source_mask
        starts = np.repeat(source_offsets[run_starts], counts)
        probes = np.flatnonzero(is_target[self._uses] & (source_offsets > starts))
        probes = probes[np.argsort(self._uses[probes])]
        targets, starts, hits = (
            self._uses[probes].astype(np.int64),
            starts[probes],
            (source_offsets - starts)[probes],
        )
        boundaries = np.append(find_runs(targets)[0], len(targets))
        for batch in split_by_weight(
            np.add.reduceat(hits, boundaries[:-1]), _HITS_PER_STEP
        ):
            rows = slice(boundaries[batch.start], boundaries[batch.stop])
            pair_keys = (
                np.repeat(targets[rows] << 32, hits[rows])
                | sources[concat_ranges(starts[rows], hits[rows])]
            )
            pair_keys.sort()
            run_starts, counts = find_runs(pair_keys)
            pair_keys = pair_keys[run_starts][
                counts >= self.needed[pair_keys[run_starts] >> 32]
            ]
            yield pair_keys >> 32, pair_keys & 0xFFFFFFFF

    def _repeated(
        self, words: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the n-grams that repeat on the same side of the seed within a group.

        Returns their occurrence indices and flat positions, and the start and length of each run of equal n-grams.
        """
        position_bits = np.uint64(words.size.bit_length())
        salts = np.random.default_rng(0).integers(
            1 << 63, size=(group_ids[-1] + 1, 2), dtype=np.uint64
        )[group_ids]
        keys, n_keys = np.empty(words.size, np.uint64), 0
        for start in range(0, len(words), _OCCURRENCES_PER_STEP):
            rows = slice(start, start + _OCCURRENCES_PER_STEP)
            batch = hash_ngrams(words[rows], self._size).view(np.uint64)
            is_word = words[rows] > 0
            batch[:, : self._aligner.reach] += salts[rows, :1]
            batch[:, self._aligner.reach :] += salts[rows, 1:]
            # Pack the position into the key's low bits, since sort is much faster than argsort.
            batch &= ~np.uint64(0) << position_bits
            batch += np.arange(batch.shape[1], dtype=np.uint64)
            batch += np.arange(start, start + len(batch), dtype=np.uint64)[
                :, None
            ] * np.uint64(words.shape[1])
            batch = batch[is_word[:, : batch.shape[1]] & is_word[:, self._size - 1 :]]
            keys[n_keys : n_keys + len(batch)] = batch
            n_keys += len(batch)
        keys = keys[:n_keys]
        keys.sort()
        matches_next = (keys[1:] ^ keys[:-1]) < np.uint64(1) << position_bits
        keys = keys[np.append(matches_next, False) | np.append(False, matches_next)]
        positions = (keys & ~(~np.uint64(0) << position_bits)).view(np.int64)
        return positions // words.shape[1], positions, *find_runs(keys >> position_bits)

    def _shortfall(self, is_shared: np.ndarray, is_candidate: np.ndarray) -> np.ndarray:
        """Return how many more shared n-grams each occurrence needs to form a passage; infinity for non-candidates."""
        reach = self._aligner.reach
        seed_words = self._aligner.seed_words
        lengths = np.arange(reach + 1)
        candidates = np.flatnonzero(is_candidate)
        min_right_lengths = np.maximum(
            self._aligner.settings.min_words - seed_words - lengths, 0
        )
        required = (self._least_share * lengths[1:]).astype(np.float32)
        shortfall = np.full(len(is_shared), np.inf)
        for rows in np.array_split(
            candidates, len(candidates) // _OCCURRENCES_PER_STEP + 1
        ):
            mask = is_shared[rows]
            left, right = np.zeros((2, len(rows), reach + 1), np.float32)
            left[:, 1:] = (
                mask[:, reach - 1 :: -1].cumsum(axis=1, dtype=np.float32) - required
            )
            right[:, 1:] = (
                mask[:, reach + seed_words - self._size + 1 :][:, :reach].cumsum(
                    1, np.float32
                )
                - required
            )
            right = np.maximum.accumulate(right[:, ::-1], axis=1)[:, ::-1]
            surplus = (left + right[:, min_right_lengths]).max(axis=1) + (
                1 - self._least_share
            ) * seed_words
            shortfall[rows] = np.ceil(-surplus - 0.01)
        return shortfall
