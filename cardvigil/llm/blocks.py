"""Find matching passages by comparing the context windows of a seed's occurrences.

A seed's (target, earlier source) pairs are partitioned into *tiles*, which are searched independently. Tiles are
distributed in square *blocks*, within which `phrases` selects the few candidate pairs for alignment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

from cardvigil.llm.arrays import concat_ranges, find_runs
from cardvigil.llm.batches import ROWS_PER_BATCH
from cardvigil.llm.phrases import PhraseIndex
from cardvigil.llm.surroundings import Aligner
from cardvigil.llm.words import WORD_CODE, concat_word_codes

TILE_SIZE = 2048
TILES_PER_BLOCK_SIDE = 8

EXCERPTS_SCHEMA = (
    "block long, doc_id long, start int, open_from int, column int, words binary"
)
"""A seed occurrence and its context window, zero-padded beyond the document boundaries.

``open_from`` is the offset from the seed's start to the first uncovered word, or ``min_words`` if the occurrence
is not a target in this block. ``column`` is its tile column within the block, or -1 if it is not a source.
"""

PASSAGES_SCHEMA = "doc_id long, source_id long, start int, stop int, source_start int, source_stop int, edits int"

_PASSAGE_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("doc_id", "source_id")]
    + [
        (name, pa.int32())
        for name in ("start", "stop", "source_start", "source_stop", "edits")
    ]
)
_PAIRS_PER_BATCH = 1024
_QUICK_TESTS_PER_ALIGNMENT = 32


def compare(
    aligner: Aligner, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield matching passages (`PASSAGES_SCHEMA`) from excerpts (`EXCERPTS_SCHEMA`), which must be sorted by block."""
    passages = (
        passage
        for excerpts in _rebatch_by_block(batches)
        for passage in _BlockMatcher(aligner, excerpts).passages()
    )
    for chunk in batched(passages, ROWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _PASSAGE_ARROW_TYPE))


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by block into tables that contain only complete blocks."""
    pending = []
    for batch in filter(len, batches):
        blocks = batch["block"].to_numpy()
        if (pending or [batch])[0]["block"][0].as_py() != blocks[-1]:
            last_block_start = np.searchsorted(blocks, blocks[-1])
            yield pa.Table.from_batches([*pending, batch[:last_block_start]])
            pending, batch = [], batch[last_block_start:]
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def _batch_pairs(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    pending = np.empty((2, 0), np.int64)
    for chunk in pairs:
        pending = np.hstack((pending, chunk))
        while pending.shape[1] >= _PAIRS_PER_BATCH:
            yield pending[:, :_PAIRS_PER_BATCH]
            pending = pending[:, _PAIRS_PER_BATCH:]
    if pending.size:
        yield pending


class _BlockMatcher:
    """Find matching passages in complete blocks of excerpts (`EXCERPTS_SCHEMA`).

    Within each tile, a target is aligned with its sources in order, as long as they cover additional words.
    """

    def __init__(self, aligner: Aligner, excerpts: pa.Table):
        fields = [
            excerpts[name].to_numpy()
            for name in ("block", "doc_id", "start", "open_from", "column")
        ]
        order = np.lexsort(fields[2::-1])
        blocks, self._ids, self._starts, open_from, self._columns = (
            values[order] for values in fields
        )
        self._aligner = aligner
        self._groups = np.cumsum(np.append(False, blocks[1:] != blocks[:-1]))
        self._open_from = np.repeat(open_from[:, None], TILES_PER_BLOCK_SIDE, axis=1)
        self._words = np.empty(
            (len(order), 2 * aligner.reach + aligner.seed_words), WORD_CODE
        )
        rows = np.argsort(order)
        for chunk in filter(len, excerpts["words"].chunks):
            self._words[rows[: len(chunk)]] = concat_word_codes(chunk)[0].reshape(
                len(chunk), -1
            )
            rows = rows[len(chunk) :]

    def passages(self) -> Iterator[tuple]:
        for targets, sources in _batch_pairs(
            self._beginning_runs(*pairs) for pairs in self._likely_pairs()
        ):
            yield from self._aligned(targets, sources)

    def _likely_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs from the phrase index.

        A target is compared with all sources only if its common phrases alone could form a passage.
        """
        index = PhraseIndex(self._aligner, self._words, self._groups)
        is_target = index.may_pair & (
            self._open_from[:, 0] < self._aligner.settings.min_words
        )
        is_source = self._first_of_equals(index.may_pair & (self._columns >= 0))
        yield from index.pairs(is_target & (index.needed > 0), is_source)

        targets = np.flatnonzero(is_target & (index.needed <= 0))
        sources = np.flatnonzero(is_source)
        starts, counts = find_runs(self._groups[targets])
        source_starts, source_stops = (
            np.searchsorted(self._groups[sources], self._groups[targets], side)
            for side in ("left", "right")
        )
        is_large = counts * (source_stops - source_starts)[starts] > _PAIRS_PER_BATCH
        pair_counts = np.where(
            np.repeat(is_large, counts),
            0,
            np.searchsorted(sources, targets) - source_starts,
        )
        yield np.repeat(targets, pair_counts), sources[
            concat_ranges(source_starts, pair_counts)
        ]
        for start, count in np.column_stack((starts, counts))[is_large]:
            block_sources = sources[source_starts[start] : source_stops[start]]
            for tile in np.split(
                block_sources, find_runs(self._columns[block_sources])[0][1:]
            ):
                yield from self._tested_pairs(targets[start : start + count], tile)

    def _first_of_equals(self, is_source: np.ndarray) -> np.ndarray:
        """Return a mask that deduplicates each tile's sources by context window, keeping the first.

        Identical windows occur in repetitive text, for example, and only one needs to be aligned.
        """
        sources = np.flatnonzero(is_source)[::-1]
        tiles = (self._groups * TILES_PER_BLOCK_SIDE + self._columns)[sources].tolist()
        first_rows = {
            (tile, self._words[row].tobytes()): row
            for tile, row in zip(tiles, sources.tolist(), strict=True)
        }
        is_first = np.zeros_like(is_source)
        is_first[list(first_rows.values())] = True
        return is_first

    def _tested_pairs(
        self, targets: np.ndarray, tile: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a tile's candidate pairs that pass the word-overlap prefilter.

        Targets with too few candidates to justify its cost skip the prefilter.
        """
        seed_offset = self._aligner.reach
        # Try the earliest sources first: a target that matches one of them can skip most of the rest.
        for sources in filter(
            len, np.split(tile, [TILE_SIZE // 128, TILE_SIZE // 16, TILE_SIZE // 4])
        ):
            targets = targets[self._ids[targets] > self._ids[sources[0]]]
            targets = targets[
                self._open_from[targets, self._columns[tile[0]]]
                < self._aligner.settings.min_words
            ]
            first_uncovered = (
                seed_offset + self._open_from[targets, self._columns[tile[0]]]
            )
            source_words = self._source_words(sources)
            for row_slice in (
                slice(start, start + TILE_SIZE)
                for start in range(0, len(targets), TILE_SIZE)
            ):
                target_batch = targets[row_slice]
                positions = first_uncovered[row_slice]
                is_candidate = np.greater.outer(
                    self._ids[target_batch], self._ids[sources]
                )
                is_candidate &= np.not_equal.outer(
                    self._words[target_batch, seed_offset - 1],
                    source_words[:, seed_offset - 1],
                )
                is_candidate &= (
                    source_words.T[positions]
                    == self._words[target_batch, positions][:, None]
                )
                needs_prefilter = np.count_nonzero(
                    is_candidate, axis=1
                ) * _QUICK_TESTS_PER_ALIGNMENT > len(sources)
                if needs_prefilter.any():
                    is_candidate[needs_prefilter] &= self._aligner.share_enough_words(
                        self._words[target_batch[needs_prefilter]], source_words
                    )
                rows, columns = np.nonzero(is_candidate)
                yield target_batch[rows], sources[columns]

    def _beginning_runs(
        self, targets: np.ndarray, sources: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep pairs where the source has a lower document ID and the seed starts a run of matching words."""
        preceding_words = self._words[:, self._aligner.reach - 1]
        mask = (self._ids[sources] < self._ids[targets]) & (
            np.maximum(preceding_words[sources], 1) != preceding_words[targets]
        )
        return targets[mask], sources[mask]

    def _source_words(self, sources: np.ndarray) -> np.ndarray:
        """Return source context windows padded with 1 instead of 0, so padding never matches a target's."""
        return np.maximum(self._words[sources], 1)

    def _aligned(self, targets: np.ndarray, sources: np.ndarray) -> Iterator[tuple]:
        """Align the pairs whose exact match reaches a word that is still uncovered, and yield their passages."""
        aligner = self._aligner
        columns = self._columns[sources]
        words = self._words[targets]
        source_words = self._source_words(sources)
        lookahead = slice(aligner.reach, aligner.reach + aligner.settings.min_words)
        match_lengths = (
            np.logical_and.accumulate(
                words[:, lookahead] == source_words[:, lookahead], axis=1
            )
            .sum(axis=1)
            .tolist()
        )

        def should_align(row: int) -> bool:
            return match_lengths[row] >= max(
                self._open_from[targets[row], columns[row]] + 1, aligner.seed_words
            )

        for row, alignment in aligner.passages(words, source_words, should_align):
            self._open_from[targets[row], columns[row]] = alignment.stop
            pair = [targets[row], sources[row]]
            start, source_start = self._starts[pair].tolist()
            target_span = start + alignment.start, start + alignment.stop
            source_span = (
                source_start + alignment.source_start,
                source_start + alignment.source_stop,
            )
            yield *self._ids[pair].tolist(), *target_span, *source_span, alignment.edits
