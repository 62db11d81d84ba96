"""Find passages for uncovered words by comparing against every earlier document that contains their seeds.

Every k-mer is used as a seed. Two documents are compared once per run of matching words, at the
run's first seed, and only if the run contains an *uncovered* word: one that is not in any passage yet.
High-frequency seeds are not dropped. `partners` prunes occurrences that cannot be part of a passage,
and the rest are shuffled with their context windows for comparison in `blocks`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardvigil.llm.arrays import split_by_weight, concat_ranges, find_runs
from cardvigil.llm.batches import ROWS_PER_BATCH, split_into_slices
from cardvigil.llm.blocks import (
    EXCERPTS_SCHEMA,
    PASSAGES_SCHEMA,
    TILE_SIZE,
    TILES_PER_BLOCK_SIDE,
    compare,
)
from cardvigil.llm.partners import (
    MARK_DTYPE,
    is_paired,
    build_marks,
    compute_partner_masks,
    filter_supported,
)
from cardvigil.llm.surroundings import Aligner
from cardvigil.llm.words import WORD_CODE, hash_ngrams, concat_word_codes
from cardvigil.operators.bloom import sparse_left_join
from cardvigil.runtime.frames import aggregate_by, union_all
from cardvigil.runtime.scratch import ZSTD_WRITE_OPTIONS, materialize, materialize_job

WORDS_PER_BUCKET = 1 << 19
WORDS_PER_PASS = 1 << 23
MAX_PASSES = 4
"""Maximum number of passes over a large corpus's seeds. Each pass frees its disk space before the next."""

SHUFFLE_BUDGET_PER_WORD = 2
"""Approximate limit on words shuffled per corpus word in each pass that compares context windows."""

_OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "<u4"),
        ("before", "<u4"),
        ("start", "<i4"),
        ("open_from", "i1"),
        ("doc_id", "<i8"),
    ]
)
_CANDIDATE_FIELDS = "start", "part", "row", "column", "first_row", "rows", "columns"
_CANDIDATE_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        *_OCCURRENCE_DTYPE.descr[1:],
        ("partners", "<u4"),
        *((name, "<i4") for name in _CANDIDATE_FIELDS[1:]),
    ]
)
_BUCKETS_SCHEMA = "bucket long, records binary"
_MARKED_BUCKETS_SCHEMA = f"{_BUCKETS_SCHEMA}, are_marks boolean"
_CANDIDATES_SCHEMA = ", ".join(
    ["doc_id long", *(f"{name} int" for name in _CANDIDATE_FIELDS)]
)


def find_remaining_passages(
    encoded_df: DataFrame, passages_df: DataFrame, aligner: Aligner
) -> DataFrame:
    """Return passages that cover words not yet in ``passages_df``. ``encoded_df`` holds ``doc_id`` and encoded ``words``."""
    spark = encoded_df.sparkSession
    bytes_per_word = WORD_CODE.itemsize
    encoded_df = encoded_df.filter(
        f"length(words) >= {bytes_per_word * aligner.settings.min_words}"
    )
    known_spans_df = materialize(
        aggregate_by(
            passages_df, ["doc_id"], "collect_list(array(start, stop)) AS known"
        )
    )
    docs_df = sparse_left_join(encoded_df, known_spans_df, "doc_id").select(
        "doc_id", "words", "known"
    )
    total_words = encoded_df.selectExpr(
        f"nvl(sum(length(words)), 0) DIV {bytes_per_word}"
    ).first()[0]
    candidates_df = materialize_job(
        spark, partial(_find_candidates_by_document, docs_df, total_words, aligner)
    )
    candidate_docs_df = materialize(
        docs_df.join(candidates_df.hint("shuffle_hash"), "doc_id"), ZSTD_WRITE_OPTIONS
    )
    shuffled_words = candidate_docs_df.selectExpr("nvl(sum(blocks), 0)").first()[0] * (
        2 * aligner.reach + aligner.seed_words
    )
    passes = (
        shuffled_words // (SHUFFLE_BUDGET_PER_WORD * max(total_words, WORDS_PER_PASS))
        + 1
    )

    def run_search_pass(number: int) -> DataFrame:
        excerpts_df = candidate_docs_df.mapInArrow(
            partial(_extract_excerpts, aligner, number, passes), EXCERPTS_SCHEMA
        )
        sorted_df = excerpts_df.repartition("block").sortWithinPartitions("block")
        return sorted_df.mapInArrow(partial(compare, aligner), PASSAGES_SCHEMA)

    return union_all(
        [
            materialize_job(spark, partial(run_search_pass, number))
            for number in range(passes)
        ]
    )


def _find_candidates_by_document(
    docs_df: DataFrame, words: int, aligner: Aligner
) -> DataFrame:
    """Return each document's passage candidates (``places``) and the estimated number of ``blocks`` they are sent to."""
    passes = min(words // WORDS_PER_PASS, MAX_PASSES) or 1
    num_partitions = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(words // passes // WORDS_PER_BUCKET, 4 * num_partitions)
    num_candidate_buckets = words // (2 * WORDS_PER_BUCKET) + 1

    def find_repeated_seeds(number: int) -> DataFrame:
        occurrences = docs_df.mapInArrow(
            partial(_uses, aligner, number, passes, num_buckets), _BUCKETS_SCHEMA
        ).groupBy("bucket")
        return materialize(
            occurrences.applyInArrow(
                lambda table: _repeated(num_candidate_buckets, table),
                _MARKED_BUCKETS_SCHEMA,
            ),
            ZSTD_WRITE_OPTIONS,
        )

    by_document = union_all(
        [find_repeated_seeds(number) for number in range(passes)]
    ).groupBy("bucket")
    by_seed = by_document.applyInArrow(
        lambda table: _filter_supported_candidates(
            aligner, num_candidate_buckets, table
        ),
        _BUCKETS_SCHEMA,
    ).groupBy("bucket")
    candidates_df = by_seed.applyInArrow(
        _filter_paired_candidates, _CANDIDATES_SCHEMA
    ).withColumn("place", F.array(*_CANDIDATE_FIELDS))
    block_count_expr = f"sum(1 + (columns + greatest(rows - first_row, 0)) DIV {TILES_PER_BLOCK_SIDE}) AS blocks"
    return aggregate_by(
        candidates_df, ["doc_id"], "collect_list(place) AS places", block_count_expr
    )


def _pack_buckets(
    records: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition the records and serialize them into one row per non-empty bucket."""
    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    records, (group_starts, counts) = records.take(order), find_runs(bucket_ids[order])
    packed = [
        records[start : start + count].tobytes()
        for start, count in zip(group_starts, counts, strict=True)
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[group_starts]].astype(np.int64),
            "records": pa.array(packed, pa.binary()),
        }
    )


def _unpack_bucket(bucket: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(bucket["records"].to_pylist()), kind)


def _flatten_tuple_lists(
    lists: pa.ListArray, num_fields: int
) -> tuple[np.ndarray, ...]:
    """Flatten lists of numeric tuples into an array of parent row indices and one array per field."""
    row_indices = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    return row_indices, *lists.flatten().flatten().to_numpy().reshape(-1, num_fields).T


def _distance_to_uncovered_word(
    known_spans: pa.ListArray,
    lengths: np.ndarray,
    owners: np.ndarray,
    starts: np.ndarray,
    limit: int,
) -> np.ndarray:
    """Return the distance from ``starts`` in documents ``owners`` to the next uncovered word, capped at ``limit``."""
    doc_indices, span_starts, span_stops = _flatten_tuple_lists(known_spans, 2)
    span_stops = np.where(
        span_stops < lengths[doc_indices], span_stops, lengths[doc_indices] + limit
    )
    span_starts, span_stops = (
        np.sort(np.append(-1, (doc_indices << 32) + positions))
        for positions in (span_starts, span_stops)
    )
    has_gap = span_starts[1:] > span_stops[:-1]
    span_starts, span_stops = (
        span_starts[np.append(True, has_gap)],
        span_stops[np.append(has_gap, True)],
    )
    positions = (owners << 32) + starts
    return np.clip(
        span_stops[np.searchsorted(span_starts, positions, "right") - 1] - positions,
        0,
        limit,
    )


def _uses(
    aligner: Aligner,
    number: int,
    passes: int,
    num_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the seed occurrences for pass ``number``, packed by bucket. Key collisions only cost extra work.

    A run of ``min_words`` matching words is an exact duplicate and already known, so only closer uncovered words count.
    ``open_from`` is a lower bound on the distance from the seed's start to the first one, or -1 if there is none.
    """
    min_words = aligner.settings.min_words
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in split_into_slices(batch["words"])
    ):
        words, offsets, lengths = concat_word_codes(chunk["words"])
        hashes = hash_ngrams(words, aligner.seed_words).view(np.uint64)
        high_bits = (hashes >> 32).astype(np.uint32)
        positions = np.flatnonzero(high_bits - high_bits // passes * passes == number)
        doc_indices = np.repeat(
            np.arange(len(chunk)),
            np.diff(np.searchsorted(positions, offsets), append=len(positions)),
        )
        starts = positions - offsets[doc_indices]
        in_bounds = starts + aligner.seed_words <= lengths[doc_indices]
        positions = positions[in_bounds]
        doc_indices = doc_indices[in_bounds]
        starts = starts[in_bounds]

        occurrences = np.empty(len(positions), _OCCURRENCE_DTYPE)
        occurrences["key"], occurrences["before"], occurrences["start"] = (
            hashes[positions],
            words[positions - 1],
            starts,
        )
        distances = _distance_to_uncovered_word(
            chunk["known"], lengths, doc_indices, starts, min_words
        )
        occurrences["open_from"] = np.where(
            distances < min_words, np.minimum(distances, np.iinfo(np.int8).max), -1
        )
        occurrences["doc_id"] = chunk["doc_id"].to_numpy()[doc_indices]
        yield _pack_buckets(occurrences, high_bits[positions] // passes, num_buckets)


def _repeated(num_buckets: int, bucket: pa.Table) -> pa.Table:
    """Build candidates (see `_build_candidates`) and marks for a bucket's repeated seeds, rebucketed by document."""
    occurrences = _unpack_bucket(bucket, _OCCURRENCE_DTYPE)
    keys = occurrences["key"].copy()
    order = np.argsort(keys)
    counts = find_runs(keys[order])[1]
    occurrences = occurrences.take(order[np.repeat(counts > 1, counts)])
    candidates = _build_candidates(occurrences)
    candidates["key"] |= bucket["bucket"][0].as_py() << 32
    candidates, marks = (
        _pack_buckets(records, hash_ngrams(records["doc_id"], 1) >> 32, num_buckets)
        for records in (candidates, build_marks(occurrences))
    )
    are_marks = np.repeat([False, True], [len(candidates), len(marks)])
    return (
        pa.Table.from_batches([candidates, marks])
        .append_column("are_marks", pa.array(are_marks))
        .combine_chunks()
    )


def _filter_supported_candidates(
    aligner: Aligner, num_buckets: int, bucket: pa.Table
) -> pa.Table:
    """Keep the candidates in a document bucket that could be part of a passage, and rebucket them by seed."""
    candidates = _unpack_bucket(
        bucket.filter(pc.invert(bucket["are_marks"])), _CANDIDATE_DTYPE
    )
    candidates = filter_supported(
        aligner,
        candidates,
        _unpack_bucket(bucket.filter(bucket["are_marks"]), MARK_DTYPE),
    )
    return pa.Table.from_batches(
        [
            _pack_buckets(
                candidates, hash_ngrams(candidates["key"], 1) >> 32, num_buckets
            )
        ]
    )


def _filter_paired_candidates(bucket: pa.Table) -> pa.Table:
    """Keep the candidates in a seed bucket that still have a partner."""
    candidates = _unpack_bucket(bucket, _CANDIDATE_DTYPE)
    candidates = candidates.take(np.argsort(candidates["key"]))
    candidates = _beginning_runs(candidates.compress(is_paired(candidates)))
    return pa.table(
        {name: candidates[name].copy() for name in ("doc_id", *_CANDIDATE_FIELDS)}
    )


def _beginning_runs(occurrences: np.ndarray) -> np.ndarray:
    """Drop seeds that always follow the same word, since they cannot start a run. Input must be sorted by key."""
    group_starts, counts = find_runs(occurrences["key"])
    can_start_run = (
        occurrences["before"] != np.repeat(occurrences["before"][group_starts], counts)
    ) | (occurrences["start"] == 0)
    return occurrences.compress(
        np.repeat(np.logical_or.reduceat(can_start_run, group_starts), counts)
    )


def _build_candidates(occurrences: np.ndarray) -> np.ndarray:
    """Return the occurrences that need to be compared, with their tile coordinates.

    Targets (uncovered occurrences) get a ``row`` and sources get a ``column``; each is -1 otherwise.
    Tiles in which no source precedes a target are skipped.
    """
    occurrences = _beginning_runs(occurrences)
    occurrences = occurrences.take(
        np.lexsort((occurrences["start"], occurrences["doc_id"], occurrences["key"]))
    )

    follows_dominant, (group_starts, counts) = np.zeros(
        len(occurrences), bool
    ), find_runs(occurrences["key"])
    for start, count in np.column_stack((group_starts, counts))[counts > TILE_SIZE]:
        follows_dominant[start : start + count] = _has_dominant_predecessor(
            occurrences["before"][start : start + count]
        )
    follows_dominant &= occurrences["start"] > 0
    is_uncovered = occurrences["open_from"] >= 0
    partners = compute_partner_masks(occurrences)
    masks_by_part = (is_uncovered & ~follows_dominant, True), (
        is_uncovered & follows_dominant,
        ~follows_dominant,
    )
    return np.concatenate(
        [
            _assign_tiles(occurrences, partners, part, *masks)
            for part, masks in enumerate(masks_by_part)
        ]
    )


def _has_dominant_predecessor(previous_words: np.ndarray) -> np.ndarray:
    """Flag occurrences that share the majority preceding word, as in a common line. No pair of them can start a run."""
    is_median = previous_words == np.sort(previous_words)[len(previous_words) // 2]
    return is_median & (2 * is_median.sum() > len(previous_words))


def _assign_tiles(
    occurrences: np.ndarray,
    partners: np.ndarray,
    part: int,
    is_target: np.ndarray,
    is_source: np.ndarray | bool,
) -> np.ndarray:
    group_starts, counts = find_runs(occurrences["key"])
    doc_ids = occurrences["doc_id"]
    expand_groups = partial(np.repeat, repeats=counts)
    is_target = is_target & (doc_ids > expand_groups(doc_ids[group_starts]))
    is_source = is_source & (
        doc_ids
        < expand_groups(
            np.maximum.reduceat(
                np.where(is_target, doc_ids, expand_groups(doc_ids[group_starts])),
                group_starts,
            )
        )
    )
    target_ranks, source_ranks = (
        np.cumsum(mask) - mask for mask in (is_target, is_source)
    )
    target_ranks = target_ranks - expand_groups(target_ranks[group_starts])
    source_ranks = source_ranks - expand_groups(source_ranks[group_starts])
    fields = {name: occurrences[name] for name in _OCCURRENCE_DTYPE.names} | {
        "partners": partners,
        "part": np.full(len(occurrences), part),
        "row": np.where(is_target, target_ranks // TILE_SIZE, -1),
        "column": np.where(is_source, source_ranks // TILE_SIZE, -1),
        "first_row": target_ranks // TILE_SIZE,
        "rows": is_source
        * -(
            -expand_groups((target_ranks + is_target)[group_starts + counts - 1])
            // TILE_SIZE
        ),
        "columns": is_target * -(-source_ranks // TILE_SIZE),
    }
    candidate_indices = np.flatnonzero(is_target | is_source)
    return np.rec.fromarrays(
        [fields[name][candidate_indices] for name in _CANDIDATE_DTYPE.names],
        _CANDIDATE_DTYPE,
    )


def _extract_excerpts(
    aligner: Aligner, number: int, passes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `EXCERPTS_SCHEMA` batches with one row per candidate for each of its blocks in pass ``number``."""
    min_words = aligner.settings.min_words
    reach = aligner.reach
    block_side = TILES_PER_BLOCK_SIDE
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in split_into_slices(batch["words"])
    ):
        words, offsets, lengths = concat_word_codes(chunk["words"], reach)
        (
            doc_indices,
            starts,
            parts,
            tile_row,
            tile_column,
            first_row,
            num_rows,
            num_columns,
        ) = _flatten_tuple_lists(chunk["places"], len(_CANDIDATE_FIELDS))
        positions = offsets[doc_indices] + starts
        doc_ids = chunk["doc_id"].to_numpy()[doc_indices]
        seeds = sliding_window_view(words, aligner.seed_words)[positions]
        distances = _distance_to_uncovered_word(
            chunk["known"], lengths, doc_indices, starts, min_words
        )
        padded = np.maximum(words, 2)
        padded[np.append(0, offsets + lengths)[:, None] + np.arange(reach)] = 0
        context_windows = sliding_window_view(padded, 2 * reach + aligner.seed_words)

        # Replicate each candidate across its row of blocks, then down its column.
        blocks_in_row = -(-num_columns // block_side)
        first_block_row = first_row // block_side
        block_counts = blocks_in_row + np.where(
            num_rows > first_row, -(-num_rows // block_side) - first_block_row, 0
        )
        for row_slice in split_by_weight(block_counts, 2 * ROWS_PER_BATCH):
            indices = np.repeat(
                np.arange(row_slice.start, row_slice.stop), block_counts[row_slice]
            )
            steps = concat_ranges(-blocks_in_row[row_slice], block_counts[row_slice])
            block_row = np.where(
                steps < 0,
                tile_row[indices] // block_side,
                first_block_row[indices] + steps,
            )
            block_column = np.where(
                steps < 0,
                blocks_in_row[indices] + steps,
                tile_column[indices] // block_side,
            )
            is_target = block_row == tile_row[indices] // block_side
            is_source = block_column == tile_column[indices] // block_side
            block_keys = np.column_stack(
                (seeds[indices], parts[indices], block_row, block_column)
            )
            block_ids = hash_ngrams(block_keys, block_keys.shape[1]).ravel()
            is_duplicate = (
                (steps >= 0) & is_target & (block_column < blocks_in_row[indices])
            )
            should_emit = ((block_ids >> 32) % passes == number) & ~is_duplicate
            indices = indices[should_emit]
            excerpts = {
                "block": block_ids[should_emit],
                "doc_id": doc_ids[indices],
                "start": starts[indices],
                "open_from": np.where(
                    is_target[should_emit], distances[indices], min_words
                ).astype(np.int32),
                "column": np.where(
                    is_source[should_emit], tile_column[indices] % block_side, -1
                ).astype(np.int32),
                "words": _to_binary_array(context_windows[positions[indices] - reach]),
            }
            yield pa.record_batch(excerpts)


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    binary_type = pa.binary(rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(rows), [None, pa.py_buffer(rows.ravel())]
    ).cast(pa.binary())
