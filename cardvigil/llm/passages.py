"""Find and remove passages that are exact or near duplicates of text in a document with a smaller id.

1. *Seeds* are the minimizers of each text's word k-mers, so identical spans produce identical seeds.
2. Every seed is joined to its first occurrence in the corpus. A passage shared by a million documents
   therefore produces a million *anchors* per seed instead of all document pairs.
3. A document's anchors to each source are chained, and the chains are aligned; see `chaining`.
4. This can miss a passage if all its fragments occur in even earlier documents. The few windows
   where that is possible become seeds of full passage length and are joined in the same way.
5. These steps find most duplicates in linear time. The remaining words are searched against all earlier
   documents containing their seeds, so fragment matches cannot mask a fuzzy passage; see `holders`.
   This pass uses all k-mers, with k chosen so that every passage has one intact, and extends single seeds.

This guarantees that every word of an exact duplicate of at least ``min_words`` words is found. For fuzzy passages
of up to twice that length, every run of `PassageSettings.certain_seed_words` matching words is found, within the
best alignment around it. Longer passages are found through their chains, or through their parts of that length.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardvigil.llm.arrays import split_by_weight
from cardvigil.llm.batches import (
    flat_map,
    make_slice_udf,
    make_row_udf,
    split_into_slices,
)
from cardvigil.llm.chaining import Match, find_accepted_alignments, align, chain
from cardvigil.llm.columns import (
    quoted_col,
    deduplicate_by_id,
    sanitized_text_col,
    temp_column_name,
)
from cardvigil.llm.holders import find_remaining_passages
from cardvigil.llm.surroundings import Aligner
from cardvigil.llm.words import WORD_CODE, hash_ngrams, hash_words, concat_word_codes
from cardvigil.operators.bloom import bloom_prefilter, sparse_left_join
from cardvigil.operators.skew import allow_skew_split
from cardvigil.runtime.frames import aggregate_by
from cardvigil.runtime.scratch import materialize, materialize_job

_WORD = re.compile(r"[^ \t-\r]+")
_RANGES_SCHEMA = "doc_id long, source_id long, start int, stop int, source_start int, source_stop int"
_BYTES_PER_STEP = 1 << 17


@dataclass(frozen=True)
class PassageSettings:
    """Matching settings. A passage needs at least ``min_words`` words, with a fraction ``min_identity`` unedited.

    Its first and last words must match the source. ``seed_words`` and ``gap_cost`` tune the fast search
    against first occurrences; the search over the remaining words uses `certain_seed_words`.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    gap_cost: float = 0.05

    def __post_init__(self) -> None:
        if not 0 < 2 * self.seed_words - 1 <= self.min_words:
            raise ValueError("seed_words must lie between 1 and half of min_words")
        if not 0 < self.min_identity <= 1:
            raise ValueError("min_identity must lie above 0 and be at most 1")

    @property
    def edit_rate(self) -> float:
        """Maximum edits per word, plus an epsilon so rounding error doesn't reject passages exactly at the limit."""
        return 1 - self.min_identity + 1e-12

    @property
    def certain_seed_words(self) -> int:
        """Number of consecutive matching words guaranteed in every passage, however its edits are distributed."""
        max_edits = {
            length: int(self.edit_rate * length)
            for length in range(self.min_words, 2 * self.min_words + 1)
        }
        return min(
            ceil((length - edits) / (edits + 1)) for length, edits in max_edits.items()
        )

    def accepts(
        self, length: int | np.ndarray, edits: int | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether two aligned ranges qualify as a passage. ``length`` is that of the shorter range."""
        return (length >= self.min_words) & (edits <= self.edit_rate * length)


def find_repeated_passages(
    documents: DataFrame,
    settings: PassageSettings = PassageSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per passage in ``doc_id`` that duplicates a passage in the earlier document ``source_id``.

    ``start``, ``stop``, ``source_start`` and ``source_stop`` are zero-based, end-exclusive word offsets, and
    ``edits`` is the number of differing words. Passages with different sources may overlap. Text repeated
    only within a single document is not reported.

    Null and short texts have no passages. Ids must be integers. Rows with a null id are skipped, and for duplicate
    ids the greatest text is used. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        quoted_col(key).cast("long").alias("doc_id"),
        sanitized_text_col(text).alias("text"),
    )
    return materialize_job(
        documents.sparkSession,
        lambda: _search(deduplicate_by_id(texts, "doc_id", "text"), settings),
    )


def remove_repeated_passages(
    documents: DataFrame,
    settings: PassageSettings = PassageSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages` from each text, keeping only first occurrences.

    Adds or replaces ``n_passages``, ``removed_words``, ``source_ids``, ``passages`` and ``shares_text``,
    which is also true for a passage's source document. Null texts, texts without passages and texts
    with a null id are unchanged. Rows are deduplicated by id.
    """
    passage_sql = "IF(id = doc_id, struct(start, stop, source_id, source_start, source_stop, edits), NULL)"
    exploded = find_repeated_passages(documents, settings, key, text).selectExpr(
        "*", "explode(array(doc_id, source_id)) id"
    )
    passages_by_doc = materialize(
        aggregate_by(
            exploded, ["id"], f"sort_array(collect_list({passage_sql})) AS found"
        )
    )
    deduplicated = deduplicate_by_id(documents, key, text).union(
        documents.filter(quoted_col(key).isNull())
    )
    packed = deduplicated.select(
        quoted_col(key).cast("long").alias("id"), F.struct("*").alias("row")
    )

    passages_col = temp_column_name()
    result_col = temp_column_name()
    remove_ranges_udf = make_row_udf(
        _remove_word_ranges, "struct<text: string, words: bigint>"
    )
    passages = F.coalesce(passages_col, F.array())
    return (
        sparse_left_join(packed, passages_by_doc, "id")
        .select("row.*", F.col("found").alias(passages_col))
        .withColumn(
            result_col,
            remove_ranges_udf(
                F.when(F.size(passages) > 0, sanitized_text_col(text)),
                passages["start"],
                passages["stop"],
            ),
        )
        .withColumns(
            {
                text: F.coalesce(F.col(result_col)["text"], quoted_col(text)),
                "n_passages": F.size(passages),
                "removed_words": F.col(result_col)["words"],
                "source_ids": F.sort_array(F.array_distinct(passages["source_id"])),
                "passages": passages,
                "shares_text": F.col(passages_col).isNotNull(),
            }
        )
        .drop(passages_col, result_col)
    )


def _search(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    encode_udf = make_slice_udf(
        lambda batch: (
            words.astype(WORD_CODE).tobytes() for words in hash_words(batch)
        ),
        "binary",
    )
    encoded_docs = materialize(
        texts.select("doc_id", encode_udf("text").alias("words"))
    )
    initial_passages = materialize_job(
        texts.sparkSession, lambda: _match_first_occurrences(encoded_docs, settings)
    )
    remaining_passages = find_remaining_passages(
        encoded_docs, initial_passages, Aligner(settings, settings.certain_seed_words)
    )
    return _drop_covered_passages(
        initial_passages.unionByName(remaining_passages), settings
    )


def _match_first_occurrences(
    encoded_docs: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Find all exact duplicates, plus the fuzzy passages reachable from the first occurrences of long seeds."""
    anchors = _find_anchors(
        _extract_seeds(
            encoded_docs.selectExpr("doc_id", "0 AS start", "words"),
            partial(_select_minimizers, settings),
        )
    )
    anchors_by_doc = aggregate_by(
        anchors,
        ["doc_id"],
        "collect_list(struct(source_id, start, source_start)) AS anchors",
    )
    candidates = materialize(
        flat_map(
            anchors_by_doc,
            partial(_find_candidate_chains, settings),
            f"{_RANGES_SCHEMA}, matches array<array<int>>",
        )
    )
    with_words = candidates.join(
        bloom_prefilter(encoded_docs, candidates, "doc_id"), "doc_id"
    )
    excerpts = materialize(
        with_words.selectExpr(
            *candidates.columns, f"{_excerpt_sql('start', 'stop')} AS words"
        )
    )

    sources = bloom_prefilter(
        encoded_docs.selectExpr("doc_id AS source_id", "words AS source"),
        candidates,
        "source_id",
    )
    chains = excerpts.join(sources, "source_id").selectExpr(
        "struct(doc_id, source_id, start, source_start) AS origin",
        "matches",
        "words",
        f"{_excerpt_sql('source_start', 'source_stop', 'source')} AS source",
    )
    aligned_passages = materialize(
        flat_map(
            chains.hint("rebalance"),
            partial(_align_chain, settings),
            f"{_RANGES_SCHEMA}, edits int",
        )
    )

    ambiguous_excerpts = (
        excerpts.filter("source_id IS NULL")
        .select("doc_id", "start", "words")
        .distinct()
    )
    window_anchors = _find_anchors(
        _extract_seeds(ambiguous_excerpts, partial(_windows, settings))
    ).filter("source_id != doc_id")
    return _drop_covered_passages(
        aligned_passages.unionByName(_merge_windows(window_anchors, settings)), settings
    )


def _excerpt_sql(start: str, stop: str, words: str = "words") -> str:
    bytes_per_word = WORD_CODE.itemsize
    return f"substring({words}, {bytes_per_word} * {start} + 1, {bytes_per_word} * ({stop} - {start}))"


def _extract_seeds(
    excerpts: DataFrame, select_seeds: Callable[..., tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """Return ``seed``, ``doc_id`` and ``start`` for each hash that ``select_seeds`` picks from a batch of excerpts."""

    def extract_from_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, offsets, lengths = concat_word_codes(batch["words"])
        owners = np.repeat(np.arange(len(batch), dtype=np.int32), lengths)
        hashes, positions = select_seeds(words, owners)
        doc_ids = batch["doc_id"].to_numpy()[owners[positions]]
        shifts = (batch["start"].to_numpy() - offsets)[owners[positions]]
        return pa.record_batch(
            {
                "seed": hashes,
                "doc_id": doc_ids,
                "start": (positions + shifts).astype(np.int32),
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = split_by_weight(
                pc.binary_length(batch["words"]).to_numpy(), _BYTES_PER_STEP
            )
            yield from (extract_from_batch(batch[chunk]) for chunk in chunks)

    return excerpts.mapInArrow(process_partition, "seed long, doc_id long, start int")


def _select_minimizers(
    settings: PassageSettings, words: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the minimum hash of every k consecutive k-mers. Successive minimizers touch or overlap, leaving no gaps."""
    hashes = hash_ngrams(words, settings.seed_words)
    window_starts = _valid_window_starts(owners, 2 * settings.seed_words - 1)
    min_hashes = hashes
    min_offsets = np.zeros(len(hashes), np.int32)
    width = 1
    while step := min(width, settings.seed_words - width):
        min_offsets = min_offsets[:-step] + (min_hashes[step:] < min_hashes[:-step]) * (
            min_offsets[step:] + step - min_offsets[:-step]
        )
        min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        width = width + step
    is_minimizer = np.zeros(len(hashes), bool)
    is_minimizer[window_starts + min_offsets[window_starts]] = True
    positions = np.flatnonzero(is_minimizer)
    positions = positions[np.bincount(owners)[owners[positions]] >= settings.min_words]
    return hashes[positions], positions


def _windows(
    settings: PassageSettings, words: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = _valid_window_starts(owners, settings.min_words)
    return hash_ngrams(words, settings.min_words)[positions], positions


def _valid_window_starts(owners: np.ndarray, length: int) -> np.ndarray:
    """Return the start positions of all ``length``-word windows that lie within a single text."""
    end_owners = owners[length - 1 :]
    return np.flatnonzero(owners[: len(end_owners)] == end_owners)


def _find_anchors(seeds: DataFrame) -> DataFrame:
    """Join each later occurrence of a seed to the ``source_id`` and ``source_start`` of its first occurrence."""
    repeated_seeds = aggregate_by(
        seeds, ["seed"], "min(doc_id) AS source_id", "count(*) AS uses"
    ).filter("uses > 1")
    occurrences = materialize(
        seeds.join(allow_skew_split(repeated_seeds.drop("uses")), "seed")
    )
    first_occurrences = aggregate_by(
        occurrences.filter("doc_id = source_id"), ["seed"], "min(start) AS source_start"
    )
    return (
        occurrences.join(allow_skew_split(first_occurrences), "seed")
        .filter("doc_id != source_id OR start != source_start")
        .drop("seed")
    )


def _find_candidate_chains(
    settings: PassageSettings, document: pa.Scalar, anchors: pa.ListScalar
) -> Iterator[tuple]:
    """Yield a document's candidate chains, then the ranges that need full-length seeds (with a null source).

    Chains are padded on both sides so the alignment can extend them. A ``min_words`` window is ambiguous if
    anchors cover it as they would a duplicate, but no single match does. Such a window needs a full-length
    seed, as does each source window that one of its anchors aligns it with. Short chains are left to
    `find_remaining_passages`, which extends every seed.
    """
    doc_id = document.as_py()
    min_words = settings.min_words
    margin = settings.seed_words - 1
    matches_by_source = _merge_anchors(
        *(field.to_numpy() for field in anchors.values.flatten()), settings.seed_words
    )
    covered_ranges = _merge_ranges(
        sorted(
            (match.start, match.stop)
            for matches in matches_by_source.values()
            for match in matches
        )
    )
    matches_by_source.pop(doc_id, None)

    is_ambiguous = np.zeros(covered_ranges[-1][1] + 1, bool)
    for start, stop in covered_ranges:
        is_ambiguous[max(start - margin, 0) : max(stop + margin - min_words + 1, 0)] = (
            True
        )
    for match in (
        match
        for matches in matches_by_source.values()
        for match in matches
        if match.length >= min_words
    ):
        is_ambiguous[match.start : match.stop - min_words + 1] = False
    boundaries = np.flatnonzero(np.diff(is_ambiguous, prepend=False)).tolist()
    run_starts = boundaries[::2]
    run_stops = boundaries[1::2]
    windows_by_doc = {doc_id: list(zip(run_starts, run_stops, strict=True))}

    for source_id, matches in matches_by_source.items():
        windows_by_doc[source_id] = []
        for match in matches:
            low = match.start - min_words + margin + 1
            high = match.stop - margin
            shift = match.source_start - match.start
            for run in range(
                bisect_right(run_stops, low), bisect_left(run_starts, high)
            ):
                windows_by_doc[source_id].append(
                    (
                        max(run_starts[run], low, -shift) + shift,
                        min(run_stops[run], high) + shift,
                    )
                )
        for links in chain(matches, settings.gap_cost):
            first, last = links[0], links[-1]
            if last.stop - first.start >= min_words / 2:
                start, source_start = max(first.start - min_words, 0), max(
                    first.source_start - min_words, 0
                )
                relative_matches = [
                    [link.start - start, link.source_start - source_start, link.length]
                    for link in links
                ]
                yield doc_id, source_id, start, last.stop + min_words, source_start, last.source_stop + min_words, relative_matches

    for window_doc_id, start_ranges in windows_by_doc.items():
        for first, end in _merge_ranges(
            sorted((first, end) for first, end in start_ranges if first < end)
        ):
            yield window_doc_id, None, first, end - 1 + min_words, None, None, None


def _merge_anchors(
    source_ids: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    seed_words: int,
) -> dict[int, list[Match]]:
    """Merge adjacent or overlapping anchors on the same diagonal into matches, grouped by source id."""
    order = np.lexsort((starts, source_starts - starts, source_ids))
    source_ids = source_ids[order]
    starts = starts[order]
    source_starts = source_starts[order]
    deltas = np.diff(starts)
    is_boundary = (
        (source_ids[1:] != source_ids[:-1])
        | (np.diff(source_starts) != deltas)
        | (deltas > seed_words)
    )
    first_idx = np.flatnonzero(np.append(True, is_boundary))
    last_idx = np.flatnonzero(np.append(is_boundary, True))
    merged = np.column_stack(
        (
            starts[first_idx],
            source_starts[first_idx],
            starts[last_idx] - starts[first_idx] + seed_words,
        )
    )
    matches_by_source = defaultdict(list)
    for source_id, match in zip(
        source_ids[first_idx].tolist(), merged.tolist(), strict=True
    ):
        matches_by_source[source_id].append(Match(*match))
    return matches_by_source


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    """Merge sorted ranges that touch or overlap."""
    merged: list[list[int]] = []
    for start, stop in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def _align_chain(
    settings: PassageSettings,
    origin: pa.StructScalar,
    links: pa.ListScalar,
    *excerpts: pa.BinaryScalar,
) -> Iterator[tuple]:
    """Align one chain and yield its passages. For an alignment with too many edits, yield the parts within the limit."""
    doc_id, source_id, offset, source_offset = origin.as_py().values()
    words, source_words = (
        np.frombuffer(excerpt.as_buffer(), WORD_CODE).tolist() for excerpt in excerpts
    )
    matches = [Match(*link) for link in links.as_py()]
    starts = [match.start for match in matches]
    for alignment in align(words, source_words, matches):
        accepted_alignments = [alignment]
        if not settings.accepts(
            min(
                alignment.stop - alignment.start,
                alignment.source_stop - alignment.source_start,
            ),
            alignment.edits,
        ):
            contained_matches = matches[
                bisect_left(starts, alignment.start) : bisect_left(
                    starts, alignment.stop
                )
            ]
            accepted_alignments = find_accepted_alignments(
                words, source_words, contained_matches, settings.accepts
            )
        for start, stop, source_start, source_stop, edits in accepted_alignments:
            ranges = (
                offset + start,
                offset + stop,
                source_offset + source_start,
                source_offset + source_stop,
            )
            yield doc_id, source_id, *ranges, edits


def _merge_windows(anchors: DataFrame, settings: PassageSettings) -> DataFrame:
    """Merge each run of consecutive full-length anchors into one passage."""
    doc_window = Window.partitionBy("doc_id").orderBy("source_id", "shift", "start")
    runs = anchors.selectExpr("*", "source_start - start AS shift").withColumn(
        "run", F.col("start") - F.dense_rank().over(doc_window)
    )
    bounds_sql = "min(start) AS start", f"max(start) + {settings.min_words} AS stop"
    return aggregate_by(
        runs, ["doc_id", "source_id", "shift", "run"], *bounds_sql
    ).selectExpr(
        "* EXCEPT (shift, run)",
        "start + shift AS source_start",
        "stop + shift AS source_stop",
        "0 AS edits",
    )


def _drop_covered_passages(passages: DataFrame, settings: PassageSettings) -> DataFrame:
    """Drop passages that are fully covered by earlier passages in the same document.

    Periodic text yields one passage per repetition. Among passages that start within ``min_words``
    of each other, the first and last cover all the others.
    """
    window_sql = (
        "PARTITION BY doc_id ORDER BY start, stop DESC, edits, source_id, source_start"
    )
    prev_max_stop = f"max(stop) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    prev_bucket, next_bucket = (
        f"{func}(start) OVER ({window_sql}) DIV {settings.min_words}"
        for func in ("lag", "lead")
    )
    return (
        passages.selectExpr("*", f"stop > nvl({prev_max_stop}, 0) AS adds_words")
        .filter("adds_words")
        .selectExpr("*", f"{prev_bucket} = {next_bucket} AS is_between")
        .filter("is_between IS NOT TRUE")
        .select(*passages.columns)
    )


def _remove_word_ranges(
    text: str | None, starts: list[int], stops: list[int]
) -> tuple[str | None, int]:
    """Remove the word ranges and their trailing whitespace. Return the remaining text and the removed word count."""
    if text is None:
        return None, 0
    char_offsets = [*(match.start() for match in _WORD.finditer(text)), len(text)]
    ranges = _merge_ranges(list(zip(starts, stops, strict=True)))
    boundaries = [
        0,
        *(char_offsets[word_idx] for bounds in ranges for word_idx in bounds),
        len(text),
    ]
    remaining_text = "".join(
        text[start:stop]
        for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    return remaining_text, sum(stop - start for start, stop in ranges)
