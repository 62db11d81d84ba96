"""Test match chaining and passage deduplication against brute-force reference implementations."""

from itertools import combinations, product
from random import Random

import numpy as np
import pytest

from cardvigil.llm import holders, queries
from cardvigil.llm.chaining import Match, align, chain
from cardvigil.llm.passages import (
    PassageSettings,
    remove_repeated_passages,
    find_repeated_passages,
)
from cardvigil.llm.surroundings import Aligner
from tests.llm.corpus import (
    with_conflicting_columns,
    documents,
    apply_random_edits,
    create_docs_df,
    generate_words,
    sample,
)
from tests.support import assert_same_rows, get_data_dir, collect_row_counts


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def find_exact_duplicate_words(texts, window_size):
    """Return (doc_id, position) for every word in a window that also occurs in an earlier document."""
    first_doc_by_window, duplicates = {}, set()
    for doc_id, words in enumerate(texts):
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                duplicates.update(
                    (doc_id, pos) for pos in range(start, start + window_size)
                )
    return duplicates


def find_fuzzy_duplicate_words(texts, min_words):
    """Return (doc_id, position) for the first four words of each near-duplicate passage.

    Searches by brute force over passages of up to 2 * min_words words whose first four words match exactly.
    """
    duplicates = set()
    for (_, source), (doc_id, words) in combinations(enumerate(texts), 2):
        for start, source_start in product(
            range(len(words) - min_words + 1), range(len(source) - min_words + 1)
        ):
            doc_span = words[start : start + 2 * min_words]
            source_span = source[source_start : source_start + 2 * min_words]
            if doc_span[:4] != source_span[:4]:
                continue
            row = list(range(len(source_span) + 1))
            for i, word in enumerate(doc_span, 1):
                prev_row, row = row, [i]
                for j, source_word in enumerate(source_span, 1):
                    row.append(
                        min(
                            prev_row[j - 1] + (word != source_word),
                            prev_row[j] + 1,
                            row[-1] + 1,
                        )
                    )
                    if word == source_word and min(i, j) >= max(min_words, 5 * row[-1]):
                        duplicates.update(
                            (doc_id, pos) for pos in range(start, start + 4)
                        )
    return duplicates


def replace_words(words, positions):
    return ["changed" if pos in positions else word for pos, word in enumerate(words)]


def assert_valid_passages(passages, texts, min_words=50):
    for row in passages:
        doc_span = texts[row.doc_id][row.start : row.stop]
        source_span = texts[row.source_id][row.source_start : row.source_stop]
        assert (
            row.source_id < row.doc_id
            and min(len(doc_span), len(source_span)) >= min_words
        )
        assert (
            edit_distance(doc_span, source_span)
            <= row.edits
            <= 0.2 * min(len(doc_span), len(source_span))
        )


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator counting the text pairs prefiltered or aligned while searching the remaining words."""
    pair_count = spark.sparkContext.accumulator(0)

    class CountingAligner(Aligner):
        def share_enough_words(self, texts, sources):
            pair_count.add(len(texts) * len(sources))
            return super().share_enough_words(texts, sources)

        def passages(self, texts, sources, predicate):
            pair_count.add(len(texts))
            return super().passages(texts, sources, predicate)

    monkeypatch.setattr("cardvigil.llm.passages.Aligner", CountingAligner)
    return pair_count


@pytest.mark.parametrize("seed", range(20))
def test_first_chain_has_optimal_score(seed):
    rng = Random(seed)
    matches = sorted(
        {
            Match(rng.randrange(300), rng.randrange(300), rng.randrange(1, 20))
            for _ in range(60)
        }
    )

    def gap_penalty(prev_match, next_match):
        gaps = (
            next_match.start - prev_match.stop,
            next_match.source_start - prev_match.source_stop,
        )
        return 0.1 * sum(gaps) if min(gaps) >= 0 else float("inf")

    best_scores = {}
    for match in matches:
        best_scores[match] = match.length + max(
            [
                0,
                *(
                    score - gap_penalty(prev_match, match)
                    for prev_match, score in best_scores.items()
                ),
            ]
        )
    chains = chain(matches, gap_cost=0.1)
    assert sorted(match for links in chains for match in links) == matches
    scores = [
        sum(link.length for link in links) - sum(map(gap_penalty, links, links[1:]))
        for links in chains
    ]
    assert scores[0] == pytest.approx(max(best_scores.values())) and min(
        scores
    ) > float("-inf")


@pytest.mark.parametrize("seed", range(20))
def test_alignment_reports_edit_distance_of_aligned_ranges(seed):
    rng = Random(seed)
    seed_words = generate_words(seed, 8)
    prefix = generate_words(seed + 100, 60)
    suffix = generate_words(seed + 200, 60)
    edited_prefix = apply_random_edits(prefix, rng, 4)
    words = edited_prefix + seed_words + apply_random_edits(suffix, rng, 4)
    source = prefix + seed_words + suffix
    (alignment,) = align(words, source, [Match(len(edited_prefix), 60, 8)])
    assert alignment.stop - alignment.start > 115
    assert alignment.edits == edit_distance(
        words[alignment.start : alignment.stop],
        source[alignment.source_start : alignment.source_stop],
    )


def test_finds_all_exact_duplicates_without_false_positives(spark):
    # Texts are built from fragments of one word sequence, so most seeds first occur in only a short fragment.
    rng = Random(3)
    base_words = generate_words(3, 900, vocabulary=30)
    texts = []
    for doc_id in range(150):
        starts = [rng.randrange(860) for _ in range(rng.randrange(1, 5))]
        fragments = (
            base_words[start : start + rng.randrange(8, 16 + doc_id // 8)]
            for start in starts
        )
        texts.append([word for fragment in fragments for word in fragment])
    texts += [
        ["again"] * 45,
        ["again"] * 21,
        ["and", "again"] * 30,
        ["so", "and", "again", *["and", "again"] * 10],
    ]
    passages = find_repeated_passages(
        documents(spark, texts), PassageSettings(min_words=20, seed_words=4)
    ).collect()

    covered = {
        (row.doc_id, pos) for row in passages for pos in range(row.start, row.stop)
    }
    assert covered >= find_exact_duplicate_words(texts, 20) != set()
    for row in passages:
        doc_span = texts[row.doc_id][row.start : row.stop]
        source_span = texts[row.source_id][row.source_start : row.source_stop]
        assert row.source_id < row.doc_id and min(len(doc_span), len(source_span)) >= 20
        assert edit_distance(doc_span, source_span) <= row.edits <= 0.2 * len(doc_span)


def test_removes_fuzzy_duplicates_but_not_short_or_scattered_matches(spark):
    rng, passage = Random(4), generate_words(0, 200)
    fuzzy_texts = [
        generate_words(i, 90)
        + apply_random_edits(passage, rng, 12)
        + generate_words(i + 100, 70)
        for i in range(1, 21)
    ]
    clean_texts = [
        generate_words(50, 80) + passage[:49] + generate_words(51, 80),
        passage[100:140] + passage[20:60],
        generate_words(52, 60) * 3,
    ]
    result_df = remove_repeated_passages(
        documents(spark, [passage, *fuzzy_texts, *clean_texts])
    )
    rows = result_df.orderBy("doc_id").collect()
    removed_counts = [row.removed_words for row in rows]
    assert [row.shares_text for row in rows] == [True] * 21 + [False] * 3
    assert (
        removed_counts[0] == 0
        and all(185 <= count <= 210 for count in removed_counts[1:21])
        and removed_counts[21:] == [0, 0, 0]
    )


def test_finds_duplicate_next_to_low_similarity_template_text(spark):
    def append_template_lines(block, template_seed, unique_seed):
        lines = (
            generate_words(unique_seed + i, 12) + generate_words(template_seed + i, 15)
            for i in range(12)
        )
        return block + [word for line in lines for word in line]

    exact_block = generate_words(1, 200)
    fuzzy_block = generate_words(2, 200)
    edited_block = replace_words(fuzzy_block, range(20, 200, 40))
    texts = [
        append_template_lines(exact_block, 100, 200),
        append_template_lines(exact_block, 100, 300),
        append_template_lines(fuzzy_block, 400, 500),
        append_template_lines(edited_block, 400, 600),
    ]
    passages = find_repeated_passages(documents(spark, texts)).collect()

    covered = {
        (row.doc_id, pos) for row in passages for pos in range(row.start, row.stop)
    }
    assert covered >= find_exact_duplicate_words(texts, 50) | {
        (3, pos) for pos in range(200)
    }
    assert_valid_passages(passages, texts)


def test_finds_fuzzy_duplicate_despite_earlier_partial_matches(spark):
    passage = generate_words(1, 80)
    texts = [
        passage[:40] + generate_words(2, 30),
        generate_words(3, 30) + passage[40:],
        passage,
        [*passage[:40], "new", *passage[41:]],
    ]
    assert list(
        map(tuple, find_repeated_passages(documents(spark, texts)).collect())
    ) == [(3, 2, 0, 80, 0, 80, 1)]


def test_finds_source_across_multiple_tiles_and_passes(spark, monkeypatch):
    monkeypatch.setattr(holders, "WORDS_PER_PASS", 50_000)
    lines = (generate_words(1, 28), generate_words(2, 28))
    num_docs = 2 * holders.TILE_SIZE + 100
    texts = [
        generate_words(10 + i, 15) + lines[i % 2] + generate_words(10_000 + i, 15)
        for i in range(num_docs)
    ]
    texts.insert(500, [*lines[0], "old", *lines[1]])
    texts += [
        [*lines[0], "new", *lines[1]],
        [*lines[1], "old", *lines[0]],
        [*lines[1], "new", *lines[0]],
    ]
    passages = sorted(
        map(tuple, find_repeated_passages(documents(spark, texts)).collect())
    )
    assert passages == [
        (num_docs + 1, 500, 0, 57, 0, 57, 1),
        (num_docs + 3, num_docs + 2, 0, 57, 0, 57, 1),
    ]


def test_common_line_does_not_trigger_all_pairs_comparison(spark, compared):
    # Every fourth word after the line is changed, so only seeds within the line can match a copy to its source.
    line = generate_words(1, 13)
    num_docs = 17_000
    source_ids = (3, 9000, 16_900)
    texts = [
        generate_words(100_000 + i, 5) + line + generate_words(200_000 + i, 40)
        for i in range(num_docs)
    ]
    texts += [
        replace_words(texts[source_id][5:], range(13, 53, 4))
        for source_id in source_ids
    ]
    passages = sorted(
        map(tuple, find_repeated_passages(documents(spark, texts)).collect())
    )
    assert passages == [
        (num_docs + i, source_id, 0, 53, 5, 58, 10)
        for i, source_id in enumerate(source_ids)
    ]
    assert 0 < compared.value < num_docs


def test_coincidental_seed_matches_trigger_few_comparisons(spark, compared):
    texts = [generate_words(doc_id, 200, vocabulary=40) for doc_id in range(500)]
    assert find_repeated_passages(documents(spark, texts)).isEmpty()
    assert compared.value < 10


@pytest.mark.parametrize("identity", [0.7, 0.8, 0.9])
def test_prefilter_has_no_false_negatives(identity):
    settings = PassageSettings(min_words=20, min_identity=identity)
    aligner = Aligner(settings, settings.certain_seed_words)
    windows = np.random.default_rng(1).integers(
        2, 30, (120, 2 * aligner.reach + aligner.seed_words), np.uint32
    )
    windows[:, aligner.reach : aligner.reach + int(20 * identity) - 2] = np.arange(
        100, 98 + int(20 * identity)
    )
    texts, sources = windows[:60], windows[60:]
    matched_indices = [
        index
        for index, _ in aligner.passages(
            texts.repeat(60, axis=0), np.tile(sources, (60, 1)), lambda _: True
        )
    ]
    candidate_mask = aligner.share_enough_words(texts, sources).ravel()
    assert (
        matched_indices
        and candidate_mask[matched_indices].all()
        and not candidate_mask.all()
    )


@pytest.mark.parametrize(("identity", "words"), [(0.5, 1), (0.8, 4), (0.9, 8), (1, 50)])
def test_guaranteed_seed_length_is_derived_from_min_identity(identity, words):
    assert PassageSettings(min_identity=identity).certain_seed_words == words


def test_finds_full_duplicates_regardless_of_edit_positions(spark):
    rng = Random(5)
    cases = [
        (399, range(7, 399, 8)),
        (50, (13, 37)),
        (60, range(5, 60, 10)),
        (50, range(3, 50, 5)),
    ]
    cases += [
        (size, rng.sample(range(4, size - 4), size // 5)) for size in range(50, 101)
    ]
    cases += [(50, range(4, 48, 4))]
    texts = [
        generate_words(case_index, size, 10**9)
        for case_index, (size, _) in enumerate(cases)
    ]
    texts += [
        replace_words(words, edit_positions)
        for words, (_, edit_positions) in zip(texts, cases, strict=True)
    ]
    passages = find_repeated_passages(documents(spark, texts)).collect()

    covered = {
        (row.doc_id - len(cases), pos)
        for row in passages
        for pos in range(row.start, row.stop)
    }
    assert {case_index for case_index, _ in covered} == set(range(len(cases) - 1))
    assert covered >= {
        (case_index, pos)
        for case_index, (size, _) in enumerate(cases[:4])
        for pos in range(size)
    }
    for case_index, (size, edit_positions) in enumerate(cases[:-1]):
        unedited_starts = (
            start
            for start in range(size - 3)
            if set(edit_positions).isdisjoint(range(start, start + 4))
        )
        assert covered >= {
            (case_index, start + offset)
            for start in unedited_starts
            for offset in range(4)
        }
    assert_valid_passages(passages, texts)


def test_fuzzy_passages_cover_brute_force_results(spark):
    rng = Random(6)
    base_words = generate_words(6, 300, vocabulary=40)
    texts = []
    for doc_id in range(60):
        starts = [rng.randrange(260) for _ in range(2)]
        fragments = [
            base_words[start : start + rng.randrange(10, 16 + doc_id // 2)]
            for start in starts
        ]
        texts.append(
            [
                word
                for fragment in fragments
                for word in apply_random_edits(fragment, rng, len(fragment) // 9)
            ]
        )
    passages = find_repeated_passages(
        documents(spark, texts), PassageSettings(min_words=20)
    ).collect()

    covered = {
        (row.doc_id, pos) for row in passages for pos in range(row.start, row.stop)
    }
    assert covered >= find_fuzzy_duplicate_words(texts, 20) != set()
    reversed_duplicates = find_fuzzy_duplicate_words(
        [words[::-1] for words in texts], 20
    )
    assert covered >= {
        (doc_id, len(texts[doc_id]) - 1 - pos) for doc_id, pos in reversed_duplicates
    }
    assert_valid_passages(passages, texts, 20)


def test_passage_removal_preserves_remaining_text_and_other_columns(spark):
    passage = " ".join(generate_words(1, 50))
    long_text = " ".join(generate_words(2, 200_000))
    rows = [
        (1, passage),
        (2, f"Ёж  é\n{passage.upper()}\n\tthe end "),
        (3, long_text),
        (4, long_text + " tail"),
        (5, None),
    ]
    rows += [(6, ""), (7, passage), (7, passage), (None, passage)]
    result_df = remove_repeated_passages(
        with_conflicting_columns(create_docs_df(spark, rows))
    )
    expected = [
        (1, passage, 0),
        (2, "Ёж  é\nthe end ", 50),
        (3, long_text, 0),
        (4, "tail", 200_000),
        (5, None, 0),
    ]
    expected += [(6, "", 0), (7, "", 50), (None, passage, 0)]
    assert_same_rows(
        collect_row_counts(
            result_df.filter("start = 'mine'"), "doc_id", "text", "removed_words"
        ),
        expected,
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_removes_only_duplicate_passages_from_sample_documents(spark):
    texts = [row["text"].encode().lower().split() for row in sample("documents")]
    rows = queries.without_repeated_passages(spark, get_data_dir("sf0.01")).collect()
    passages = [(row.doc_id, passage) for row in rows for passage in row.passages]
    covered = {
        (doc_id, pos)
        for doc_id, passage in passages
        for pos in range(passage.start, passage.stop)
    }
    assert covered >= find_exact_duplicate_words(texts, 50)
    for doc_id, passage in passages:
        doc_span = texts[doc_id][passage.start : passage.stop]
        source_span = texts[passage.source_id][
            passage.source_start : passage.source_stop
        ]
        assert len(doc_span) >= 50 and (
            doc_span == source_span
            or edit_distance(doc_span, source_span)
            <= passage.edits
            <= 0.2 * len(doc_span)
        )
