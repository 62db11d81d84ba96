"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from cardvigil.llm import jaccard, queries
from cardvigil.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    find_similarity_groups,
)
from cardvigil.llm.sql import SIMILARITY_GROUPS_SQL
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    with_conflicting_columns,
    documents,
    apply_random_edits,
    create_docs_df,
    generate_words,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_data_dir,
    collect_row_counts,
)


def brute_force_clusters(texts, settings):
    sets = []
    shingle_ids = {}
    width = settings.shingle_words
    threshold = Fraction(str(settings.threshold))
    for text in texts:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        shingles = (
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        )
        sets.append(
            {shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles}
        )
    components, degrees = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((components[a], components[b]))
            components = [
                low if component == high else component for component in components
            ]
    return [
        (doc_id, len(sets[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in range(len(sets))
    ]


def generate_overlapping_texts():
    rng, texts = Random(1), []
    for seed in range(25):
        base_words = generate_words(seed, rng.choice([8, 30, 60, 200]))
        texts += [
            apply_random_edits(base_words, rng, rng.randrange(5))
            for _ in range(rng.randrange(1, 9))
        ]
    edited_words = generate_words(100, 120)
    for _ in range(40):
        texts.append(edited_words := apply_random_edits(edited_words, rng, 2))
    # A shared prefix with distinct suffixes, so whether two texts match depends only on their lengths.
    texts += [
        generate_words(101, 34) + generate_words(200 + i, i % 11) for i in range(60)
    ]
    texts += [
        generate_words(300 + i, rng.randrange(1, 14), vocabulary=2) for i in range(80)
    ]
    texts = [" ".join(words) for words in texts] + [
        None,
        "",
        " \t\n",
        "A b\x0bÉ",
        "a\r\nB É ",
        "a b é",
        "a\xa0b É",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(),
        JaccardSettings(members_per_group=2),
        JaccardSettings(2, 0.3, tokens_per_group=150),
    ],
    ids=["usual", "tiny groups", "loose"],
)
def test_clusters_and_link_counts_match_brute_force(spark, settings):
    texts = generate_overlapping_texts()
    assert_same_rows(
        collect_row_counts(find_similarity_groups(documents(spark, texts), settings)),
        brute_force_clusters(texts, settings),
    )


def test_large_near_duplicate_cluster_is_linked_without_expanding_groups(
    spark, monkeypatch
):
    rng = Random(2)
    base_words = generate_words(2, 400)
    pair_counts = []

    def record_pair_count(
        groups, pairs, settings, original_fn=jaccard._qualifying_groups
    ):
        pair_counts.append(pairs.count())
        return original_fn(groups, pairs, settings)

    monkeypatch.setattr(jaccard, "_qualifying_groups", record_pair_count)
    result_df = find_similarity_groups(
        documents(spark, [apply_random_edits(base_words, rng, 3) for _ in range(3000)])
    )
    assert collect_row_counts(result_df, "component_id", "n_links") == {
        (0, 2999): 3000
    } and pair_counts == [0]


def test_groups_in_same_cluster_are_not_compared_pairwise(spark, monkeypatch):
    rng = Random(3)
    base_words = generate_words(3, 400)
    pair_counts = []

    def record_pair_count(pairs, *args, original_fn=jaccard._judged):
        pair_counts.append(pairs.count())
        return original_fn(pairs, *args)

    monkeypatch.setattr(jaccard, "_judged", record_pair_count)
    # The last few texts have so many edits that they match only part of the cluster.
    texts = [
        " ".join(apply_random_edits(base_words, rng, num_edits))
        for num_edits in [2] * 600 + [10, 11, 12]
    ]
    settings = JaccardSettings(members_per_group=2)
    assert_same_rows(
        collect_row_counts(find_similarity_groups(documents(spark, texts), settings)),
        brute_force_clusters(texts, settings),
    )
    assert sum(pair_counts) < 2 * len(texts)


def test_sample_document_clusters_match_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert assert_matches_sql(
        queries.near_duplicate_groups(spark, data_dir),
        connect_duckdb(data_dir),
        SIMILARITY_GROUPS_SQL,
    )


def test_deduplication_keeps_one_document_per_cluster_with_edge_case_rows(spark):
    long_doc = generate_words(1, 300_000)
    rows = [
        (5, " ".join(long_doc)),
        (-3, " ".join(long_doc[900:])),
        (7, "b"),
        (7, "b"),
        (7, "a"),
        (8, "B"),
        (9, "a"),
    ]
    rows += [(None, "b"), (None, "b"), (10, None), (11, None), (12, "")]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(create_docs_df(spark, rows))
    )
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(
        collect_row_counts(deduped_df, "doc_id", "size"),
        [(key, "mine") for key in (-3, 7, 9, None, None, 10, 11, 12)],
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_similarity_groups(documents(spark, [])).isEmpty()
