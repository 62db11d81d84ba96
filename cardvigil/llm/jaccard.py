"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

The method follows Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021), with
groups formed by sorting instead of learning. A *token* is the 64-bit hash of a shingle, and two sets
are *linked* if their similarity meets the threshold.

1. Identical shingle sets are deduplicated, and a prefix filter drops sets that cannot have a match.
2. Tokens that occur in only one set are dropped. Sets with the same size and remaining tokens, such as
   copies of a page with different timestamps, are merged into one *member*.
3. Similar members are packed into groups of bounded size, each stored with the union of its tokens.
4. A member's overlap with that union is an upper bound on its overlap with any member of the group. Only
   groups whose bound meets the threshold are compared exactly. The comparison is also skipped for two
   groups so similar that all their members are guaranteed to link.
5. The matrix has a second level: groups that are this close to a common centre form a *family*, which
   is compared as a unit. This keeps the cost linear for near-duplicates, however many groups they span.

Each task counts the links it finds and reduces them to star edges, so the full pair list is never materialized.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardvigil.llm.batches import flat_map, make_slice_udf
from cardvigil.llm.columns import (
    quoted_col,
    deduplicate_by_id,
    sanitized_text_col,
    temp_column_name,
)
from cardvigil.llm.words import hash_ngrams, hash_words, sorted_distinct
from cardvigil.operators.bloom import bloom_prefilter
from cardvigil.operators.graphs import connected_components
from cardvigil.operators.skew import allow_skew_split
from cardvigil.runtime.frames import aggregate_by
from cardvigil.runtime.scratch import materialize, materialize_job

_TOKENS_PER_PREFIX_EXTENSION = 6
_PAIR_COLUMNS = ["asking", "asked"]
_SIZE_COLUMNS = ("least_size", "greatest_size")


@dataclass(frozen=True)
class JaccardSettings:
    """Shingle length, similarity threshold and group size limits. The limits never affect the result."""

    shingle_words: int = 5
    threshold: float = 0.75
    members_per_group: int = 256
    tokens_per_group: int = 1 << 16

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1] and shingle_words must be positive"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, so that all comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def least_overlap(self, size: str) -> str:
        """Return SQL for the minimum overlap a set of ``size`` needs with a match, which is also the match's minimum size."""
        numerator, denominator = self.ratio
        return f"int(({numerator} * {size} + {denominator - 1}) DIV {denominator})"

    def links(self, overlap: str, size_sum: str) -> str:
        """Return a SQL predicate for whether two sets with the given overlap and sum of sizes meet the threshold."""
        numerator, denominator = self.ratio
        return (
            f"{numerator + denominator}L * ({overlap}) >= {numerator}L * ({size_sum})"
        )


def find_similarity_groups(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts directly linked documents.

    A text shorter than one shingle is treated as a single shingle. Null or blank text has no shingles
    and no links. Ids must be integers. Rows with a null id are dropped, and the rest are deduplicated
    by id, keeping the greatest text. Other columns are ignored, and empty input gives an empty result.
    """
    texts = documents.select(
        quoted_col(key).cast("long").alias("doc_id"),
        sanitized_text_col(text).alias("text"),
    )
    return materialize_job(
        documents.sparkSession,
        lambda: _run_similarity_join(
            deduplicate_by_id(texts, "doc_id", "text"), settings
        ),
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each `find_similarity_groups` component, with all its columns.

    Rows with a null id can't be compared and are all kept. At most one row is kept for each non-null id.
    """
    duplicate_id_col = temp_column_name()
    groups = find_similarity_groups(documents, settings, key, text)
    duplicates = materialize(
        groups.filter("doc_id != component_id").select(
            F.col("doc_id").alias(duplicate_id_col)
        )
    )
    deduplicated = deduplicate_by_id(documents, key, text).join(
        duplicates, quoted_col(key) == F.col(duplicate_id_col), "left_anti"
    )
    return deduplicated.union(documents.filter(quoted_col(key).isNull()))


def _run_similarity_join(texts: DataFrame, settings: JaccardSettings) -> DataFrame:
    sketch_udf = make_slice_udf(
        partial(_compute_sketches, settings),
        "struct<size: bigint, digest: binary, head: array<bigint>>",
    )
    sketches = materialize(
        texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    sets = materialize(
        aggregate_by(
            sketches.filter("size > 0"),
            ["digest", "size"],
            "min(doc_id) AS set_id",
            "count(*) AS copies",
        )
    )
    profiles = materialize(
        _collect_shared_tokens(
            texts, materialize(_apply_prefix_filter(sets, sketches, settings)), settings
        )
    )
    members = materialize(
        aggregate_by(
            profiles,
            ["profile", "size"],
            "min(set_id) AS member",
            "sum(copies) AS weight",
            "first(tokens) AS tokens",
        )
    )
    star_edges = materialize(
        _build_star_edges(materialize(_groups(members, settings)), settings)
    )

    # Sets within a member overlap on exactly its tokens, which may or may not be enough to link them to each other.
    member_links = (
        members.selectExpr(
            "profile",
            "member",
            "weight",
            f"{settings.links('size(tokens)', '2 * size')} AS is_clique",
        )
        .join(
            aggregate_by(star_edges, ["member"], "sum(links) AS links"),
            "member",
            "left",
        )
        .join(
            connected_components(star_edges.select("member", "tie")), "member", "left"
        )
    )
    set_links = profiles.join(member_links, "profile").selectExpr(
        "set_id",
        "IF(is_clique OR links > 0, nvl(component, member), set_id) AS component",
        "nvl(links, 0) + IF(is_clique, weight - copies, 0) AS links",
    )
    sets_with_links = sets.drop("size").join(set_links, "set_id", "left")
    return sketches.join(sets_with_links, "digest", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, set_id, doc_id) AS component_id",
        "nvl(copies - 1, 0) + nvl(links, 0) AS n_links",
    )


def _hash_shingle_sets(
    settings: JaccardSettings, texts: pa.Array
) -> Iterator[np.ndarray]:
    for words in hash_words(texts):
        yield sorted_distinct(
            hash_ngrams(words, min(settings.shingle_words, max(len(words), 1)))
        )


def _compute_sketches(settings: JaccardSettings, texts: pa.Array) -> Iterator[tuple]:
    """Yield each set's size, digest and prefix (``head``).

    The prefix contains the set's smallest tokens: as many as a matching set may be missing, plus an extension.
    """
    numerator, denominator = settings.ratio
    for tokens in _hash_shingle_sets(settings, texts):
        max_missing = len(tokens) * (denominator - numerator) // denominator
        extension = 1 + (len(tokens) - max_missing) // _TOKENS_PER_PREFIX_EXTENSION
        yield len(tokens), xxhash.xxh3_128_digest(tokens), tokens[
            : max_missing + extension
        ]


def _apply_prefix_filter(
    sets: DataFrame, sketches: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Drop sets whose prefixes rule out any match, so that most tokens are never shuffled.

    The smallest shared tokens of two linked sets appear in both prefixes, at least as many as the shorter extension.
    """
    prefix_tokens = sketches.selectExpr(
        "doc_id", "xxhash64(digest) AS tag", "head"
    ).selectExpr("*", "explode(head) AS token")
    token_stats = aggregate_by(
        prefix_tokens,
        ["token"],
        "min(doc_id) AS set_id",
        "min(tag) = max(tag) AS in_one_set",
    )
    unshared_counts = aggregate_by(
        token_stats.filter("in_one_set"), ["set_id"], "count(*) AS unshared"
    )
    return (
        sets.join(unshared_counts, "set_id", "left")
        .filter(f"nvl(unshared, 0) <= size - {settings.least_overlap('size')}")
        .select("set_id", "size", "copies")
    )


def _collect_shared_tokens(
    texts: DataFrame, sets: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return the sets with enough shared tokens to link, adding those ``tokens`` (rarest first) and a ``profile`` hash."""
    shingle_udf = make_slice_udf(partial(_hash_shingle_sets, settings), "array<bigint>")
    prefiltered = bloom_prefilter(
        texts.withColumnRenamed("doc_id", "set_id"), sets, "set_id"
    )
    candidate_texts = prefiltered.join(sets, "set_id", "left_semi")
    postings = materialize(
        candidate_texts.select("set_id", F.explode(shingle_udf("text")).alias("token"))
    )
    shared_tokens = allow_skew_split(
        aggregate_by(postings, ["token"], "count(*) AS holders").filter("holders > 1")
    )
    sorted_tokens_expr = (
        "sort_array(collect_list(struct(holders, token))).token AS tokens"
    )
    return (
        aggregate_by(
            postings.join(shared_tokens, "token"), ["set_id"], sorted_tokens_expr
        )
        .join(sets, "set_id")
        .filter(f"size(tokens) >= {settings.least_overlap('size')}")
        .selectExpr(
            "*",
            "concat(hex(xxhash64(size, tokens)), '-', hex(xxhash64(tokens, size))) AS profile",
        )
    )


def _groups(members: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Build the token-group matrix, with one row per group.

    Sorting by two MinHash values, one over the common tokens and one over the rare tokens, places similar
    members next to each other. Range partitioning splits even the largest family of near-duplicates evenly.
    ``probes`` are the rare tokens: the rarest token that two linked sets share is a probe of both.
    """
    sorted_members = members.selectExpr(
        "member",
        "size",
        "weight",
        "tokens",
        f"size(tokens) - {settings.least_overlap('size')} + 1 AS n_probes",
        "array_max(slice(tokens, n_probes, size(tokens))) AS common_hash",
        "array_max(slice(tokens, 1, n_probes)) AS rare_hash",
    ).orderBy("common_hash", "rare_hash", "size", "member")
    packed_groups = sorted_members.drop("common_hash", "rare_hash").mapInArrow(
        partial(_pack_groups, settings),
        "members array<struct<member: bigint, size: bigint, weight: bigint, tokens: array<bigint>, n_probes: int>>,"
        " token_union array<bigint>, centre array<bigint>, radius bigint",
    )
    return packed_groups.selectExpr(
        "members[0].member AS group_id",
        "array_min(members.size) AS least_size",
        "array_max(members.size) AS greatest_size",
        "aggregate(members.weight, 0L, (so_far, weight) -> so_far + weight) AS weight",
        "array_distinct(flatten(transform(members, m -> slice(m.tokens, 1, m.n_probes)))) AS probes",
        "*",
    )


def _pack_groups(
    settings: JaccardSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sorted members into groups, ending a group when it is full or the next member is dissimilar to its first.

    ``centre`` contains the tokens found in a majority of members. ``radius`` is the maximum number of those
    tokens missing from any one member.
    """
    for batch in batches:
        offsets, leader_tokens, n_tokens = [], set(), 0
        for row_idx, token_list in enumerate(batch["tokens"]):
            tokens = token_list.values.to_numpy().tolist()
            n_tokens += len(tokens)
            is_similar = 2 * len(leader_tokens.intersection(tokens)) >= max(
                len(tokens), len(leader_tokens)
            )
            if (
                not is_similar
                or n_tokens > settings.tokens_per_group
                or row_idx - offsets[-1] >= settings.members_per_group
            ):
                offsets.append(row_idx)
                leader_tokens, n_tokens = set(tokens), len(tokens)
        groups = pa.ListArray.from_arrays(
            pa.array([*offsets, len(batch)], pa.int32()), batch.to_struct_array()
        )
        if offsets:
            summaries = zip(
                *(_summarize_group(group.values) for group in groups), strict=True
            )
            yield pa.record_batch(
                [groups, *map(pa.array, summaries)],
                ["members", "token_union", "centre", "radius"],
            )


def _summarize_group(members: pa.StructArray) -> tuple[np.ndarray, np.ndarray, int]:
    union = sorted_distinct(members.field("tokens").flatten().to_numpy())
    incidence = _build_incidence_matrix(members, union)
    is_central = 2 * incidence.sum(axis=0) > len(incidence)
    return (
        union,
        union[is_central],
        int(is_central.sum() - incidence[:, is_central].sum(axis=1).min()),
    )


def _build_star_edges(groups: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Build star edges from ``member`` to ``tie``, with link counts in ``links``.

    Candidate pairs are resolved at the family level where possible, then at the group level, then member by member.
    """
    family_groups = materialize(_with_families(groups, settings))
    summary_exprs = (
        "first(centre) AS centre",
        "max(radius) AS radius",
        "max(greatest_size) AS greatest_size",
    )
    families = allow_skew_split(
        aggregate_by(family_groups, ["family"], *summary_exprs, "sum(weight) AS weight")
    )
    postings = family_groups.selectExpr(
        "explode(probes) AS token", "family", "group_id", "is_alone", *_SIZE_COLUMNS
    )
    candidates = _find_candidate_family_pairs(postings, settings)
    family_pairs = materialize(
        _judged(candidates.drop("token").distinct(), families, "family", settings)
    )

    unresolved = family_pairs.filter("NOT all_link")
    to_split = candidates.filter("NOT both_alone").join(
        unresolved.filter("NOT both_alone"), _PAIR_COLUMNS, "left_semi"
    )
    group_pairs = materialize(
        _judged(
            _find_candidate_group_pairs(to_split, postings, settings),
            groups,
            "group_id",
            settings,
        )
    )

    to_verify = (
        unresolved.filter("both_alone")
        .select(_PAIR_COLUMNS)
        .union(group_pairs.filter("NOT all_link").select(_PAIR_COLUMNS))
    )
    comparisons = _qualifying_groups(groups, to_verify, settings)
    return (
        flat_map(
            comparisons,
            partial(_compare_with_group, settings.ratio),
            "member long, tie long, links long",
        )
        .union(
            _compute_bulk_links(
                family_groups, group_pairs.filter("all_link"), "group_id"
            )
        )
        .union(
            _compute_bulk_links(
                family_groups, family_pairs.filter("all_link"), "family"
            )
        )
        .union(_compute_intra_family_links(family_groups))
    )


def _with_families(groups: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Assign each group a ``family``, that family's ``centre`` and its ``radius`` from it, dropping member tokens.

    Groups are bucketed by the MinHash of their centre (``kin``). A bucket's ``core`` contains the tokens found in a
    majority of its centres, so it is at most twice the average centre size. A group is *tight* around a core if its
    bounds guarantee that it fully links with a group of the same radius and set size, so any two tight groups do too.
    These form a family, identified by their smallest group id. Every other group is a singleton (``is_alone``).
    """

    def is_tight_sql(centre: str, radius: str) -> str:
        return settings.links(f"size({centre}) - 2 * {radius}", "2 * greatest_size")

    bucketed = groups.selectExpr("*", "nvl(array_min(centre), group_id) AS kin")
    tight_centres = bucketed.filter(is_tight_sql("centre", "radius")).select(
        "kin", "centre"
    )
    bucket_sizes = materialize(
        aggregate_by(tight_centres, ["kin"], "count(*) AS voters").filter("voters > 1")
    )
    centre_tokens = allow_skew_split(
        tight_centres.join(bucket_sizes, "kin")
    ).selectExpr("kin", "voters", "explode(centre) AS token")
    majority_tokens = aggregate_by(
        centre_tokens, ["kin", "voters", "token"], "count(*) AS votes"
    ).filter("2 * votes > voters")
    cores = materialize(
        aggregate_by(majority_tokens, ["kin"], "collect_list(token) AS core")
    )

    max_missing = (
        "array_max(transform(members, m -> bigint(size(array_except(core, m.tokens)))))"
    )
    summaries = materialize(
        bucketed.join(cores, "kin", "left")
        .selectExpr("*", f"IF(core IS NULL, NULL, {max_missing}) AS distance")
        .selectExpr(
            "*", f"({is_tight_sql('core', 'distance')}) IS NOT TRUE AS is_alone"
        )
        .selectExpr(
            "* EXCEPT (members, token_union, centre, radius, core, distance)",
            "IF(is_alone, centre, core) AS centre",
            "IF(is_alone, radius, distance) AS radius",
            "members.member AS member_ids",
        )
    )
    family_ids = allow_skew_split(
        aggregate_by(
            summaries.filter("NOT is_alone"), ["kin"], "min(group_id) AS least"
        )
    )
    return (
        summaries.join(family_ids, "kin", "left")
        .selectExpr("*", "IF(is_alone, group_id, least) AS family")
        .drop("least")
    )


def _find_candidate_family_pairs(
    postings: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Return family pairs (``asking``, ``asked``) that pass the size filter, with one row per shared probe ``token``."""
    family_struct = "struct(family, is_alone, min(least_size) AS least_size, max(greatest_size) AS greatest_size) AS a"
    family_postings = aggregate_by(
        postings, ["token", "family", "is_alone"], family_struct
    ).select("token", "a")
    return (
        family_postings.join(family_postings.toDF("token", "b"), "token")
        .filter(f"a.family < b.family AND {_size_filter_sql(settings)}")
        .selectExpr(
            "token",
            "a.family AS asking",
            "b.family AS asked",
            "a.is_alone AND b.is_alone AS both_alone",
        )
    )


def _find_candidate_group_pairs(
    family_pairs: DataFrame, postings: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Expand family pairs into the group pairs (``asking``, ``asked``) that share a probe and pass the size filter."""
    group_postings = postings.select(
        "token", "family", F.struct("group_id", *_SIZE_COLUMNS)
    )
    return (
        family_pairs.join(
            group_postings.toDF("token", "asking", "a"), ["token", "asking"]
        )
        .join(group_postings.toDF("token", "asked", "b"), ["token", "asked"])
        .filter(_size_filter_sql(settings))
        .selectExpr("a.group_id AS asking", "b.group_id AS asked")
        .distinct()
    )


def _size_filter_sql(settings: JaccardSettings) -> str:
    alias_pairs = (("a", "b"), ("b", "a"))
    return " AND ".join(
        f"{left}.greatest_size >= {settings.least_overlap(f'{right}.least_size')}"
        for left, right in alias_pairs
    )


def _judged(
    pairs: DataFrame, clusters: DataFrame, key: str, settings: JaccardSettings
) -> DataFrame:
    """Add weights to group or family pairs, and flag ``all_link`` where the overlap lower bound meets the threshold."""
    summaries = clusters.selectExpr(
        key, "struct(centre, radius, greatest_size, weight)"
    )
    overlap_lower_bound = (
        "size(array_intersect(a.centre, b.centre)) - a.radius - b.radius"
    )
    all_link = settings.links(overlap_lower_bound, "a.greatest_size + b.greatest_size")
    return (
        pairs.join(summaries.toDF("asking", "a"), "asking")
        .join(summaries.toDF("asked", "b"), "asked")
        .selectExpr(
            *pairs.columns,
            "a.weight AS asking_weight",
            "b.weight AS asked_weight",
            f"{all_link} AS all_link",
        )
    )


def _compute_bulk_links(
    family_groups: DataFrame, pairs: DataFrame, key: str
) -> DataFrame:
    """Compute the equivalent of `_compare_with_group` for fully linked group or family pairs, using only their weights."""
    directed_links = pairs.selectExpr(
        f"stack(2, asking, asked_weight, asked, asking_weight) AS ({key}, links)"
    )
    linked_groups = family_groups.join(
        allow_skew_split(aggregate_by(directed_links, [key], "sum(links) AS links")),
        key,
    )
    return linked_groups.selectExpr("explode(member_ids)", key, "links").union(
        pairs.selectExpr("asked", "asking", "0L")
    )


def _compute_intra_family_links(family_groups: DataFrame) -> DataFrame:
    """Link each member to all documents in the other groups of its family."""
    tight_groups = family_groups.filter("NOT is_alone")
    family_weights = allow_skew_split(
        aggregate_by(tight_groups, ["family"], "sum(weight) AS total")
    )
    return tight_groups.join(family_weights, "family").selectExpr(
        "explode(member_ids)", "family", "total - weight"
    )


def _qualifying_groups(
    groups: DataFrame, pairs: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Pair each group's ``members`` with the ``queries`` that the overlap upper bound cannot prune."""
    overlap_upper_bound = "size(array_intersect(token_union, q.tokens))"
    min_match_size = f"greatest(least_size, {settings.least_overlap('q.size')})"
    may_link = settings.links(overlap_upper_bound, f"q.size + {min_match_size}")
    cross_group_queries = (
        pairs.selectExpr("asking", "asked AS group_id")
        .join(groups.selectExpr("group_id AS asking", "members AS queries"), "asking")
        .join(groups.select("group_id", "token_union", "least_size"), "group_id")
        .selectExpr(
            "group_id", f"explode(array(filter(queries, q -> {may_link}))) AS queries"
        )
        .filter("size(queries) > 0")
    )
    comparisons = (
        allow_skew_split(cross_group_queries)
        .join(groups.select("group_id", "members"), "group_id")
        .select("queries", "members")
    )
    return comparisons.union(
        groups.filter("size(members) > 1").selectExpr("members AS queries", "members")
    )


def _compare_with_group(
    ratio: tuple[int, int], queries: pa.ListScalar, members: pa.ListScalar
) -> Iterator[tuple[int, int, int]]:
    """Compare queries with a group's members by exact Jaccard similarity.

    For each query or member with a link, yields its id, the smallest id in its connected component, and
    the number of documents it links with. Components and counts are local to this comparison.
    """
    (numerator, denominator), left, right = ratio, queries.values, members.values
    vocabulary = sorted_distinct(right.field("tokens").flatten().to_numpy())
    overlap = (
        _build_incidence_matrix(left, vocabulary)
        @ _build_incidence_matrix(right, vocabulary).T
    ).astype(np.int64)
    size_sums = np.add.outer(
        left.field("size").to_numpy(), right.field("size").to_numpy()
    )

    combined = pa.concat_arrays([left, right])
    ids, first_idx, inverse = np.unique(
        combined.field("member").to_numpy(), return_index=True, return_inverse=True
    )
    adjacency = np.zeros((len(ids), len(ids)), bool)
    adjacency[np.ix_(inverse[: len(left)], inverse[len(left) :])] = (
        numerator + denominator
    ) * overlap >= numerator * size_sums
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    roots = np.arange(len(ids))
    while (
        new_roots := np.minimum(roots, np.where(adjacency, roots, len(ids)).min(axis=1))
    ).sum() < roots.sum():
        roots = new_roots[new_roots]
    n_links = adjacency @ combined.field("weight").to_numpy()[first_idx]
    return zip(
        ids[n_links > 0].tolist(),
        ids[roots][n_links > 0].tolist(),
        n_links[n_links > 0].tolist(),
        strict=True,
    )


def _build_incidence_matrix(
    members: pa.StructArray, vocabulary: np.ndarray
) -> np.ndarray:
    """Build the member-by-token incidence matrix, using a float type wide enough to keep token counts exact."""
    token_lists = members.field("tokens")
    tokens = token_lists.flatten().to_numpy()
    rows = np.repeat(
        np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
    )
    columns = np.searchsorted(vocabulary, tokens).clip(max=len(vocabulary) - 1)
    in_vocabulary = vocabulary[columns] == tokens
    matrix = np.zeros(
        (len(token_lists), len(vocabulary)),
        np.float32 if len(vocabulary) < 2**24 else np.float64,
    )
    matrix[rows[in_vocabulary], columns[in_vocabulary]] = 1
    return matrix
