"""Exact top-k inner product search, pruned by vector norm and by partial sums.

Based on Teflioudi et al., "LEMP" (2015), and Li et al., "FEXIPRO" (2017):

- Vectors are scanned in descending norm order. A query stops at the first vector whose
  Cauchy-Schwarz bound is below the query's current k-th best score.
- Vectors are rotated onto the right singular vectors of the collection, which preserves inner products
  and concentrates energy in the leading components. The inner product of those components, plus the
  product of the residual norms, is an upper bound on the score; only pairs with a high enough bound are scored.

The collection is range-partitioned into blocks by norm. Every query first searches the block with the
largest norms to get a score threshold (``floor``), then only the blocks that can reach that threshold.
A task holds one block of vectors and one batch of queries, so neither input has to fit in memory. A
block is shuffled once per batch of queries that search it, and not at all if every query prunes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cardvigil.llm.columns import quoted_col, deduplicate_by_id, total
from cardvigil.runtime.frames import create_empty_df, aggregate_by
from cardvigil.runtime.scratch import materialize, materialize_job

HEAD_ENERGY = 0.85
"""Minimum fraction of the collection's total squared norm captured by the components in the partial sum."""

_ROUNDING_TOLERANCE = 1e-9
_PAIRS_PER_STEP = 1 << 20
_HIT_COLUMNS = ["query_id", "vec_id", "score"]


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    exclude_own: bool = False,
    values_per_block: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need an integer id in ``key`` and an array in ``vector``. Scores are exact longs if both
    arrays are integral, and doubles otherwise. Ties go to the smaller id. ``exclude_own`` skips the
    vector with the same id as the query. ``values_per_block`` limits task memory without affecting the result.

    Vectors with fewer dimensions are zero-padded. A row is dropped if its id or vector is null, if a
    component is null or not finite, or if its squared norm overflows the score type. Rows are deduplicated
    by id, keeping the greatest vector. Other columns are ignored. The result is empty if either input is.
    """
    if k < 1:
        raise ValueError("k must be positive")
    element_types = (
        df.schema[vector].dataType.elementType for df in (queries, vectors)
    )
    number = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )

    def run_search() -> DataFrame:
        valid_dfs = (
            materialize(_filter_valid_vectors(df, key, vector, number))
            for df in (queries, vectors)
        )
        return _search(*valid_dfs, k, exclude_own, number, values_per_block)

    return materialize_job(vectors.sparkSession, run_search)


def _filter_valid_vectors(
    rows: DataFrame, key: str, vector: str, number: str
) -> DataFrame:
    rows = rows.select(
        quoted_col(key).cast("long").alias("id"),
        quoted_col(vector).cast(f"array<{number}>").alias("vector"),
    )
    squares = F.transform("vector", lambda value: value.cast("double") * value)
    max_norm = float(2**63 if number == "long" else np.finfo(float).max) ** 0.5 * (
        1 - _ROUNDING_TOLERANCE
    )
    with_norms = deduplicate_by_id(rows, "id", "vector").withColumn(
        "norm", F.sqrt(total(squares))
    )
    return with_norms.filter(F.col("norm") < max_norm)


def _search(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_own: bool,
    number: str,
    values_per_block: int,
) -> DataFrame:
    (n_queries, query_dim), (n_vectors, dim) = (
        df.selectExpr("count(*)", "max(size(vector))").first()
        for df in (queries, vectors)
    )
    if not n_queries or not n_vectors:
        return create_empty_df(
            vectors.sparkSession,
            {"query_id": "long", "rank": "int", "vec_id": "long", "score": number},
        )
    dim = max(dim, query_dim, 1)
    rows_per_tile = max(values_per_block // dim, 1)
    rotation, head_dim = _compute_principal_axes(vectors, dim)

    by_norm = vectors.repartitionByRange(
        -(-n_vectors // rows_per_tile), F.desc("norm"), "id"
    )
    blocks = materialize(by_norm.withColumn("block", F.spark_partition_id()))

    def search_tile(query_batch: pa.Table, block: pa.Table) -> pa.Table:
        return _scan_block(query_batch, block, rotation, head_dim, k, exclude_own)

    def search_blocks(visits: DataFrame, target_blocks: DataFrame) -> DataFrame:
        left, right = _build_tile_inputs(visits, target_blocks, rows_per_tile)
        tiles = left.groupBy("visit", "batch").cogroup(right.groupBy("block", "batch"))
        return tiles.applyInArrow(
            search_tile, f"query_id long, vec_id long, score {number}"
        )

    # Materialize so that Spark doesn't constant-fold the block column, which would remove the join key.
    initial_visits = materialize(
        queries.selectExpr("*", "0 AS block", "double('-inf') AS floor")
    )
    initial_hits = materialize(
        _select_top_k(search_blocks(initial_visits, blocks.filter("block = 0")), k)
    )
    block_max_norms = materialize(
        aggregate_by(blocks.filter("block > 0"), ["block"], "max(norm) AS longest")
    )
    if not (last_block := block_max_norms.selectExpr("max(block)").first()[0]):
        return initial_hits

    thresholds = initial_hits.filter(f"rank = {k}").selectExpr(
        "query_id AS id", "double(score) AS kth"
    )
    visits = (
        queries.join(thresholds, "id", "left")
        .selectExpr(
            "*",
            "nvl(kth, double('-inf')) AS floor",
            f"explode(sequence(1, {last_block})) AS block",
        )
        .join(block_max_norms, "block")
        .filter(f"norm * longest * {1 + _ROUNDING_TOLERANCE}D >= floor")
    )
    return _select_top_k(
        search_blocks(visits, blocks.filter("block > 0")).unionByName(
            initial_hits.drop("rank")
        ),
        k,
    )


def _build_tile_inputs(
    visits: DataFrame, blocks: DataFrame, rows_per_tile: int
) -> tuple[DataFrame, DataFrame]:
    """Hash each block's queries into batches of about ``rows_per_tile`` and replicate the block for each batch."""
    batch_counts = materialize(
        aggregate_by(
            visits, ["block"], f"int(ceil(count(*) / {rows_per_tile})) AS batches"
        )
    )
    query_batches = visits.join(batch_counts, "block").selectExpr(
        "block AS visit",
        "int(pmod(xxhash64(id), batches)) AS batch",
        "id AS query_id",
        "vector AS query",
        "floor",
    )
    batch_expr = "explode(sequence(0, batches - 1)) AS batch"
    return query_batches, blocks.join(batch_counts, "block").selectExpr(
        "block", batch_expr, "id", "vector"
    )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _compute_principal_axes(vectors: DataFrame, dim: int) -> tuple[np.ndarray, int]:
    """Return the collection's right singular vectors and the number needed to capture `HEAD_ENERGY`.

    They are computed from the Gram matrix, which is aggregated across tasks and has only ``dim`` squared entries.
    """
    scale = vectors.selectExpr("max(norm)").first()[0] or 1.0

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dim, dim))
        for batch in batches:
            rows = _to_matrix(batch["vector"], dim) / scale
            gram += rows.T @ rows
        cells = np.flatnonzero(gram)
        yield pa.record_batch({"cell": cells, "value": gram.ravel()[cells]})

    partial_grams = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    sums = aggregate_by(partial_grams, ["cell"], "sum(value) AS value").toArrow()
    gram = np.zeros(dim * dim)
    gram[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    axes, energies, _ = np.linalg.svd(gram.reshape(dim, dim))
    return (
        axes,
        int(np.searchsorted(np.cumsum(energies), HEAD_ENERGY * energies.sum())) + 1,
    )


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), dim), values.dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _compute_bounding_vectors(
    rows: np.ndarray, rotation: np.ndarray, head_dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's norm and bounding vector: its leading rotated components followed by the residual norm.

    The inner product of two bounding vectors is the partial sum plus the Cauchy-Schwarz bound on the remainder.
    A final component adds a tolerance for rounding error.
    """
    rotated = rows @ rotation
    norms = np.linalg.norm(rows, axis=1) * (1 + _ROUNDING_TOLERANCE)
    residual_norms = np.linalg.norm(rotated[:, head_dim:], axis=1)
    return norms, np.column_stack(
        (rotated[:, :head_dim], residual_norms, norms * _ROUNDING_TOLERANCE**0.5)
    )


def _limit_duplicate_vectors(
    ids: np.ndarray, rows: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return the indices of up to ``max_copies`` rows per distinct vector, keeping the smallest ids as they win ties."""
    group_ids = np.unique(
        rows.view(f"V{rows.strides[0]}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, group_ids))
    return order[_index_within_groups(group_ids[order]) < max_copies]


def _index_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its run of equal values in a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _scan_block(
    query_batch: pa.Table,
    block: pa.Table,
    rotation: np.ndarray,
    head_dim: int,
    k: int,
    exclude_own: bool,
) -> pa.Table:
    """Return each query's top ``k`` hits in one block, excluding scores below the query's threshold."""
    queries = _to_matrix(query_batch["query"].combine_chunks(), len(rotation))
    vectors = _to_matrix(block["vector"].combine_chunks(), len(rotation))
    query_ids = query_batch["query_id"].to_numpy()
    thresholds = query_batch["floor"].to_numpy().copy()
    ids = block["id"].to_numpy()
    top_hits = [
        np.empty(0, np.int64),
        np.empty(0, np.int64),
        np.empty(0, vectors.dtype),
    ]
    if not len(queries) or not len(vectors):
        return pa.table(top_hits, _HIT_COLUMNS)

    query_norms, query_bounds = _compute_bounding_vectors(queries, rotation, head_dim)
    norms, vector_bounds = _compute_bounding_vectors(vectors, rotation, head_dim)
    pending = _limit_duplicate_vectors(ids, vectors, k + 1)
    pending = pending[np.argsort(-norms[pending], kind="stable")]
    chunk_size = 2 * k
    while len(pending) and len(
        active := np.flatnonzero(query_norms * norms[pending[0]] >= thresholds)
    ):
        chunk_size = max(1, min(2 * chunk_size, _PAIRS_PER_STEP // len(active)))
        chunk = pending[:chunk_size]
        pending = pending[chunk_size:]
        rows, columns = np.nonzero(
            query_bounds[active] @ vector_bounds[chunk].T >= thresholds[active, None]
        )
        query_idx = active[rows]
        vector_idx = chunk[columns]
        scores = _products(queries, query_idx, vectors, vector_idx)
        is_hit = (scores >= thresholds[query_idx]) & ~(
            exclude_own & (query_ids[query_idx] == ids[vector_idx])
        )

        new_hits = query_idx[is_hit], ids[vector_idx[is_hit]], scores[is_hit]
        merged = [
            np.concatenate(parts) for parts in zip(top_hits, new_hits, strict=True)
        ]
        order = np.lexsort((merged[1], -merged[2], merged[0]))
        ranks = _index_within_groups(merged[0][order])
        top_hits, kth_idx = [column[order[ranks < k]] for column in merged], order[
            ranks == k - 1
        ]
        thresholds[merged[0][kth_idx]] = merged[2][kth_idx]
    return pa.table([query_ids[top_hits[0]], *top_hits[1:]], _HIT_COLUMNS)


def _products(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute exact inner products for the given row pairs, using the unrotated vectors."""
    scores = np.empty(len(left_idx), left.dtype)
    chunk_size = max(1, _PAIRS_PER_STEP // left.shape[1])
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(scores), chunk_size)
    ):
        scores[chunk] = np.einsum(
            "ij,ij->i", left[left_idx[chunk]], right[right_idx[chunk]]
        )
    return scores
