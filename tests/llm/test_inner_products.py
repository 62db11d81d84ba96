"""Test the pruned top-k inner product search against brute-force scoring."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from cardvigil.llm import inner_products, queries
from cardvigil.llm.inner_products import top_inner_products
from cardvigil.llm.sql import TOP_INNER_PRODUCTS_SQL
from cardvigil.runtime.frames import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    get_data_dir,
    collect_row_counts,
)


def table(spark, rows, element_type="bigint"):
    return create_local_df(
        spark, rows, {"vec_id": "bigint", "embedding": f"array<{element_type}>"}
    )


def generate_skewed_vectors(count, dim):
    """Generate vectors with widely varying norms and per-dimension variances, which pruning relies on."""
    rng = np.random.default_rng(1)
    return (
        rng.normal(size=(count, dim))
        * 0.7 ** np.arange(dim)
        * rng.lognormal(3, 1, (count, 1))
    )


@pytest.mark.parametrize(
    ("number", "values_per_block"),
    [("bigint", 1 << 20), ("bigint", 200), ("double", 1000)],
)
def test_top_k_matches_brute_force(spark, number, values_per_block):
    vectors = generate_skewed_vectors(600, 8).astype(
        np.int64 if number == "bigint" else float
    )
    vectors[::3], vectors[5::50] = vectors[np.abs(vectors).sum(axis=1).argmax()], 0
    expected = []
    for query_id in range(0, 600, 5):
        scores = (vectors * vectors[query_id]).sum(axis=1).tolist()
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:4]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    vectors_df = table(spark, enumerate(vectors.tolist()), number)
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    result_df = top_inner_products(
        queries_df, vectors_df, 4, exclude_own=True, values_per_block=values_per_block
    )
    assert_same_rows(collect_row_counts(result_df), expected)


def test_pruning_skips_most_pairs(monkeypatch):
    vectors = generate_skewed_vectors(5000, 16)
    pair_counts = []
    original_fn = inner_products._products
    monkeypatch.setattr(
        inner_products,
        "_products",
        lambda *args: pair_counts.append(len(args[1])) or original_fn(*args),
    )
    query_table = pa.table(
        {
            "query_id": range(100),
            "query": vectors[:100].tolist(),
            "floor": [-np.inf] * 100,
        }
    )
    block = pa.table({"id": range(5000), "vector": vectors.tolist()})
    assert (
        len(inner_products._scan_block(query_table, block, np.eye(16), 4, 5, False))
        == 500
    )
    assert sum(pair_counts) < 0.02 * 100 * 5000


def test_blocks_are_replicated_once_per_query_batch(spark):
    blocks_df = spark.range(3).selectExpr(
        "int(id) AS block", "id", "array(id) AS vector"
    )
    probes_df = spark.range(41).selectExpr(
        "int(id DIV 40) AS block", "id", "array(id) AS vector", "0D AS floor"
    )
    queries_df, replicas_df = inner_products._build_tile_inputs(
        probes_df, blocks_df, rows_per_tile=10
    )
    assert collect_row_counts(replicas_df, "block") == {
        (0,): 4,
        (1,): 1,
    } and collect_row_counts(queries_df, "visit") == {(0,): 40, (1,): 1}
    assert (
        collect_row_counts(queries_df, "visit", "batch").keys()
        <= collect_row_counts(replicas_df, "block", "batch").keys()
    )


def test_search_uses_only_equi_joins(spark, monkeypatch):
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    vectors_df = table(spark, [(i, [i, 1]) for i in range(20)])
    top_inner_products(vectors_df, vectors_df, k=2, values_per_block=20)
    assert plans and not any(
        "NestedLoopJoin" in plan or "CartesianProduct" in plan for plan in plans
    )


def test_handles_null_duplicate_and_invalid_vectors(spark):
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (2, [-9.0]),
        (3, []),
        (4, None),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [float("inf"), 1.0]),
        (8, [1e200, 1.0]),
    ]
    vectors_df = with_conflicting_columns(table(spark, rows, "double"))
    result_df = top_inner_products(
        vectors_df.filter("vec_id NOT IN (2, 3)"), vectors_df, k=5
    )
    assert_same_rows(
        collect_row_counts(result_df), [(1, 1, 1, 5.0), (1, 2, 2, 3.0), (1, 3, 3, 0.0)]
    )


def test_large_integer_scores_are_exact(spark):
    vectors_df = table(spark, [(i, [2**30, i]) for i in range(100)])
    assert collect_row_counts(
        top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, k=1)
    ) == {(1, 1, 99, 2**60 + 99): 1}


def test_empty_candidates_return_no_rows(spark):
    assert top_inner_products(table(spark, [(1, [1])]), table(spark, []), k=5).isEmpty()


def test_sample_embedding_ranking_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert (
        assert_matches_sql(
            queries.nearest_embeddings(spark, data_dir),
            connect_duckdb(data_dir),
            TOP_INNER_PRODUCTS_SQL,
        )
        == 50
    )
