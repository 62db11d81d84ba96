"""Test mix targets against a reference implementation, and training order against the schedule integrals."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardvigil.llm import queries
from cardvigil.llm.mixing import (
    MixSettings,
    plan_mix,
    assign_schedules_round_robin,
    build_training_order,
    with_steps,
    word_count,
)
from cardvigil.runtime.frames import create_local_df
from cardvigil.runtime.scratch import materialize
from cardvigil.runtime.session import session_settings
from tests.llm.corpus import with_conflicting_columns, documents, sample
from tests.support import assert_same_rows, get_data_dir, collect_row_counts

DOC_SIZE_COLUMNS = {"doc_id": "bigint", "source": "string", "tokens": "bigint"}


def create_schedule_df(spark, schedules):
    return create_local_df(
        spark, schedules.items(), {"source": "string", "schedule": "array<double>"}
    )


def reference_redistributed_targets(sizes, weights):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: (sizes.total() - sum(capped.values()))
            * weight
            / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in shares
                if shares[source] > 3 * sizes[source]
            }
        ):
            return shares | capped
        capped |= newly_capped


def test_training_order_follows_schedules_regardless_of_partitioning(spark):
    rng = Random(1)
    schedules = {
        "fading": [4, 0],
        "rising": [0, 1, 5],
        "late": [0, 0, 0, 6],
        "scarce": [3],
        None: [1, 0, 0, 1],
    }
    sources = rng.choices(list(schedules), [50, 20, 15, 1, 14], k=6000)
    docs_df = create_local_df(
        spark,
        [(i, source, rng.randrange(1, 30)) for i, source in enumerate(sources)],
        DOC_SIZE_COLUMNS,
    )
    ordered_rows = build_training_order(
        plan_mix(docs_df, create_schedule_df(spark, schedules), F.col("tokens"))
    ).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )

    sizes = Counter(dict(docs_df.groupBy("source").sum("tokens").collect()))
    positions = np.linspace(0, 1, 120_001)
    curves = {
        source: np.interp(positions, np.linspace(0, 1, len(schedule)), schedule)
        for source, schedule in schedules.items()
    }
    targets = reference_redistributed_targets(
        sizes, {source: np.trapezoid(curve) for source, curve in curves.items()}
    )
    assert targets["scarce"] == 3 * sizes["scarce"]
    for source, curve in curves.items():
        for cutoff in (0.1, 0.5, 0.8, 1):
            cumulative_tokens = sum(
                row.size
                for row in ordered_rows
                if row.source == source and row.position <= cutoff
            )
            assert cumulative_tokens == pytest.approx(
                targets[source] * curve[positions <= cutoff].sum() / curve.sum(), abs=16
            )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_plan_df = plan_mix(
            docs_df.repartition(5),
            create_schedule_df(spark, schedules),
            F.col("tokens"),
        )
        assert build_training_order(repartitioned_plan_df).collect() == ordered_rows


def test_steps_follow_row_order_before_and_after_materialization(spark):
    ordered_df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "id", "repeat(sha1(string(id)), int(id / 200)) AS step"
    )
    for df in (ordered_df, materialize(ordered_df)):
        assert collect_row_counts(with_steps(df), "id - step") == {(0,): 4000}


def test_mix_handles_nulls_duplicates_and_invalid_values(spark):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", 10**12),
        (2, "a", None),
        (3, "a", -4),
        (4, "empty", 0),
    ]
    rows += [(5, "unscheduled", 7), (6, "weightless", 7)]
    schedules_df = create_schedule_df(
        spark, {"a": [None, 1], "empty": [9], "weightless": [-1, 0], "absent": [5]}
    )
    settings = MixSettings(budget=9, max_epochs=2)
    plan_df = plan_mix(
        with_conflicting_columns(create_local_df(spark, rows, DOC_SIZE_COLUMNS)),
        schedules_df,
        F.col("tokens"),
        settings,
    )
    expected = [
        (1, 20),
        (1, 20),
        (None, 2 * 10**12),
        *((doc_id, 0) for doc_id in range(2, 7)),
    ]
    assert_same_rows(
        collect_row_counts(
            plan_df.filter("row = 'mine' AND `a.b` = 'mine'"), "doc_id", "taken"
        ),
        expected,
    )
    assert build_training_order(plan_df).filter("position BETWEEN 0 AND 1").count() == 6


def test_empty_input_returns_empty_mix(spark):
    empty_df = create_local_df(spark, [], DOC_SIZE_COLUMNS)
    assert build_training_order(
        plan_mix(
            empty_df, assign_schedules_round_robin(empty_df, [[1]]), F.col("tokens")
        )
    ).isEmpty()


def test_assigns_schedules_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "a10", "a2", "é", "￮", "😀", None]
    docs_df = create_local_df(
        spark, [(0, source, 1) for source in sources[::-1] * 2], DOC_SIZE_COLUMNS
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        schedules_df = assign_schedules_round_robin(docs_df, [[0], [1], [2], [3]])
    assert dict(schedules_df.collect()) == {
        source: [i % 4] for i, source in enumerate(sources)
    }


def test_word_count_splits_only_on_ascii_whitespace(spark):
    docs_df = documents(
        spark, [None, "", " \n", "a\x0bb\x0cc\td", "a\xa0b\x1fc\u2003d", "a " * 300_000]
    )
    assert [row[0] for row in docs_df.select(word_count("text")).collect()] == [
        0,
        0,
        0,
        4,
        1,
        300_000,
    ]


def test_sample_mix_meets_targets(spark):
    sizes = Counter()
    for row in sample("documents"):
        sizes[row["source"]] += len(row["text"].encode().split())
    targets = reference_redistributed_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    mix_df = queries.curriculum_mix(spark, get_data_dir("sf0.01"))
    assert not re.search(
        "Python|Arrow", mix_df._jdf.queryExecution().executedPlan().toString()
    )
    plan_rows = mix_df.collect()
    assert len(plan_rows) == 1000 and all(
        row.taken <= 3 * row.size for row in plan_rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
