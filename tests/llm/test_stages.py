"""Test stage checkpointing and resuming after a failure."""

import pytest

from cardvigil.llm.stages import OutputMismatchError, compute_files_digest, run_stages
from tests.support import collect_row_counts


def even(rows):
    return rows.filter("id % 2 = 0")


def negated(rows):
    return rows.selectExpr("-id AS id")


def failing(rows):
    return rows.selectExpr("IF(id = 8, raise_error('storage is down'), id) AS id")


def list_visible_entries(directory):
    return sorted(path.name for path in directory.glob("[!.]*"))


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path):
    def run(first_stage, second_stage):
        return collect_row_counts(
            run_stages(
                spark.range(10),
                [("even", first_stage), ("negated", second_stage)],
                str(tmp_path),
                "ten",
            )
        )

    with pytest.raises(Exception, match="storage is down"):
        run(even, failing)
    assert {"1-even", "2-negated"}.intersection(list_visible_entries(tmp_path)) == {
        "1-even"
    }
    assert (
        run(failing, negated)
        == run(failing, failing)
        == {(-i,): 1 for i in range(0, 10, 2)}
    )


def test_rejects_checkpoints_from_different_inputs_or_stages(spark, tmp_path):
    assert run_stages(spark.range(0), [("even", even)], str(tmp_path), "none").isEmpty()
    for stages, input_fingerprint in ([("even", even)], "ten"), (
        [("negated", negated)],
        "none",
    ):
        with pytest.raises(OutputMismatchError):
            run_stages(spark.range(10), stages, str(tmp_path), input_fingerprint)
    assert list_visible_entries(tmp_path) == ["1-even", "recipe.json"]


def test_digest_changes_only_when_table_files_change(spark, tmp_path):
    def compute_digest():
        return compute_files_digest(spark.read.parquet(f"{tmp_path}/rows"))

    spark.range(3).write.parquet(f"{tmp_path}/rows")
    initial_digest = compute_digest()
    recomputed_digest = compute_digest()
    spark.range(3).write.mode("append").parquet(f"{tmp_path}/rows")
    assert initial_digest == recomputed_digest != compute_digest()
