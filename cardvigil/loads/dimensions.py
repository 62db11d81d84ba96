"""SCD Type 2 loads for the client, account, card and terminal dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardvigil.functions.text import quoted
from cardvigil.loads.validation import (
    get_accepted_rows,
    to_quarantine_rows,
    aggregate_per_key,
    prepare,
)
from cardvigil.operators import scd2
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.frames import collect_distinct_dates, aggregate_by, union_all
from cardvigil.runtime.scratch import materialize, scratch_scope
from cardvigil.specs import TERMINAL_FEED, TERMINALS, DimensionSpec
from cardvigil.warehouse.layout import Warehouse


def build_bank_history(copies: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build an SCD2 history from scratch out of bank table snapshots, each identified by ``extract_date``."""
    return scd2.extract_versions(
        scd2.merge(scd2.to_updates(copies, spec, "extract_date"), spec)
    )


def build_terminal_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD2 terminal history from scratch out of the delivered snapshots."""
    return scd2.extract_versions(
        scd2.merge(_get_terminal_updates(prepare(snapshots, TERMINAL_FEED)), TERMINALS)
    )


def load_bank_snapshots(
    warehouse: Warehouse, copies: DataFrame, spec: DimensionSpec, load_id: str
) -> None:
    """Merge full snapshots of a bank table into its history, and write control totals to the bank log."""
    with scratch_scope(warehouse.spark):
        updates = scd2.to_updates(copies, spec, "extract_date")
        merged = materialize(
            scd2.merge(updates, spec, warehouse.history(spec).before(load_id))
        )
        rejected = merged.filter("outcome = 'rejected'").selectExpr(
            "copy_date AS batch_date",
            "IF(effective_from IS NULL, 'undated_change', 'stale_change') AS reason",
            f"to_json(struct({spec.key}, {', '.join(spec.attributes)}, effective_from AS changed_on)) AS record",
        )
        run_concurrently(
            warehouse.spark,
            lambda: _write_versions(warehouse, merged, spec, load_id),
            lambda: warehouse.set_aside(spec.name, rejected, load_id),
        )
        warehouse.bank_log.append(
            _compute_control_totals(updates, merged, spec, load_id),
            f"{load_id}/{spec.name}",
        )


def load_terminals(
    warehouse: Warehouse,
    snapshots: DataFrame,
    load_id: str,
    spec: DimensionSpec = TERMINALS,
) -> None:
    """Merge terminal snapshots into their history, and quarantine invalid, conflicting and stale rows."""
    with scratch_scope(warehouse.spark):
        prepared = prepare(snapshots, warehouse.feeds["terminals"])
        history = warehouse.history(spec).before(load_id)
        updates = _get_terminal_updates(prepared)
        if spec.track_removals:
            snapshot_keys = prepared.selectExpr(
                "terminal_id", "batch_date AS copy_date"
            )
            updates = union_all(
                [
                    updates,
                    scd2.detect_deletes(
                        snapshot_keys,
                        history,
                        spec,
                        collect_distinct_dates(snapshots, "file_date"),
                    ),
                ]
            )
        merged = materialize(scd2.merge(updates, spec, history))

        conflicting = aggregate_per_key(prepared, TERMINAL_FEED).filter(
            "least != greatest"
        )
        stale = merged.filter("outcome = 'rejected'")
        rejected_keys = conflicting.selectExpr(
            "terminal_id", "batch_date", "'conflicting_rows' AS refusal"
        ).unionByName(
            stale.selectExpr(
                "terminal_id", "copy_date AS batch_date", "'stale_change' AS refusal"
            )
        )
        rejected = to_quarantine_rows(
            prepared.join(rejected_keys, ["terminal_id", "batch_date"], "left"),
            "nvl(problem, refusal)",
        )
        run_concurrently(
            warehouse.spark,
            lambda: _write_versions(warehouse, merged, spec, load_id),
            lambda: warehouse.set_aside(spec.name, rejected, load_id),
        )


def _get_terminal_updates(prepared: DataFrame) -> DataFrame:
    return scd2.to_updates(
        get_accepted_rows(prepared, TERMINAL_FEED), TERMINALS, "batch_date"
    )


def _write_versions(
    warehouse: Warehouse, merged: DataFrame, spec: DimensionSpec, load_id: str
) -> None:
    """Replace current versions and append closed ones in one atomic write, so readers see both or neither."""
    versions = scd2.extract_versions(merged).withColumn(
        "load_id", F.expr(f"coalesce(load_id, {quoted(load_id)})")
    )
    warehouse.history(spec).replace_partitions(versions, [False], load_id)


def _compute_control_totals(
    updates: DataFrame, merged: DataFrame, spec: DimensionSpec, load_id: str
) -> DataFrame:
    outcomes = merged.filter("outcome != 'kept'").selectExpr("copy_date", "outcome")
    return aggregate_by(
        union_all([updates.selectExpr("copy_date", "'seen' AS outcome"), outcomes]),
        ["copy_date"],
        "count_if(outcome = 'seen') AS source_rows",
        "count_if(outcome = 'new') AS new_keys",
        "count_if(outcome = 'changed') AS changed_keys",
        "count_if(outcome = 'rejected') AS rejected_changes",
    ).selectExpr(
        "*",
        f"'{spec.name}' AS dimension",
        "copy_date AS extract_date",
        "source_rows - new_keys - changed_keys - rejected_changes AS unchanged_keys",
        f"{quoted(load_id)} AS load_id",
    )
