"""Build SCD Type 2 history from successive full snapshots of a source.

Whether a row is a change depends on the version that is current when its snapshot is applied, and
so on every earlier snapshot. Instead of joining once per snapshot, each key's rows are collected
in a single shuffle and applied in order. A key has one row per snapshot, so group size is bounded
by the number of snapshots merged at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame

from cardvigil.functions.times import date_literal
from cardvigil.runtime.frames import create_empty_df, aggregate_by, union_all
from cardvigil.specs import MAX_DATE, MIN_DATE, Columns, DimensionSpec


def history_columns(spec: DimensionSpec) -> Columns:
    """Return the history schema: the version columns, the end reason and the ID of the inserting load."""
    return {**spec.version_columns, "end_reason": "string", "load_id": "string"}


def get_current_versions(history_df: DataFrame) -> DataFrame:
    return history_df.filter("NOT deleted_flg")


def to_updates(
    snapshots_df: DataFrame, spec: DimensionSpec, snapshot_date_col: str
) -> DataFrame:
    """Convert snapshot rows to the input schema of `merge`; ``snapshot_date_col`` orders the snapshots."""
    source_names = spec.source_names
    attributes_sql = ", ".join(
        f"{source_names[name]} AS {name}" for name in spec.attributes
    )
    return snapshots_df.selectExpr(
        f"{source_names[spec.key]} AS {spec.key}",
        f"{snapshot_date_col} AS copy_date",
        f"CAST({spec.date_column} AS date) AS changed_on",
        f"struct({attributes_sql}) AS attributes",
    )


def detect_deletes(
    keys_df: DataFrame,
    history_df: DataFrame,
    spec: DimensionSpec,
    snapshot_dates: Sequence[date],
) -> DataFrame:
    """Return a tombstone (an update without attributes) for each snapshot in which a key goes missing.

    ``keys_df`` holds the key and ``copy_date`` of every snapshot row, including rejected rows.
    """
    first_date_sql = date_literal(snapshot_dates[0]) if snapshot_dates else "NULL"
    date_pairs_sql = ", ".join(
        date_literal(day) for pair in pairwise(snapshot_dates) for day in pair
    )
    next_date_sql = (
        f"try_element_at(CAST(map({date_pairs_sql}) AS map<date, date>), copy_date)"
    )
    expected_df = union_all(
        [
            keys_df.selectExpr(
                spec.key, f"{next_date_sql} AS copy_date", "false AS present"
            ),
            get_current_versions(history_df).selectExpr(
                spec.key,
                f"CAST({first_date_sql} AS date) AS copy_date",
                "false AS present",
            ),
            keys_df.selectExpr(spec.key, "copy_date", "true AS present"),
        ]
    ).filter(f"{spec.key} IS NOT NULL AND copy_date IS NOT NULL")
    return (
        aggregate_by(
            expected_df, [spec.key, "copy_date"], "bool_or(present) AS present"
        )
        .filter("NOT present")
        .selectExpr(spec.key, "copy_date", "copy_date AS changed_on")
    )


def merge(
    updates_df: DataFrame, spec: DimensionSpec, history_df: DataFrame | None = None
) -> DataFrame:
    """Merge updates into an SCD2 history, which is empty by default.

    A change closes the current version on the change date and opens a new one. It is rejected
    if that date is null or precedes the start of the current version.

    Returns the history columns, ``copy_date`` and ``outcome``:

    * ``kept``: a version that was current before the merge; it may now be closed.
    * ``new``, ``changed``: a version opened by the snapshot. Its ``load_id`` is null.
    * ``rejected``: the values of a change that was not applied and created no version.

    Previously closed versions are immutable and are not returned.
    """
    if history_df is None:
        history_df = create_empty_df(updates_df.sparkSession, history_columns(spec))
    # Each key starts from its latest stored version, or from a tombstone if that version was deleted.
    stored_df = history_df.filter(
        "NOT deleted_flg OR end_reason = 'removed'"
        if spec.track_removals
        else "NOT deleted_flg"
    )
    stored_df = stored_df.selectExpr(
        spec.key,
        "IF(deleted_flg, effective_to, effective_from) AS changed_on",
        f"IF(deleted_flg, NULL, struct({', '.join(spec.attributes)})) AS attributes",
        "version_no",
        "load_id",
    )
    update_struct = "struct(copy_date, changed_on, attributes, load_id)"
    grouped_df = aggregate_by(
        union_all([updates_df, stored_df]),
        [spec.key],
        f"sort_array(collect_list(IF(version_no IS NULL, {update_struct}, NULL))) AS seen",
        f"max_by({update_struct}, version_no) AS stored",
        "coalesce(max(version_no + IF(attributes IS NULL, 1, 0)), 1) AS first_no",
    )
    return grouped_df.selectExpr(
        spec.key,
        "first_no",
        f"posexplode({_merge_versions_sql(spec)}) AS (position, event)",
    ).selectExpr(
        spec.key,
        "IF(event.outcome = 'rejected', NULL, first_no + position) AS version_no",
        "event.opened.attributes.*",
        "event.opened.changed_on AS effective_from",
        f"coalesce(event.closed.changed_on, {date_literal(MAX_DATE)}) AS effective_to",
        "event.closed IS NOT NULL AS deleted_flg",
        """CASE WHEN event.closed.attributes IS NOT NULL THEN 'changed'
                    WHEN event.closed IS NOT NULL THEN 'removed' END AS end_reason""",
        "event.opened.load_id",
        "event.opened.copy_date",
        "event.outcome",
    )


def extract_versions(merged_df: DataFrame) -> DataFrame:
    """Return the history rows of a `merge` result, excluding rejected changes."""
    return merged_df.filter("outcome != 'rejected'").drop("copy_date", "outcome")


def struct_diff_sql(old_struct: str, new_struct: str, labels: Mapping[str, str]) -> str:
    """Build SQL for a null-safe diff of two structs; ``labels`` maps field names to output labels.

    The expression yields an array of ``attribute``, ``old_value`` and ``new_value``, all as strings.
    """
    fields_sql = ", ".join(
        f"struct('{label}' AS attribute, string({old_struct}.{name}) AS old_value, string({new_struct}.{name}) AS new_value)"
        for name, label in labels.items()
    )
    return (
        f"filter(array({fields_sql}), field -> NOT field.old_value <=> field.new_value)"
    )


def _merge_versions_sql(spec: DimensionSpec) -> str:
    """Build SQL that applies a key's ``seen`` updates to its ``stored`` version, yielding versions and rejections."""
    latest = "try_element_at(state.accepted, -1)"
    if spec.null_is_a_value:
        is_changed = f"NOT {latest}.attributes <=> row.attributes"
    else:
        non_null_changed = " OR ".join(
            f"{latest}.attributes.{name} != row.attributes.{name}"
            for name in spec.attributes
        )
        is_changed = f"({latest}.attributes IS NULL) != (row.attributes IS NULL) OR {non_null_changed}"
    first_version = (
        f"struct(row.copy_date AS copy_date, coalesce(row.changed_on, {date_literal(MIN_DATE)}) AS changed_on,"
        " row.attributes AS attributes, row.load_id AS load_id)"
    )
    updates_type = _updates_type(spec)
    return f"""
        aggregate(
            seen,
            struct(CAST(array_compact(array(stored)) AS {updates_type}) AS accepted,
                   CAST(array() AS {updates_type}) AS rejected),
            (state, row) -> CASE
                WHEN ({is_changed}) IS NOT TRUE THEN state
                WHEN {latest} IS NULL THEN struct(array({first_version}) AS accepted, state.rejected AS rejected)
                WHEN row.changed_on >= {latest}.changed_on
                    THEN struct(state.accepted || array(row) AS accepted, state.rejected AS rejected)
                ELSE struct(state.accepted AS accepted, state.rejected || array(row) AS rejected)
            END,
            state -> filter(
                transform(state.accepted, (row, i) -> struct(
                    row AS opened,
                    get(state.accepted, i + 1) AS closed,
                    CASE WHEN row.copy_date IS NULL THEN 'kept'
                         WHEN get(state.accepted, i - 1).attributes IS NULL THEN 'new'
                         ELSE 'changed' END AS outcome))
                || transform(state.rejected, row -> struct(row AS opened, NULL AS closed, 'rejected' AS outcome)),
                event -> event.opened.attributes IS NOT NULL))
    """


def _updates_type(spec: DimensionSpec) -> str:
    column_types = spec.version_columns
    attributes_ddl = ", ".join(
        f"{name}: {column_types[name]}" for name in spec.attributes
    )
    return f"array<struct<copy_date: date, changed_on: date, attributes: struct<{attributes_ddl}>, load_id: string>>"
