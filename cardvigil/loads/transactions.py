"""Transaction fact load. Each id is stored once, from the earliest batch date on which its valid rows agree.

Almost all ids are new and unique, so their rows are loaded directly. Only the ids are shuffled
to find candidate duplicates, and only the candidates have their content compared.

Each fact is stored with a content hash (``digest``), so checking a delivery against history reads two
narrow columns: the id to detect new rows, and the digest to detect changes to existing ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardvigil.functions.text import quoted
from cardvigil.loads.validation import to_quarantine_rows, aggregate_per_key, prepare
from cardvigil.operators.bloom import bloom_prefilter, split_by_bloom_filter
from cardvigil.operators.skew import allow_skew_split
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.frames import aggregate_by, union_all
from cardvigil.runtime.scratch import ZSTD_WRITE_OPTIONS, materialize, scratch_scope
from cardvigil.specs import TRANSACTION_FEED, FeedSpec
from cardvigil.warehouse.layout import FACT_COLUMNS, Warehouse

CONTENT_COLUMNS = [
    name for name in TRANSACTION_FEED.warehouse_columns if name != "trans_id"
]

MAX_ID_RANGES = 32

# xxhash64 skips nulls, so each value is preceded by a null indicator.
_CONTENT_HASH = (
    f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in CONTENT_COLUMNS)})"
)


def build_transaction_facts(rows: DataFrame) -> DataFrame:
    """Build validated, deduplicated facts from the delivered rows, as if loading an empty table.

    A Bloom filter selects candidate duplicates. False positives have unique ids, so they survive deduplication.
    """
    key = TRANSACTION_FEED.key
    duplicate_ids = materialize(
        aggregate_by(rows, [key], "count(*) AS sent").filter("sent > 1").select(key)
    )
    unique_rows, candidates = (
        prepare(part, TRANSACTION_FEED)
        for part in split_by_bloom_filter(rows, duplicate_ids, key)
    )
    return (
        unique_rows.filter("problem IS NULL")
        .select(*FACT_COLUMNS)
        .union(_deduplicate_transactions(allow_skew_split(candidates)))
    )


def load_transactions(warehouse: Warehouse, rows: DataFrame, load_id: str) -> None:
    """Append new facts, and quarantine invalid and conflicting rows."""
    with scratch_scope(warehouse.spark):
        prepared = _prepare_and_materialize(rows, warehouse.feeds["transactions"])
        valid = prepared.filter("problem IS NULL")
        id_occurrences = valid.selectExpr(
            "trans_id", "1 AS sent", "bigint(NULL) AS stored"
        )
        if any(write_id != load_id for write_id in warehouse.transactions.writes):
            existing = find_existing_facts(
                warehouse.transactions.before(load_id), valid
            )
            id_occurrences = id_occurrences.union(
                existing.selectExpr("trans_id", "0", "digest")
            )
        duplicate_ids = materialize(
            aggregate_by(
                id_occurrences,
                ["trans_id"],
                "sum(sent) AS sent",
                "max(stored) AS stored",
            )
            .filter("sent > IF(stored IS NULL, 1, 0)")
            .drop("sent")
        )

        # Bloom filter false positives have unique ids, so they survive deduplication.
        unique_rows, bloom_matches = split_by_bloom_filter(
            valid, duplicate_ids, "trans_id"
        )
        candidates = materialize(
            bloom_matches.join(duplicate_ids.hint("merge"), "trans_id", "left")
        )
        deduplicated = _deduplicate_transactions(candidates.filter("stored IS NULL"))
        facts = unique_rows.select(*FACT_COLUMNS).union(deduplicated)
        rejected = union_all(
            [to_quarantine_rows(prepared), _reject_conflicts(candidates, deduplicated)]
        )
        run_concurrently(
            warehouse.spark,
            lambda: append_facts(warehouse, facts, load_id),
            lambda: warehouse.set_aside(TRANSACTION_FEED.name, rejected, load_id),
        )


def append_facts(warehouse: Warehouse, facts: DataFrame, load_id: str) -> None:
    """Append facts that are known to be new."""
    metadata_exprs = (
        f"{_CONTENT_HASH} AS digest",
        f"{quoted(load_id)} AS load_id",
        "date(trans_date) AS trans_day",
    )
    warehouse.transactions.append(facts.selectExpr("*", *metadata_exprs), load_id)


def find_existing_facts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the id and digest of stored facts whose ids appear in ``incoming``, without shuffling the facts.

    Ids are roughly sequential, so each day's ids form a range, and Parquet statistics prune the history
    outside the incoming ranges. A Bloom filter is applied to the rest, so a few false positives may remain.
    """
    dated_ids = incoming.selectExpr("date(trans_date) AS day", "trans_id")
    daily_ranges = aggregate_by(dated_ids, ["day"], "min(trans_id)", "max(trans_id)")
    ranges: list[list[str]] = []
    for low, high in sorted(row[1:] for row in daily_ranges.collect()):
        if ranges and low <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], high)
        else:
            ranges.append([low, high])
    step = len(ranges) // MAX_ID_RANGES + 1
    bounds = (
        (ranges[start][0], ranges[start : start + step][-1][1])
        for start in range(0, len(ranges), step)
    )
    in_range = " OR ".join(
        f"trans_id >= {quoted(low)} AND trans_id <= {quoted(high)}"
        for low, high in bounds
    )
    return bloom_prefilter(
        stored.filter(in_range or "false").select("trans_id", "digest"),
        incoming,
        "trans_id",
    )


def _prepare_and_materialize(rows: DataFrame, feed: FeedSpec) -> DataFrame:
    """Materialize the output of `prepare`, storing only the ``delivered`` fields that cleaning changes."""
    raw_text_exprs = (
        f"delivered.{name} AS {name}_text" for name in feed.numeric_columns
    )
    cleaned = materialize(
        prepare(rows, feed).selectExpr("* EXCEPT (delivered)", *raw_text_exprs),
        ZSTD_WRITE_OPTIONS,
    )
    stored_names = feed.renames | {
        name: f"{name}_text" for name in feed.numeric_columns
    }
    raw_fields = ", ".join(
        f"{stored_names.get(name, name)} AS {name}" for name in feed.columns
    )
    return cleaned.selectExpr("*", f"struct({raw_fields}) AS delivered")


def _deduplicate_transactions(prepared: DataFrame) -> DataFrame:
    """Return one row per id, from the earliest batch date on which its valid rows agree, if there is one."""
    consistent = aggregate_per_key(prepared, TRANSACTION_FEED).filter(
        "least = greatest"
    )
    earliest = aggregate_by(
        consistent, ["trans_id"], "min(struct(batch_date, least AS content)) AS winner"
    )
    return earliest.selectExpr(
        "trans_id", "winner.content.*", "winner.batch_date"
    ).select(*FACT_COLUMNS)


def _reject_conflicts(candidates: DataFrame, deduplicated: DataFrame) -> DataFrame:
    accepted_digests = deduplicated.selectExpr(
        "trans_id", "batch_date AS won_on", f"{_CONTENT_HASH} AS won"
    )
    reason = f"""CASE WHEN stored IS NULL AND (won IS NULL OR batch_date < won_on) THEN 'conflicting_rows'
                      WHEN {_CONTENT_HASH} != nvl(stored, won) THEN 'contradicts_fact' END"""
    return to_quarantine_rows(
        candidates.join(
            allow_skew_split(accepted_digests).hint("merge"), "trans_id", "left"
        ),
        reason,
    )
