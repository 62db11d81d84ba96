"""Mix sources according to target weights that vary during training, using only built-in Spark functions.

A source's *schedule* gives its weight at evenly spaced points from the start of training (position 0)
to the end (position 1). Weights are linearly interpolated between these points.

1. The integral of a schedule is the source's overall weight and determines its target token count.
2. Each source's documents are put in a seeded random order, repeated once per epoch, and sampled
   until the target is reached.
3. The normalized integral up to a position is the schedule's CDF. Its inverse maps the middle token
   of each document copy to a training position.
4. A range-partitioned sort by position interleaves all sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardvigil.llm.columns import let, quoted_col, prefix_sums, temp_column_name
from cardvigil.runtime.frames import aggregate_by
from cardvigil.runtime.scratch import materialize

_ROWS_PER_BUCKET = 100_000


@dataclass(frozen=True)
class MixSettings:
    """Mix settings. ``budget`` is a multiple of the corpus token count, and ``max_epochs`` caps copies per document."""

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "budget must not be negative and max_epochs must be positive"
            )


def word_count(text: str) -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(quoted_col(text), F.lit(r"\S+")), F.lit(0)).cast(
        "long"
    )


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]], source: str = "source"
) -> DataFrame:
    """Assign a ``schedule`` to each distinct ``source`` round-robin, in code point order with null last.

    Sources are indexed within range partitions, so this scales to any number of sources.
    """
    sources = (
        documents.select(quoted_col(source).alias("source"))
        .distinct()
        .orderBy(F.asc_nulls_last("source"))
    )
    indexed_sources = materialize(
        sources.selectExpr(
            "*", "spark_partition_id() AS part", "monotonically_increasing_id() AS id"
        )
    )
    partition_offsets = aggregate_by(
        indexed_sources, ["part"], "count(*) AS sources", "min(id) AS first"
    ).selectExpr("part", "sum(sources) OVER (ORDER BY part) - sources - first AS shift")
    schedule_array = F.array(
        *(
            F.array(*(F.lit(float(weight)) for weight in schedule))
            for schedule in schedules
        )
    )
    schedule_idx = ((F.col("id") + F.col("shift")) % len(schedules)).cast("int")
    return indexed_sources.join(partition_offsets, "part").select(
        "source", schedule_array[schedule_idx].alias("schedule")
    )


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    size: Column,
    settings: MixSettings = MixSettings(),
    *,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add or replace ``size``, ``source_size``, ``target``, ``taken`` and ``positions`` (one per sampled copy).

    ``size`` is a document's token count, and ``schedules`` has one ``schedule`` array per ``source``. Targets
    are capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources
    by weight. Each source's sampled token count is within half a document of its target.

    Returns one row per input row and is deterministic regardless of partitioning. Null is treated as a regular
    source. Documents with a null, zero or negative size and sources without a schedule are never sampled. Null
    and negative weights count as 0. If a source has several schedules, the greatest is used. Rows with
    duplicate or null ids are treated as separate documents.
    """
    # Wrap the source in an array to make the join key null-safe, so the join and the window share a shuffle.
    rows = documents.select(
        F.struct("*").alias("row"),
        F.array(quoted_col(source)).alias("source"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        quoted_col(key).alias("id"),
    ).withColumn("ticket", F.xxhash64(F.lit(settings.seed), "id", "size"))

    # Bucket each source by the leading bits of the ticket hash, which preserves the order within the source.
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_bits = max(
        2 * num_partitions, documents.count() // _ROWS_PER_BUCKET
    ).bit_length()
    rows = rows.withColumn("bucket", F.shiftright("ticket", 64 - bucket_bits))
    bucket_sizes = materialize(
        aggregate_by(rows, ["source", "bucket"], "sum(size) AS size")
    )
    bucket_offsets = bucket_sizes.selectExpr(
        "source",
        "bucket",
        "sum(size) OVER (PARTITION BY source ORDER BY bucket) - size AS offset",
    ).join(_compute_source_targets(bucket_sizes, schedules, settings), "source")

    bucket_window = (
        Window.partitionBy("source", "bucket")
        .orderBy("ticket", "id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.col("offset") + F.sum("size").over(bucket_window) - F.col("size") / 2
    joined = rows.join(materialize(bucket_offsets), ["source", "bucket"]).withColumn(
        "middle", midpoint
    )

    epochs = F.sequence(F.lit(0), F.lit(settings.max_epochs - 1))
    token_offsets = F.transform(
        epochs, lambda epoch: joined.middle + epoch * joined.source_size
    )
    sampled_offsets = F.filter(
        token_offsets, lambda offset: (offset <= joined.target) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled_offsets,
        lambda offset: _position(
            offset / joined.target, joined.schedule, joined.demand
        ),
    )
    added_cols = ["size", "source_size", "target", "taken", "positions"]
    plan = joined.withColumn("positions", positions).withColumn(
        "taken", F.col("size") * F.size("positions")
    )
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in added_cols
    )
    return plan.select(*passthrough_cols, *added_cols)


def build_training_order(plan: DataFrame, key: str = "doc_id") -> DataFrame:
    """Explode a `plan_mix` result into one row per sampled copy with its zero-based ``epoch``, sorted by ``position``."""
    copies = plan.drop("epoch", "position").select(
        "*", F.posexplode("positions").alias("epoch", "position")
    )
    return copies.drop("positions").orderBy("position", quoted_col(key))


def with_steps(df: DataFrame) -> DataFrame:
    """Add or replace ``step``, the zero-based row index in a table written from `build_training_order`.

    Spark reads files by size rather than by name, so this column preserves the order downstream.
    Input that is not read directly from Parquet files is materialized first.
    """
    file_col = temp_column_name()
    index_col = temp_column_name()
    offset_col = temp_column_name()
    try:
        metadata = df.metadataColumn("_metadata")
        with_metadata = df.withColumns(
            {file_col: metadata["file_path"], index_col: metadata["row_index"]}
        )
    except AnalysisException:
        return with_steps(materialize(df))
    file_offsets = aggregate_by(
        with_metadata, [file_col], f"max({index_col}) + 1 AS rows"
    ).selectExpr(
        file_col,
        f"sum(rows) OVER (ORDER BY length({file_col}), {file_col}) - rows AS {offset_col}",
    )
    indexed = with_metadata.join(materialize(file_offsets), file_col).withColumn(
        "step", F.col(offset_col) + F.col(index_col)
    )
    return indexed.drop(file_col, index_col, offset_col)


def _compute_source_targets(
    bucket_sizes: DataFrame, schedules: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each source's size, token target, schedule and ``demand`` (the schedule's cumulative integral)."""
    weights = aggregate_by(
        schedules.filter("size(schedule) > 0"), ["source"], "max(schedule) AS given"
    ).selectExpr(
        "array(source) AS source",
        "transform(IF(size(given) = 1, concat(given, given), given), w -> greatest(nanvl(w, 0D), 0D)) AS schedule",
    )
    segment_areas = F.expr(
        "transform(schedule, (w, i) -> nvl(w + get(schedule, i - 1), 0D) / 2 / (size(schedule) - 1))"
    )
    sources = materialize(
        aggregate_by(bucket_sizes, ["source"], "sum(size) AS source_size")
        .join(
            weights.withColumn("demand", prefix_sums(segment_areas)), "source", "left"
        )
        .selectExpr(
            "*",
            "nvl(element_at(demand, -1), 0D) AS weight",
            f"{settings.max_epochs}D * source_size AS most",
        )
    )

    # Water-filling: raise the tokens per unit of weight until the uncapped sources absorb the remaining budget.
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= F.col("most")
        remaining_budget = settings.budget * F.sum("source_size") - F.sum(
            F.when(is_capped, F.col("most")).otherwise(0)
        )
        # Decimal sums are order-independent, so partitioning can't change a target through rounding error.
        uncapped_weight = F.sum(
            F.when(~is_capped, F.col("weight").cast("decimal(38,18)"))
        )
        (next_rate,) = sources.select(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()
        if next_rate is None or next_rate <= rate:
            return sources.withColumn(
                "target", F.least(F.col("weight") * rate, "most")
            ).drop("weight", "most")
        rate = next_rate


def _position(fraction: Column, schedule: Column, cumulative_areas: Column) -> Column:
    """Evaluate the schedule's inverse CDF at ``fraction`` by solving a quadratic within the matching segment."""

    def invert(target_area: Column) -> Column:
        def solve(segment: Column) -> Column:
            remainder = target_area - cumulative_areas[segment]
            weight = schedule[segment]
            slope = schedule[segment + 1] - schedule[segment]
            root = F.sqrt(
                F.greatest(
                    weight * weight + 2 * slope * remainder * num_segments, F.lit(0.0)
                )
            )
            return F.least(
                segment / num_segments + 2 * remainder / (weight + root), F.lit(1.0)
            )

        return let(
            F.size(F.filter(cumulative_areas, lambda area: area < target_area)) - 1,
            solve,
        )

    num_segments = F.size(schedule) - 1
    return let(fraction * F.element_at(cumulative_areas, -1), invert)
