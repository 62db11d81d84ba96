"""Client segmentation using k-means on standardised card usage features."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardvigil.functions.times import is_night
from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.frames import create_local_df, aggregate_by
from cardvigil.warehouse.layout import Warehouse
from cardvigil.warehouse.table import Table

CLIENT_FEATURES = ("log_count", "log_amt", "cash_share", "night_share")

# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 3

_MODEL_COLUMNS = {
    "habit": "string",
    "mean": "double",
    "scale": "double",
    "centres": "array<double>",
}


def build_client_features(facts: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute `CLIENT_FEATURES` for each client, pre-aggregating facts by card before joining to owners."""
    card_totals = aggregate_by(
        facts.filter("amt IS NOT NULL AND trans_date IS NOT NULL"),
        ["card_key"],
        "count(*) AS facts",
        "sum(amt) AS amt",
        "count_if(oper_type = 'WITHDRAW') AS cash",
        f"count_if({is_night('trans_date')}) AS nights",
    )
    return aggregate_by(
        card_totals.join(
            owners.selectExpr("card_key", "client_id").distinct(), "card_key"
        ),
        ["client_id"],
        "ln(1 + sum(facts)) AS log_count",
        "ln(1 + double(sum(amt)) / sum(facts)) AS log_amt",
        "sum(cash) / sum(facts) AS cash_share",
        "sum(nights) / sum(facts) AS night_share",
    )


def model(warehouse: Warehouse) -> Table:
    """Return the model table: each feature's mean, scale factor and standardised centroid coordinates."""
    return warehouse.table("model_client_segments", _MODEL_COLUMNS)


def fit_segments(warehouse: Warehouse, features: DataFrame, segments: int) -> None:
    """Fit and save the scaling and centroids. ``features`` is scanned repeatedly, so materialize it first."""
    scaling_exprs = (
        f"struct(avg({name}), IF(min({name}) < max({name}), 1 / stddev_pop({name}), 0D))"
        for name in CLIENT_FEATURES
    )
    scaling = dict(
        zip(CLIENT_FEATURES, features.selectExpr(*scaling_exprs).first(), strict=True)
    )
    centroids = [[0.0] * len(CLIENT_FEATURES)]
    if any(scale for _, scale in scaling.values()):
        standardised = ", ".join(
            _standardise_sql(name, *scaling[name]) for name in CLIENT_FEATURES
        )
        vectors = features.select(
            array_to_vector(F.expr(f"array({standardised})")).alias("features")
        )
        fit_tasks = (
            partial(KMeans(k=segments, seed=seed, tol=0.01).fit, vectors)
            for seed in range(NUM_INITIALIZATIONS)
        )
        centroids = min(
            run_concurrently(warehouse.spark, *fit_tasks),
            key=lambda fit: fit.summary.trainingCost,
        ).clusterCenters()
    rows = [
        (
            name,
            mean or 0.0,
            scale,
            [float(centroid[axis]) for centroid in sorted(map(tuple, centroids))],
        )
        for axis, (name, (mean, scale)) in enumerate(scaling.items())
    ]
    model(warehouse).replace(create_local_df(warehouse.spark, rows, _MODEL_COLUMNS))


def assign(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest saved centroid. Segments are numbered by increasing activity."""
    model_rows = sorted(model(warehouse).read().collect())
    distances = (
        " + ".join(
            f"pow({_standardise_sql(row.habit, row.mean, row.scale)} - {row.centres[segment]!r}D, 2)"
            for row in model_rows
        )
        for segment in range(len(model_rows[0].centres))
    )
    candidates = ", ".join(
        f"struct({distance} AS distance, {i} AS segment)"
        for i, distance in enumerate(distances)
    )
    return features.selectExpr(
        "*", f"array_min(array({candidates})).segment AS segment"
    )


def _standardise_sql(column: str, mean: float, scale: float) -> str:
    return f"({column} - {mean!r}D) * {scale!r}D"
