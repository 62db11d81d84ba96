"""Fraud scoring with a random forest trained on analyst review labels."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardvigil.functions.text import quoted
from cardvigil.functions.times import date_literal, midnight_literal
from cardvigil.models.features import FEATURES
from cardvigil.operators.bloom import bloom_prefilter
from cardvigil.runtime.frames import aggregate_by
from cardvigil.runtime.scratch import materialize
from cardvigil.warehouse.layout import Warehouse
from cardvigil.warehouse.table import Table

EXAMPLES_PER_TASK = 500_000
_NUM_SCORE_BINS = 10_000
_MODEL_COLUMNS = {
    "model": "string",
    "split": "date",
    "training_verdicts": "bigint",
    "held_out_verdicts": "bigint",
    "held_out_frauds": "bigint",
    "held_out_auc": "double",
}


def get_model_log(warehouse: Warehouse) -> Table:
    """Return the model log: one row per training run, with its model directory and held-out metrics."""
    return warehouse.table("meta_fraud_models", _MODEL_COLUMNS)


def train(
    warehouse: Warehouse, features: DataFrame, labels: DataFrame, split_date: date
) -> None:
    """Train on data known before ``split_date``, save the model, and log its metrics on facts from that date on."""
    labelled = materialize(
        bloom_prefilter(features, labels, "trans_id").join(labels, "trans_id")
    )
    train_df = labelled.filter(
        f"trans_date < {midnight_literal(split_date)} AND review_date < {date_literal(split_date)}"
    )
    train_count = train_df.count()
    model = None
    model_id = None
    if train_count:
        # Bootstrap samples are drawn per partition, so fix the partitioning and row order for reproducibility.
        partitioned = train_df.repartition(
            train_count // EXAMPLES_PER_TASK + 1, "trans_date", "amt"
        ).sortWithinPartitions("trans_date", "is_fraud", *FEATURES)
        classifier = RandomForestClassifier(
            numTrees=30, maxDepth=7, minInstancesPerNode=3, seed=1
        )
        model = classifier.fit(
            _assemble_features(partitioned).selectExpr(
                "features", "double(is_fraud) AS label"
            )
        )
        model_id = uuid4().hex
        model.write().save(f"{warehouse.location}/models/{model_id}")
    metrics = compute_auc(
        _predict_scores(
            model, labelled.filter(f"trans_date >= {midnight_literal(split_date)}")
        )
    )
    get_model_log(warehouse).append(
        metrics.selectExpr(
            f"{quoted(model_id) if model_id else 'NULL'} AS model",
            f"{date_literal(split_date)} AS split",
            f"{train_count} AS training_verdicts",
            *(f"{column} AS held_out_{column}" for column in metrics.columns),
        )
    )


def score(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Score transactions from 0 to 1 using the latest saved model."""
    model_log = get_model_log(warehouse)
    if not model_log.writes:
        raise LookupError("No fraud model has been trained in this warehouse")
    model_id = model_log.written_by(model_log.writes[-1]).first().model
    model = (
        RandomForestClassificationModel.load(f"{warehouse.location}/models/{model_id}")
        if model_id
        else None
    )
    return _predict_scores(model, features).selectExpr(
        "trans_id", "trans_date", "score"
    )


def compute_auc(scored: DataFrame) -> DataFrame:
    """Compute ``verdicts``, ``frauds`` and ``auc`` from rows with ``is_fraud`` and a ``score`` from 0 to 1.

    Scores are aggregated into a fixed number of bins, so only the bins need sorting.
    """
    bins = aggregate_by(
        scored.selectExpr(f"int(score * {_NUM_SCORE_BINS}) AS level", "is_fraud"),
        ["level"],
        "count_if(is_fraud) AS bad",
        "count_if(NOT is_fraud) AS good",
    ).selectExpr("*", "sum(good) OVER (ORDER BY level) - good / 2 AS good_below")
    return bins.selectExpr(
        "nvl(sum(bad + good), 0) AS verdicts",
        "nvl(sum(bad), 0) AS frauds",
        "try_divide(sum(bad * good_below), double(sum(bad)) * sum(good)) AS auc",
    )


def _assemble_features(features: DataFrame) -> DataFrame:
    """Add the feature vector, imputing nulls with -1. Features are non-negative, so trees can isolate it."""
    feature_exprs = ", ".join(f"nvl({name}, -1)" for name in FEATURES)
    return features.withColumn(
        "features", array_to_vector(F.expr(f"array({feature_exprs})"))
    )


def _predict_scores(
    model: RandomForestClassificationModel | None, features: DataFrame
) -> DataFrame:
    """Add the fraud probability as ``score``, defaulting to 0.5 if there were no labels to train a model on."""
    if model is None:
        return features.selectExpr("*", "0.5D AS score")
    predictions = model.transform(_assemble_features(features))
    return predictions.withColumn(
        "score", F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0))
    )
