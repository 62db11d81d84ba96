"""Pipeline that converts raw documents to token ids in training order.

Each stage takes a session, the previous stage's output and the source table directory. All but the last
preserve their input columns. See the operators' docstrings for how nulls and duplicates are handled;
in short, a stage only drops a row for its stated purpose.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvigil.llm.columns import temp_column_name
from cardvigil.llm.jaccard import drop_near_duplicates
from cardvigil.llm.mixing import (
    plan_mix,
    assign_schedules_round_robin,
    build_training_order,
    with_steps,
    word_count,
)
from cardvigil.llm.queries import CURRICULUM, table, toxicity_lexicon
from cardvigil.llm.secret_scan import redact_secrets
from cardvigil.llm.stages import compute_files_digest, run_stages
from cardvigil.llm.tokenization import Tokenizer
from cardvigil.llm.toxicity import drop_toxic
from cardvigil.runtime.scratch import IterationCheckpointer
from cardvigil.runtime.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a lexicon learned from the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every secret and update ``n_chars``. No documents are dropped."""
    spans_col = temp_column_name()
    masked_df = redact_secrets(docs, spans=spans_col)
    if "n_chars" in docs.columns:
        length = F.when(F.size(spans_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        masked_df = masked_df.withColumn("n_chars", length)
    return masked_df.drop(spans_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the curriculum weights, and sort them into training order."""
    packed_df = docs.select(
        F.struct("*").alias("document"),
        "doc_id",
        "source",
        word_count("text").alias("size"),
    )
    plan = plan_mix(
        packed_df, assign_schedules_round_robin(docs, CURRICULUM), F.col("size")
    )
    return build_training_order(plan).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with token ids, verified by a round trip. ``step`` is the position in training order."""
    return Tokenizer.load().encode(with_steps(docs), verify=True).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result as Parquet in the shared checkpoint folder."""
    docs = table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def prepare(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Like `run`, but save each result in ``output_dir``. A rerun resumes after the last completed stage."""
    docs = table(spark, sf_dir, "documents")
    labels = table(spark, sf_dir, "labels")
    stages = [(name, partial(stage, spark, sf_dir=sf_dir)) for name, stage in STAGES]
    return run_stages(
        docs,
        stages,
        output_dir,
        inputs=f"{compute_files_digest(docs)} {compute_files_digest(labels)}",
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into token ids in training order."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder, or that of a run which is to go on",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardvigil").setLevel(logging.INFO)
    prepare(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
