"""Run pipeline stages with checkpointing, so that an interrupted job resumes after its last completed stage."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardvigil.runtime.filesystem import Folder
from cardvigil.runtime.frames import rows_digest
from cardvigil.runtime.scratch import scratch_scope

log = logging.getLogger(__name__)

_MANIFEST_FILE = "recipe.json"


class OutputMismatchError(Exception):
    """Raised when the output directory contains results from different inputs or stages."""


def compute_files_digest(df: DataFrame) -> str:
    """Return a digest that changes when a table's files are added, removed or rewritten. Reads no data columns."""
    files = df.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return files.distinct().selectExpr(rows_digest(files.columns)).first()[0]


def run_stages(
    documents: DataFrame,
    stages: Sequence[tuple[str, Callable[[DataFrame], DataFrame]]],
    output_dir: str,
    inputs: str,
) -> DataFrame:
    """Write each stage's output as Parquet to ``<output_dir>/<number>-<name>`` and return the final output.

    An output is committed to that path only once it is complete. A rerun resumes after the last committed stage,
    so earlier outputs can be deleted. ``inputs`` is a fingerprint of everything the stages read; if it or the
    stage names differ from the first run, `OutputMismatchError` is raised and nothing is written.
    """
    spark = documents.sparkSession
    folder = Folder(spark, output_dir)
    names = [f"{number}-{name}" for number, (name, _) in enumerate(stages, 1)]
    _ensure_manifest(folder, json.dumps({"inputs": inputs, "stages": names}))

    n_completed = max(
        (number for number, name in enumerate(names, 1) if folder.exists(name)),
        default=0,
    )
    if n_completed:
        documents = _read_stage_output(spark, folder, names[n_completed - 1])
    for name, (_, stage) in zip(names[n_completed:], stages[n_completed:], strict=True):
        temp_name = folder.new_name("draft-")
        try:
            with scratch_scope(spark):
                stage(documents).write.parquet(f"{folder.location}/{temp_name}")
            folder.publish(temp_name, name)
        finally:
            folder.remove_if_own(temp_name)
        documents = _read_stage_output(spark, folder, name)
    return documents


def _ensure_manifest(folder: Folder, manifest: str) -> None:
    if not folder.exists(_MANIFEST_FILE):
        temp_name = folder.new_name("draft-")
        folder.write_text(temp_name, manifest)
        folder.publish(temp_name, _MANIFEST_FILE)
    elif folder.read_text(_MANIFEST_FILE) != manifest:
        raise OutputMismatchError(
            f"{folder.location} was begun from other inputs or stages; choose a new folder"
        )


def _read_stage_output(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    df = spark.read.parquet(f"{folder.location}/{name}")
    log.info("%s holds %d rows", name, df.count())
    return df
