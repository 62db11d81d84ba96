"""Intermediate tables in the cluster's shared checkpoint directory.

Results reused by several steps are materialized once as Parquet. Unlike a cache, these tables
survive executor loss, support column pruning and give Spark accurate size statistics, so
they are broadcast only when they are actually small.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardvigil.runtime.concurrency import run_concurrently
from cardvigil.runtime.filesystem import TemporaryFolder
from cardvigil.runtime.session import session_settings

ZSTD_WRITE_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
"""Parquet options for transaction-level tables, whose digit-heavy data compresses poorly with the default codec."""

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session can do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return spark.conf.get("spark.sql.warehouse.dir")
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the enclosing scope ends, or otherwise on application exit."""
    folder = _scope.get() or TemporaryFolder(spark, get_checkpoint_dir(spark))
    return f"{folder.location}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Use for jobs that persist their results elsewhere."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, options: Mapping[str, int | str] | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage. ``options`` are passed to the writer."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession), options)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of a multi-step job and delete its intermediate data.

    Each step's shuffle files are deleted as soon as its table is written, so peak shuffle disk
    usage is that of the largest step rather than the sum of all steps.
    """
    path = new_scratch_path(spark)
    shuffle_cleanup_settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with scratch_scope(spark), session_settings(spark, shuffle_cleanup_settings):
        return _write_and_reload(job(), path)


class IterationCheckpointer:
    """Checkpoints each iteration's result, retaining only the latest ``keep`` checkpoints."""

    def __init__(self, spark: SparkSession, keep: int = 1):
        self._parent = new_scratch_path(spark)
        self._keep = keep
        self._folders: deque[TemporaryFolder] = deque()

    def store(self, rows: DataFrame) -> DataFrame:
        self._folders.append(TemporaryFolder(rows.sparkSession, self._parent))
        checkpointed_df = _write_and_reload(rows, f"{self._folders[-1].location}/rows")
        if len(self._folders) > self._keep:
            self._folders.popleft().remove()
        return checkpointed_df


def _write_and_reload(
    rows: DataFrame, path: str, options: Mapping[str, int | str] | None = None
) -> DataFrame:
    rows.write.options(**options or {}).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
