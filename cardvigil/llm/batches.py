"""Apply Python functions to Arrow batches in slices of a few megabytes to limit worker memory on long texts."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable
from itertools import batched, pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_SIZE = 4 << 20
ROWS_PER_BATCH = 2000
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `SLICE_SIZE` unless already configured, since workers never release large buffers."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_SIZE)


def split_into_slices(values: pa.Array) -> list[slice]:
    """Split a string or list array at row boundaries into slices of about `SLICE_SIZE` bytes or elements."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_SIZE
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return [slice(start, stop) for start, stop in pairwise(boundaries) if start < stop]


def make_slice_udf(
    func: Callable[..., Iterable], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF. ``func`` takes argument slices as Arrow arrays and returns one value per row."""
    _set_default_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A reused worker may still have the previous task's model in memory.
        gc.collect()
        for batch in batches:
            arguments = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in split_into_slices(arguments[0]):
                yield pa.array(
                    list(func(*(values[row_slice] for values in arguments))), arrow_type
                )
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, spark_type)


def make_row_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Create a UDF like `make_slice_udf`, but call ``func`` once per row with Python values."""
    return make_slice_udf(
        lambda *arrays: map(func, *(values.to_pylist() for values in arrays)),
        result_type,
    )


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each row's values, passed as Arrow scalars, and flatten the rows it yields."""
    schema = DataType.fromDDL(schema_ddl)
    row_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in zip(*batch.columns, strict=True)
            for result in func(*row)
        )
        for chunk in batched(results, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return df.mapInArrow(process_batches, schema)
