"""Helpers for running NumPy and Arrow code on text inside Spark tasks, in slices of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardiosift.llm.ragged import lengths_to_offsets

# Intermediate arrays are tens of times larger than the input text, so Spark's batches are sliced to this size.
SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to the inputs as Arrow arrays, one output row per input row.

    Only `inputs` are serialized to Python. Slices are sized by the first input, which must be a string or list column.
    """
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_batch(
                pa.RecordBatch.from_struct_array(batch), slice_bytes
            ):
                yield build_record_batch(
                    func(*batch_slice.columns), arrow_schema
                ).to_struct_array()

    # Marked nondeterministic only to stop Catalyst from evaluating the UDF twice when a later filter uses its result.
    udf = arrow_udf(compute_slices, schema).asNondeterministic()
    result_col = unique_column_name(df, "results")
    result_df = df.withColumn(result_col, udf(struct(*inputs)))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in arrow_schema.names}
    ).drop(result_col)


def map_slices(df: DataFrame, func: Callable[..., Columns], schema: str) -> DataFrame:
    """Map each slice of `df` to any number of rows, for partial aggregation. The first column must be the text."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def compute_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_batch(batch):
                yield build_record_batch(func(*batch_slice.columns), arrow_schema)

    return df.mapInArrow(compute_slices, schema)


def slice_batch(
    batch: pa.RecordBatch, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `limit` bytes or list items in the first column. Oversized rows get their own slice."""
    column = batch.column(0)
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_nested(column.type)
        else pc.binary_length(column)
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(batch):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield batch.slice(start, stop - start)
        start = stop


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def build_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, selecting and casting them to match `schema`."""

    def to_array(values: object, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema=schema
    )


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Its class is pickled by value, so executors don't need this package."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about two slices, unless the session already configures a size.

    Each batch occupies several off-heap buffers in both the JVM and Python, and they aren't released immediately.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        # A batch includes the row that exceeds the limit, so leave a margin to avoid a tiny third slice.
        spark.conf.set(BATCH_BYTES_SETTING, int(1.9 * SLICE_BYTES))


class _PickleByValue:
    """Unpickles as the wrapped object. Broadcasts use plain pickle, which would serialize the class by reference."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)
