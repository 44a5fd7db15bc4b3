"""Input table readers, schemas and validation of a study's required columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructType

from cardiosift.errors import InputError
from cardiosift.functions.sql import quoted
from cardiosift.study import CARDIAC, Study


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def exam_schema(study: Study = CARDIAC) -> str:
    """Return the DDL schema for incoming exam files."""
    return f"row_id bigint, site_id bigint, exam_date date, loaded_at timestamp_ntz, {_features(study)}, target int"


def form_schema(study: Study = CARDIAC) -> str:
    """Return the DDL schema for incoming form files."""
    return f"request_id bigint, site_id bigint, submitted_at timestamp_ntz, {_features(study)}"


def _features(study: Study) -> str:
    return ", ".join(
        f"{quoted(f.name)} {'string' if f.exam_texts else f.dtype}"
        for f in study.features
    )


def require_columns(df: DataFrame, study: Study, *numeric_cols: str) -> None:
    """Raise `InputError` if a study feature or one of `numeric_cols` is missing or has an unsupported type."""
    types = {field.name: field.dataType for field in df.schema}
    required_cols = [*study.names, *numeric_cols]
    missing_cols = [name for name in required_cols if name not in types]
    if missing_cols:
        raise InputError(
            f"The input lacks the columns {missing_cols}; it has {list(types)}."
        )
    string_features = {
        f.name
        for f in study.features
        if f.exam_texts and isinstance(types[f.name], StringType)
    }
    invalid_types = {
        name: types[name].simpleString()
        for name in required_cols
        if name not in string_features and not isinstance(types[name], NumericType)
    }
    if invalid_types:
        raise InputError(f"These columns must hold numbers: {invalid_types}.")


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from driver-side values, such as fitted parameters."""
    struct_type = StructType.fromDDL(schema)
    # Passing an Arrow table creates a local relation that can be read without a Python worker.
    arrow_table = pa.table(
        {name: [row[name] for row in rows] for name in struct_type.names}
    )
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)
