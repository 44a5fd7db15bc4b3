"""Parquet directories bucketed on one column to avoid a shuffle when grouping or joining on it.

Spark reads bucketing metadata only from its catalog, so each directory is briefly registered as an external table
with a temporary name. Dropping that table does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardiosift.functions.sql import quoted, text
from cardiosift.sources.folders import HadoopDirectory


def write_bucketed(df: DataFrame, path: str, bucket_col: str, num_buckets: int) -> None:
    """Write the DataFrame to a new directory with one file per bucket."""
    spark = df.sparkSession
    with _temp_table_name(spark) as name:
        writer = df.repartition(num_buckets, bucket_col).write.bucketBy(
            num_buckets, bucket_col
        )
        writer.saveAsTable(
            name, format="parquet", path=HadoopDirectory(spark, path).qualified_path
        )


def read_bucketed(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    bucket_col: str,
    num_buckets: int,
) -> DataFrame:
    """Read identically bucketed directories matching a glob pattern as one table with a partition per bucket."""
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet CLUSTERED BY ({quoted(bucket_col)}) "
            f"INTO {num_buckets} BUCKETS LOCATION {text(HadoopDirectory(spark, pattern).qualified_path)}"
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"cardiosift_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
