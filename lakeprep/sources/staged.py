"""Reading the staged zone back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_staged(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Open a partitioned Parquet folder, recovering partition columns from folder names.

    Partition columns come last.  Pass ``schema`` (data and partition columns)
    to pin their types: without it a key such as ``'01'`` reads back as the
    integer 1.  ``merge_schema`` unites the column sets of all files (absent
    columns read as NULL); columns typed differently in two files are an
    error rather than a silent cast.  Filters on partition columns prune
    folders before any file is opened.
    """
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
