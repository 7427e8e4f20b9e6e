"""Registering staged folders as catalog tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_table(spark: SparkSession, path: str, database: str, table: str) -> DataFrame:
    """Make a partitioned Parquet folder queryable as ``database.table``.

    Creates the database when absent, registers an external table over the
    folder (partition columns and the columns of all files together discovered
    from the files, never written by hand), recovers every partition and
    returns the table.  Columns that files give incompatible types are an error.

    An earlier external table of that name is set aside only once the new one is
    complete, and comes back if the exchange fails; its files are untouched.
    Anything else of that name, whose files would go with it, is an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    mark = uuid.uuid4().hex[:12]
    full, draft, earlier = (
        f"{_quote(database)}.{_quote(name)}" for name in (table, f"{table}_{mark}", f"{table}_{mark}_earlier")
    )
    replaces = spark.catalog.tableExists(full)
    if replaces and spark.catalog.getTable(full).tableType != "EXTERNAL":
        raise ValueError(f"{full} is no external table; it is not replaced")
    try:
        # Until partitions are recovered a partitioned table reads as empty.
        spark.catalog.createTable(draft, path=path, source="parquet", mergeSchema="true")
        spark.catalog.recoverPartitions(draft)
        if replaces:
            _rename(spark, full, earlier)
        _rename(spark, draft, full)
    except Exception:
        if replaces and not spark.catalog.tableExists(full):
            _rename(spark, earlier, full)
        spark.sql(f"DROP TABLE IF EXISTS {draft}")
        raise
    spark.sql(f"DROP TABLE IF EXISTS {earlier}")
    return spark.table(full)


def _rename(spark: SparkSession, table: str, to: str) -> None:
    spark.sql(f"ALTER TABLE {table} RENAME TO {to}")
