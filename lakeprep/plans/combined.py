"""One table over files that don't all have the same columns.

A delivered file may lack the last columns of the layout.  Staged, its rows are
written without these columns, so the staged folder holds files with different
column sets.  The registered table shows the columns of all of them together;
what a file lacks reads as null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.convert import decode_latin1, drop_trailing_cr
from lakeprep.operators.columns import drop_columns
from lakeprep.operators.joins import join_small
from lakeprep.plans.audits import field_count
from lakeprep.plans.ingest import (
    IngestSpec,
    check_state_source,
    derive_schema,
    landed_sample,
    stage_records,
)
from lakeprep.plans.presets import EMPLOYMENT_2020
from lakeprep.sinks.catalog import register_table
from lakeprep.sinks.landing import land_raw
from lakeprep.sinks.parquet import write_staged
from lakeprep.sources.deliveries import Tables, current_data_files
from lakeprep.sources.delimited import raw_records
from lakeprep.workspace import new_work_dir

DATABASE = "lakeprep"


def stage_own_columns(
    spark: SparkSession, tables: Tables, work: str, spec: IngestSpec = EMPLOYMENT_2020
) -> tuple[str, dict[str, int]]:
    """Stages the current files, each with the source columns that its header reaches.

    Returns the staged folder and, per source column, how many files lack it.
    """
    manifest = land_raw(current_data_files(tables.source_files), tables.source_lines, f"{work}/raw")
    _, sample_name = landed_sample(manifest)
    schema = derive_schema(spark, f"{work}/raw", manifest, sample_name, spec)
    check_state_source(schema, spec)
    width = field_count(drop_trailing_cr(decode_latin1("header")), spec.dialect.sep, spec.dialect.quote)
    widths = manifest.select("delivery", F.least(width, F.lit(len(schema.names))).alias("width"))
    n_files = {r["width"]: r["n"] for r in widths.groupBy("width").agg(F.count("*").alias("n")).collect()}
    records = raw_records(spark, f"{work}/raw", manifest, spec.dialect)
    for reach in sorted(n_files):  # at most one write per source column
        own = join_small(records, widths.where(F.col("width") == reach).select("delivery"), "delivery")
        rows = drop_columns(stage_records(own, schema, spec), *schema.names[reach:])
        write_staged(rows, f"{work}/staged", spec.partition_by, mode="append")
    lacking = {
        name: sum(n for reach, n in n_files.items() if reach <= position)
        for position, name in enumerate(schema.names)
    }
    return f"{work}/staged", lacking


def column_fill(table: DataFrame, lacking: dict[str, int]) -> DataFrame:
    """Per column of ``table``: how many files lack it, and how many rows have a value."""
    counts = table.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(table.columns)])
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(lacking.get(c, 0)).cast("bigint").alias("missing_in"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, c in enumerate(table.columns)
    ]
    return counts.select(F.inline(F.array(*rows)))


def catalog_combined_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers the current files, with their own columns each, as one table and describes its columns.

    The table gets a name of this run's own, so that a later run can't change
    what it answers.
    """
    path, lacking = stage_own_columns(spark, Tables(spark, tables_dir), new_work_dir(spark, "combined"))
    name = f"links_of_all_columns_{uuid.uuid4().hex[:12]}"
    return column_fill(register_table(spark, path, DATABASE, name), lacking)
