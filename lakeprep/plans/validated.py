"""Validated staging: only well-formed input reaches the staged zone.

Two checks can hold input back.  A file whose header differs from the published
layout is quarantined whole; a line whose field count differs from its file's
header is quarantined alone.  Quarantined lines keep their raw bytes, file and
line number; everything else is staged exactly as the normalized staging does.

Each run works in a new folder, which holds ``checks`` (a row per file),
``quarantined_files`` and ``quarantined_lines``, and ``staged``, as far as the
run has them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.convert import decode_latin1, drop_trailing_cr
from lakeprep.operators.joins import join_small, maybe_broadcast
from lakeprep.plans.audits import field_count, header_check, malformed_lines
from lakeprep.plans.ingest import check_state_source, derive_schema, landed_sample, stage_records
from lakeprep.plans.presets import EMPLOYMENT_2020
from lakeprep.plans.staging import source_file_name
from lakeprep.sinks.landing import land_raw
from lakeprep.sinks.parquet import write_staged
from lakeprep.sources.deliveries import Tables, current_data_files
from lakeprep.sources.delimited import raw_records
from lakeprep.workspace import new_work_dir


def _check_headers(tables: Tables, work: str) -> DataFrame:
    """Writes the header checks and the lines of files that fail them; returns the checks."""
    files = current_data_files(tables.source_files)
    checks = header_check(files, tables.source_lines, tables.read("column_layout"))
    checks.write.parquet(f"{work}/checks")
    checks = tables.spark.read.parquet(f"{work}/checks")
    bad = checks.filter(F.col("status") != "ok").select("file_id")
    join_small(tables.source_lines, bad, "file_id").write.parquet(f"{work}/quarantined_files")
    return checks


def _stage(tables: Tables, files: DataFrame, work: str, every_line: bool = False) -> None:
    """Stages ``files`` (at least one); without ``every_line`` only lines as wide as their header."""
    spark, spec, raw_dir = tables.spark, EMPLOYMENT_2020, f"{work}/raw"
    manifest = land_raw(files, tables.source_lines, raw_dir)
    records = raw_records(spark, raw_dir, manifest, spec.dialect)
    if not every_line:
        width = field_count(drop_trailing_cr(decode_latin1("header"))).alias("_width")
        records = records.join(maybe_broadcast(manifest.select("delivery", width)), "delivery")
        # As an equality of the two, this would join by the count, and Spark would decode
        # and count each line several times.
        records = records.filter(field_count(F.col("value")) - F.col("_width") == 0).drop("_width")
    _, sample_name = landed_sample(manifest)
    schema = derive_schema(spark, raw_dir, manifest, sample_name, spec)
    check_state_source(schema, spec)
    write_staged(stage_records(records, schema, spec), f"{work}/staged", spec.partition_by)


def _quarantine_lines(tables: Tables, files: DataFrame, work: str) -> DataFrame:
    """Writes and returns the malformed lines of ``files``."""
    malformed_lines(files, tables.source_lines).write.parquet(f"{work}/quarantined_lines")
    return tables.spark.read.parquet(f"{work}/quarantined_lines")


def stage_files_with_valid_headers(spark: SparkSession, tables_dir: str) -> str:
    """Stages the files whose header matches the layout; returns the run's folder."""
    tables, work = Tables(spark, tables_dir), new_work_dir(spark, "valid-headers")
    ok = _check_headers(tables, work).filter(F.col("status") == "ok")
    if not ok.isEmpty():
        _stage(tables, ok.select("file_id", "file_name"), work, every_line=True)
    return work


def stage_well_formed_lines(spark: SparkSession, tables_dir: str) -> str:
    """Stages the lines of all files that are as wide as their header; returns the run's folder."""
    tables, work = Tables(spark, tables_dir), new_work_dir(spark, "well-formed-lines")
    files = current_data_files(tables.source_files)
    _quarantine_lines(tables, files, work)
    if not files.isEmpty():
        _stage(tables, files, work)
    return work


def validate_file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check headers against the layout, stage the files that match and quarantine the others."""
    return spark.read.parquet(f"{stage_files_with_valid_headers(spark, tables_dir)}/checks")


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set malformed data lines aside, stage the others, and list what was set aside."""
    lines = spark.read.parquet(f"{stage_well_formed_lines(spark, tables_dir)}/quarantined_lines")
    return lines.select("file_id", "line_no", "n_fields", "expected", "reason")


def ingest_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply both checks; per current data file: header status, staged rows and lines set aside."""
    tables, work = Tables(spark, tables_dir), new_work_dir(spark, "validated")
    checks = _check_headers(tables, work).select("file_id", "file_name", "status")
    ok = checks.filter(F.col("status") == "ok").select("file_id", "file_name")
    none = F.lit(0).cast("bigint")
    if ok.isEmpty():
        return checks.withColumns({"staged": none, "set_aside": none})
    aside = _quarantine_lines(tables, ok, work).groupBy("file_id").agg(F.count("*").alias("set_aside"))
    _stage(tables, ok, work)
    staged = spark.read.parquet(f"{work}/staged").groupBy(source_file_name("file_name").alias("file_name"))
    out = checks.join(staged.agg(F.count("*").alias("staged")), "file_name", "left")
    return out.join(aside, "file_id", "left").select(
        *checks.columns, *[F.coalesce(c, none).alias(c) for c in ("staged", "set_aside")]
    )
