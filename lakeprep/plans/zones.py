"""Jobs over the raw and staged zones: scans, landing, registration, rewrites.

Each job reads the delivery tables of a folder, lands or stages them (the
shared staging of the session where the job only reads the zones), and
returns a small report built from what it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.operators.columns import select_columns
from lakeprep.operators.explore import count_by, preview
from lakeprep.operators.joins import maybe_broadcast
from lakeprep.plans.ingest import (
    IngestSpec,
    check_state_source,
    derive_schema,
    ingest_mapped_job,
    landed_sample,
    run_staging,
    sample_file,
    stage_records,
    staged_schema,
)
from lakeprep.plans.presets import EMPLOYMENT_2020
from lakeprep.plans.staging import source_file_name, staged, staged_run
from lakeprep.sinks.catalog import register_table
from lakeprep.sinks.landing import land_raw, landed_line_counts, read_manifest
from lakeprep.sinks.parquet import write_staged
from lakeprep.sources.deliveries import Tables, current_data_files
from lakeprep.sources.delimited import (
    field_type_profile,
    fitted_type,
    raw_records,
    schema_of,
    split_fields,
)
from lakeprep.sources.staged import read_staged
from lakeprep.workspace import new_work_dir

DATABASE = "lakeprep"

# Positions of the four raw fields the pinned scan reports, with their names.
PINNED_FIELDS = {25: "municipio", 8: "cnae_2_0_classe", 23: "mes_desligamento", 34: "vl_remun_media_nom"}


def _run_records(spark: SparkSession, tables_dir: str):
    run = staged_run(spark, tables_dir)
    manifest = read_manifest(spark, run.raw_dir)
    return run, manifest, raw_records(spark, run.raw_dir, manifest)


def schema_from_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and inferred types of the sample file's columns, read from that file only.

    The text form (``name type`` pairs) is written beside the run as
    ``schema.ddl`` for later reads to pin.
    """
    tables = Tables(spark, tables_dir)
    out = new_work_dir(spark, "sample-schema")
    headed = tables.source_lines.where(F.col("line_no") == 0).select("file_id")
    files = current_data_files(tables.source_files).join(headed, "file_id", "left_semi")
    sample_id, sample_name = sample_file(files)
    own = F.col("file_id") == sample_id
    sample = spark.createDataFrame([(sample_id, sample_name)], "file_id bigint, file_name string")
    manifest = land_raw(sample, tables.source_lines.where(own), f"{out}/raw")
    spec = IngestSpec(dialect=EMPLOYMENT_2020.dialect)
    schema = derive_schema(spark, f"{out}/raw", manifest, sample_name, spec)
    ddl = schema_of(schema.headers, schema.types).toDDL()
    spark.createDataFrame([(ddl,)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{out}/schema.ddl"
    )
    rows = [(i, h, t) for i, (h, t) in enumerate(zip(schema.headers, schema.types))]
    return spark.createDataFrame(rows, "position int, name string, type string")


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types inferred over every current data file, with each position's filled count."""
    run, manifest, records = _run_records(spark, tables_dir)
    n = len(run.schema.headers)
    prof = field_type_profile(records, n).select(
        "position", fitted_type().alias("type"), F.col("present").alias("non_null")
    )
    names = spark.createDataFrame(
        list(enumerate(run.schema.headers)), "position int, name string"
    )
    return names.join(prof, "position", "left").select(
        F.col("position").cast("int"), "name", "type", F.col("non_null").cast("bigint")
    )


def csv_scan_pinned(spark: SparkSession, tables_dir: str, width: int = 60) -> DataFrame:
    """Every record under a fixed all-text schema bound by position; four raw fields."""
    run, manifest, records = _run_records(spark, tables_dir)
    fields = split_fields(records, [f"c{i}" for i in range(width)], trim=False)
    return fields.select(*[F.col(f"c{p}").alias(name) for p, name in PINNED_FIELDS.items()])


def rows_per_source_file(staged_df: DataFrame) -> DataFrame:
    """Staged rows per delivered file, through the lineage column."""
    return count_by(staged_df, source_file_name("file_name").alias("file_name"))


def rows_per_source_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count staged rows per source file via row lineage."""
    return rows_per_source_file(staged(spark, tables_dir))


def parquet_scan_partitioned(spark: SparkSession, tables_dir: str, uf: int = 35) -> DataFrame:
    """Links by termination month for one state, reading only that state's folders."""
    run = staged_run(spark, tables_dir)
    df = read_staged(spark, run.staged_dir, schema=run.read_schema).filter(F.col("uf") == uf)
    return count_by(df, "ano", "uf", "mes_desligamento")


def parquet_scan_merged(
    spark: SparkSession, tables_dir: str, cutoff: str = "2021-12-01T00:00:00Z"
) -> DataFrame:
    """Two writes with different column sets in one folder, read back as one table."""
    tables = Tables(spark, tables_dir)
    files = current_data_files(tables.source_files).select(
        F.col("file_name").alias("_name"), "delivered_at"
    )
    rows = staged(spark, tables_dir)
    rows = rows.join(
        maybe_broadcast(files), source_file_name(rows["file_name"]) == F.col("_name")
    ).drop("_name")
    early = F.col("delivered_at") < F.to_timestamp(F.lit(cutoff))
    path = f"{new_work_dir(spark, 'merged')}/staged"
    late_only = ["ind_trab_intermitente", "ind_trab_parcial"]
    write_staged(rows.filter(early).drop("delivered_at", *late_only), path)
    write_staged(rows.filter(~early).drop("delivered_at"), path, mode="append")
    merged = read_staged(spark, path, merge_schema=True)
    return merged.groupBy("uf").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("ind_trab_parcial").isNull(), 1)).alias("n_parcial_null"),
    )


PREVIEW_COLUMNS = ["uf", "municipio", "cnae_2_0_classe", "cbo_ocupacao_2002", "vl_remun_dezembro_nom"]


def preview_rows(staged_df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-paid (December) staged rows of a few columns, ties broken by key."""
    order = [F.col("vl_remun_dezembro_nom").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in PREVIEW_COLUMNS[:-1]
    ]
    first = preview(select_columns(staged_df, *PREVIEW_COLUMNS), n, order)
    # The occupation is text in some deliveries and a number in others.
    return first.withColumn("cbo_ocupacao_2002", F.col("cbo_ocupacao_2002").cast("string"))


def preview_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A small ordered preview of chosen staged columns."""
    return preview_rows(staged(spark, tables_dir))


def land_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the current data files gzip-compressed and report the records each holds."""
    tables = Tables(spark, tables_dir)
    files = current_data_files(tables.source_files)
    raw_dir = f"{new_work_dir(spark, 'land')}/raw"
    manifest = land_raw(files, tables.source_lines, raw_dir)
    counts = landed_line_counts(spark, raw_dir)
    ids = manifest.select("delivery", "file_id")
    return ids.join(counts, "delivery", "left").select(
        F.col("delivery").alias("file_name"),
        "file_id",
        F.coalesce("landed_lines", F.lit(0)).cast("bigint").alias("landed_lines"),
    )


def _run_table(name: str) -> str:
    """A table name of this run's own, so that a later run can't change what it answers."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def register_staged_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the staged folder by name and count rows per state through the name."""
    run = staged_run(spark, tables_dir)
    table = _run_table("staged_links")
    register_table(spark, run.staged_dir, DATABASE, table)
    return spark.sql(f"SELECT uf, count(*) AS n FROM {DATABASE}.{table} GROUP BY uf")


def deliver_to_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole workflow: land, stage, register, then count by year, state and class by name.

    Steps run in order and the first failure raises, so a failed landing or
    staging never leaves a registration behind.
    """
    work = new_work_dir(spark, "deliver")
    run = run_staging(spark, Tables(spark, tables_dir), work, EMPLOYMENT_2020)
    table = _run_table("employment_links")
    register_table(spark, run.staged_dir, DATABASE, table)
    return spark.sql(
        f"SELECT ano, uf, cnae_2_0_classe, count(*) AS n FROM {DATABASE}.{table} "
        "GROUP BY ano, uf, cnae_2_0_classe"
    )


def staged_partition_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and data files per partition folder of the mapped staging (writer cap 50)."""
    df, run = ingest_mapped_job(spark, tables_dir)
    return df.groupBy("ano", "uf").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
    )


def restage_states_dynamic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage all but the latest delivery, then overwrite only the partitions it touches."""
    tables = Tables(spark, tables_dir)
    files = current_data_files(tables.source_files)
    latest = files.orderBy(F.col("delivered_at").desc(), F.col("file_id").desc()).first()
    work = new_work_dir(spark, "restage")
    raw_dir, path = f"{work}/raw", f"{work}/staged"
    manifest = land_raw(files, tables.source_lines, raw_dir)
    records = raw_records(spark, raw_dir, manifest)
    _, sample_name = landed_sample(manifest.filter(F.col("file_id") != latest["file_id"]))
    schema = derive_schema(spark, raw_dir, manifest, sample_name, EMPLOYMENT_2020)
    check_state_source(schema, EMPLOYMENT_2020)
    is_d = F.col("delivery") == latest["file_name"]
    first = stage_records(records.filter(~is_d), schema, EMPLOYMENT_2020)
    write_staged(first, path)
    update = stage_records(records.filter(is_d), schema, EMPLOYMENT_2020)
    write_staged(update, path, dynamic=True)
    result = read_staged(spark, path, schema=staged_schema(first, EMPLOYMENT_2020.partition_by))
    from_d = source_file_name("file_name") == latest["file_name"]
    return result.groupBy("uf").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(from_d, 1)).alias("from_d")
    )


def schema_drift_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose values in a file do not fit the type pinned from the sample.

    One row per (file, position) where the file's own inferred type differs
    from the pinned type: the file, the column, both types, and ``misfits``,
    how many of the file's non-empty values the pinned type turns into NULL.
    """
    run, manifest, records = _run_records(spark, tables_dir)
    names, types = run.schema.names, run.schema.types
    n = len(names)
    prof = field_type_profile(records, n, by=["delivery"])
    pinned = spark.createDataFrame(
        [(i, names[i], types[i]) for i in range(n)], "position int, column string, pinned_type string"
    )
    misfits = (
        F.when(F.col("pinned_type") == "int", F.col("not_int"))
        .when(F.col("pinned_type") == "bigint", F.col("not_long"))
        .when(F.col("pinned_type") == "double", F.col("not_double"))
        .otherwise(F.lit(0))
    )
    drift = (
        prof.withColumn("file_type", fitted_type())
        .join(F.broadcast(pinned), "position")
        .filter((F.col("file_type") != F.col("pinned_type")) & (F.col("present") > 0))
    )
    ids = manifest.select("delivery", "file_id")
    return drift.join(maybe_broadcast(ids), "delivery").select(
        "file_id",
        F.col("delivery").alias("file_name"),
        F.col("position").cast("int"),
        "column",
        "pinned_type",
        "file_type",
        misfits.cast("bigint").alias("misfits"),
    )
