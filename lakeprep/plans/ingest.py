"""Staging jobs: delivered text files to the partitioned Parquet staged zone.

The normalized job (``ingest_normalized``):

1. pick the current delivery of every data file name;
2. land those files gzip-compressed in a raw folder;
3. derive names and types once, from one sample file (the smallest
   ``file_id``), and pin them for all files;
4. read every landed file under that schema, binding fields by position,
   tagging rows with the raw file they came from;
5. clean names, parse decimal-comma pay and the lenient termination month,
   add the year and the state derived from the municipality code;
6. write Parquet partitioned by ``ano`` then ``uf``, replacing the staged
   folder, and reopen it.

The mapped job (``ingest_mapped``) infers types over all files, names columns
through an explicit mapping derived from the published layout, drops the
lineage column and caps the files written per partition folder.

Steps 4-5 are one projection over the scan: no shuffle until the write.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.functions.convert import code_prefix, decimal_comma, lenient_int
from lakeprep.functions.names import check_names, dedupe_headers, staged_name
from lakeprep.operators.columns import resolve_renames
from lakeprep.sinks.landing import land_raw
from lakeprep.sinks.parquet import write_staged
from lakeprep.sources.deliveries import Tables, current_data_files
from lakeprep.sources.delimited import (
    DEFAULT_DIALECT,
    Dialect,
    SampledSchema,
    header_fields,
    infer_types,
    raw_records,
    split_fields,
)
from lakeprep.sources.staged import read_staged
from lakeprep.workspace import new_work_dir


@dataclass(frozen=True)
class IngestSpec:
    """Dataset specifics of a staging job.

    ``constants`` become typed literal columns; ``state_source`` gives the
    code whose two-character prefix becomes ``state_column``; columns named
    in ``lenient_int_columns`` or starting with a ``decimal_comma_prefixes``
    entry are read as text and converted.  ``infer_from`` is ``'sample'``
    (one file) or ``'all'``.  ``positional_columns`` switches naming to an
    explicit mapping from a published layout.
    """

    dialect: Dialect = DEFAULT_DIALECT
    constants: Mapping[str, int] = field(default_factory=dict)
    state_source: str | None = None
    state_column: str = "uf"
    lenient_int_columns: Sequence[str] = ()
    decimal_comma_prefixes: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    max_writers: int | None = None
    with_lineage: bool = True
    infer_from: str = "sample"
    positional_columns: Sequence[int] = ()

    def is_decimal_comma(self, name: str) -> bool:
        return any(name.startswith(p) for p in self.decimal_comma_prefixes)

    def is_text_pinned(self, name: str) -> bool:
        """Columns read as text and converted after the scan."""
        return name in self.lenient_int_columns or self.is_decimal_comma(name)


@dataclass(frozen=True)
class StagedRun:
    """Folders and schema of one staging run."""

    raw_dir: str
    staged_dir: str
    schema: SampledSchema
    sample_file_id: int
    sample_name: str
    read_schema: T.StructType


def sample_file(files: DataFrame) -> tuple[int, str]:
    """The sample data file: the current delivery with the smallest file_id."""
    row = files.select("file_id", "file_name").orderBy("file_id").first()
    if row is None:
        raise ValueError("no current data file to sample")
    return row["file_id"], row["file_name"]


def landed_sample(manifest: DataFrame) -> tuple[int, str]:
    """The sample among landed files (a delivery with no lines at all has no header to offer)."""
    return sample_file(manifest.select("file_id", F.col("delivery").alias("file_name")))


def derive_schema(
    spark: SparkSession,
    raw_dir: str,
    manifest: DataFrame,
    sample_name: str,
    spec: IngestSpec,
    infer_over: DataFrame | None = None,
    mapping: Mapping[str | int, str] | None = None,
) -> SampledSchema:
    """Names from the sample's header, types inferred from the sample's values.

    Names are the cleaned header texts, or, with ``mapping``, the header
    texts renamed through it (by name or position).  Types come from
    ``infer_over`` instead when given (all files).  Columns that are
    converted after the scan are pinned to text.
    """
    header = manifest.filter(F.col("delivery") == sample_name).select("header").first()
    headers = dedupe_headers(header_fields(header["header"], spec.dialect))
    if mapping is None:
        names = [staged_name(h) for h in headers]
    else:
        names = resolve_renames(headers, mapping)
    check_names(headers, names)
    records = infer_over
    if records is None:
        records = raw_records(spark, raw_dir, manifest, spec.dialect).filter(
            F.col("delivery") == sample_name
        )
    pinned = {n: "string" for n in names if spec.is_text_pinned(n)}
    skip = [i for i, n in enumerate(names) if n in pinned]
    inferred = infer_types(records, len(names), spec.dialect, skip)
    types = [pinned.get(n, t) for n, t in zip(names, inferred)]
    return SampledSchema(headers=headers, names=names, types=types, pinned=pinned)


def stage_records(
    records: DataFrame, schema: SampledSchema, spec: IngestSpec, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse raw records under the pinned schema and apply the conversions.

    Output columns: the delivery's columns in order, then ``file_name``
    (when lineage is kept) and any ``carry`` columns of ``records``, then the
    constants and the state key.
    """
    keep = (["file_name"] if spec.with_lineage else []) + list(carry)
    parsed = split_fields(
        records, schema.names, spec.dialect, trim=True, types=schema.types, keep=keep
    )
    converted = {}
    for name in schema.names:
        if name in spec.lenient_int_columns:
            converted[name] = lenient_int(name)
        elif spec.is_decimal_comma(name):
            converted[name] = decimal_comma(name)
    extra = {k: F.lit(v).cast("int") for k, v in spec.constants.items()}
    if spec.state_source is not None:
        extra[spec.state_column] = _state(schema, spec)
    cols = [converted.get(n, F.col(n)).alias(n) for n in schema.names]
    cols += [F.col(k) for k in keep]
    cols += [c.alias(k) for k, c in extra.items()]
    return parsed.select(*cols)


def check_state_source(schema: SampledSchema, spec: IngestSpec) -> None:
    """Raises if the state can't be derived, as when the sample's header is in another encoding."""
    if spec.state_source is not None and spec.state_source not in schema.names:
        raise ValueError(
            f"no column {spec.state_source!r} to derive {spec.state_column!r} from in the "
            f"sample file's header: {schema.headers}"
        )


def _state(schema: SampledSchema, spec: IngestSpec) -> Column:
    """The state key; unknown where the header does not name the code.

    A code column that holds other text too is compared as a number, so that
    zeros in front don't count.
    """
    if spec.state_source not in schema.names:
        return F.lit(None).cast("int")
    is_text = schema.types[schema.names.index(spec.state_source)] == "string"
    return code_prefix(lenient_int(spec.state_source) if is_text else spec.state_source)


def mapped_names(layout: DataFrame, positional: Sequence[int]) -> dict:
    """Explicit rename mapping from the published layout.

    Each layout header maps to its staged name; the listed positions are
    addressed by position instead of by header text.  Repeated headers get
    their position appended first, as a CSV reader names them.
    """
    rows = layout.select("position", "header").orderBy("position").collect()
    headers = dedupe_headers([r["header"] for r in rows])
    mapping: dict = {}
    for r, h in zip(rows, headers):
        target = staged_name(h)
        mapping[r["position"] if r["position"] in positional else h] = target
    return mapping


def run_staging(
    spark: SparkSession,
    tables: Tables,
    work_dir: str,
    spec: IngestSpec,
    layout: DataFrame | None = None,
) -> StagedRun:
    """Land, derive the schema, stage and write.  Returns the run's folders."""
    raw_dir = f"{work_dir}/raw"
    staged_dir = f"{work_dir}/staged"
    files = current_data_files(tables.source_files)
    manifest = land_raw(files, tables.source_lines, raw_dir)
    sample_id, sample_name = landed_sample(manifest)
    records = raw_records(spark, raw_dir, manifest, spec.dialect)
    mapping = None
    if spec.positional_columns:
        if layout is None:
            raise ValueError("a positional mapping needs the published layout")
        mapping = mapped_names(layout, spec.positional_columns)
    schema = derive_schema(
        spark,
        raw_dir,
        manifest,
        sample_name,
        spec,
        infer_over=records if spec.infer_from == "all" else None,
        mapping=mapping,
    )
    check_state_source(schema, spec)
    staged = stage_records(records, schema, spec)
    write_staged(
        staged,
        staged_dir,
        spec.partition_by,
        max_writers=spec.max_writers,
        balance=spec.max_writers is None,
    )
    read_schema = staged_schema(staged, spec.partition_by)
    return StagedRun(raw_dir, staged_dir, schema, sample_id, sample_name, read_schema)


def staged_schema(staged: DataFrame, partition_by: Sequence[str]) -> T.StructType:
    """Schema of a staged folder as read back: data columns, then partition keys as int."""
    keys = list(partition_by)
    data = [f for f in staged.schema.fields if f.name not in keys]
    return T.StructType(data + [T.StructField(k, T.IntegerType(), True) for k in keys])


def reopen(spark: SparkSession, run: StagedRun) -> DataFrame:
    """Open a run's staged folder with its partition keys typed as integers."""
    return read_staged(spark, run.staged_dir, schema=run.read_schema)


def ingest_normalized_job(
    spark: SparkSession, tables_dir: str, spec: IngestSpec | None = None
) -> tuple[DataFrame, StagedRun]:
    """Run the normalized staging over a folder of delivery tables."""
    from lakeprep.plans.presets import EMPLOYMENT_2020

    spec = spec or EMPLOYMENT_2020
    work = new_work_dir(spark, "ingest")
    run = run_staging(spark, Tables(spark, tables_dir), work, spec)
    return reopen(spark, run), run


def ingest_mapped_job(
    spark: SparkSession, tables_dir: str, spec: IngestSpec | None = None
) -> tuple[DataFrame, StagedRun]:
    """Run the mapped staging (full inference, explicit names, capped writers)."""
    from lakeprep.plans.presets import EMPLOYMENT_2020_MAPPED

    spec = spec or EMPLOYMENT_2020_MAPPED
    tables = Tables(spark, tables_dir)
    work = new_work_dir(spark, "ingest-mapped")
    run = run_staging(spark, tables, work, spec, layout=tables.read("column_layout"))
    return reopen(spark, run), run


def ingest_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged employment table, built from the delivery tables in ``tables_dir``."""
    return ingest_normalized_job(spark, tables_dir)[0]


def ingest_mapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged table of the mapped variant (no lineage column)."""
    return ingest_mapped_job(spark, tables_dir)[0]
