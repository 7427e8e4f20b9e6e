"""How the staged table stood after each day on which something was delivered.

Every delivery ever made is staged once and summed up per state.  A delivery
counts from the day it arrives until a later one of the same file name takes its
place, so each day only brings differences: what new files add, and what
redelivered files change.  Running sums of these give the table of any day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.functions.convert import code_prefix, decimal_comma, decode_latin1
from lakeprep.functions.names import dedupe_headers, staged_name
from lakeprep.operators.joins import join_small
from lakeprep.plans.ingest import IngestSpec
from lakeprep.plans.presets import EMPLOYMENT_2020
from lakeprep.sources.deliveries import Tables, current_data_files, data_deliveries
from lakeprep.sources.delimited import header_fields, split_fields
from lakeprep.sources.lines import data_lines_of, with_headers
from lakeprep.streaming.deliveries import utc_day
from lakeprep.workspace import work_root

PAYROLL = "vl_remun_dezembro_nom"


def sums_by_delivery(tables: Tables, spec: IngestSpec = EMPLOYMENT_2020) -> DataFrame:
    """``file_id, uf, n, paid, payroll`` of every data delivery, superseded ones too.

    Fields bind by position, under the names of the current file with the
    smallest id.
    """
    headed = with_headers(data_deliveries(tables.source_files).select("file_id"), tables.source_lines)
    current = current_data_files(tables.source_files).select("file_id")
    sample = headed.join(current, "file_id", "left_semi").orderBy("file_id").first()
    if sample is None:
        raise ValueError("no current data file to sample")
    names = [staged_name(h) for h in dedupe_headers(header_fields(sample["header"], spec.dialect))]
    for needed in (spec.state_source, PAYROLL):
        if needed not in names:
            raise ValueError(f"no column {needed!r} in the sample file's header: {names}")
    lines = data_lines_of(headed, tables.source_lines).select("file_id", decode_latin1("line").alias("value"))
    types = ["int" if name == spec.state_source else "string" for name in names]
    rows = split_fields(lines, names, spec.dialect, types=types, keep=["file_id"])
    rows = rows.select("file_id", code_prefix(spec.state_source).alias("uf"), decimal_comma(PAYROLL).alias("pay"))
    return rows.groupBy("file_id", "uf").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("pay").alias("paid"),
        F.coalesce(F.sum("pay"), F.lit(0.0)).alias("payroll"),
    )


def changes_by_day(deliveries: DataFrame) -> DataFrame:
    """``day, file_id, sign, is_new``: which deliveries begin (1) and cease (-1) to count.

    Of several deliveries of a file name on one day only the last one counts.
    """
    last = F.max(F.struct("delivered_at", "file_id"))["file_id"].alias("file_id")
    by_day = deliveries.groupBy("file_name", utc_day(F.col("delivered_at")).alias("day")).agg(last)
    before = F.lag("file_id").over(Window.partitionBy("file_name").orderBy("day"))
    turns = by_day.withColumn("before", before).withColumn("is_new", F.col("before").isNull())
    begin = F.struct(F.col("file_id"), F.lit(1).alias("sign"))
    cease = F.struct(F.col("before").alias("file_id"), F.lit(-1).alias("sign"))
    return turns.select("day", "is_new", F.inline(F.array(begin, cease))).where("file_id IS NOT NULL")


def revision_history(deliveries: DataFrame, sums: DataFrame) -> DataFrame:
    """Rows and payroll per state at the end of every delivery day, and what changed that day."""
    changes = join_small(sums, changes_by_day(deliveries), "file_id")

    def change(column: str) -> F.Column:
        return F.sum(F.col("sign") * F.col(column))

    per_day = changes.groupBy("day", "uf").agg(
        F.sum(F.when(F.col("is_new"), F.col("n"))).alias("new_files"),
        F.sum(F.when(~F.col("is_new"), F.col("sign") * F.col("n"))).alias("revised"),
        *[change(c).alias(c) for c in ("n", "paid", "payroll")],
    )
    # At most one per calendar day.
    days = [r["day"] for r in deliveries.select(utc_day(F.col("delivered_at")).alias("day")).distinct().collect()]
    every = sums.select("uf").distinct().select(
        F.explode(F.array(*[F.lit(d) for d in days]).cast("array<date>")).alias("day"), "uf"
    )
    per_day = per_day.withColumnsRenamed({"day": "_day", "uf": "_uf"})
    same = (F.col("day") == F.col("_day")) & F.col("uf").eqNullSafe(F.col("_uf"))
    so_far = Window.partitionBy("uf").orderBy("day")

    def total(column: str) -> F.Column:
        return F.coalesce(F.sum(column).over(so_far), F.lit(0))

    none = F.lit(0).cast("bigint")
    return every.join(per_day, same, "left").select(
        "day",
        "uf",
        total("n").cast("bigint").alias("n"),
        # Without paid rows the sum is 0, whatever rounding left over.
        F.when(total("paid") > 0, total("payroll")).otherwise(0.0).alias("payroll"),
        F.coalesce("new_files", none).alias("new_files"),
        F.coalesce("revised", none).alias("revised"),
    )


def revision_history_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state's links and December payroll after each delivery day."""
    work_root(spark)  # makes sure that there is a checkpoint folder
    tables = Tables(spark, tables_dir)
    sums = sums_by_delivery(tables).checkpoint()
    return revision_history(data_deliveries(tables.source_files), sums)
