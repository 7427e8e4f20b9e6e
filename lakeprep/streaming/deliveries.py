"""Structured Streaming over the delivery listing.

The listing (``source_files.parquet`` in a tables folder, or any folder of
listing files) is read as a file stream; each job keeps its progress and
state in a checkpoint folder, so stopping and restarting it resumes where it
stopped.  Jobs run with an ``availableNow`` trigger: they process what has
arrived and stop.  Sinks are exactly-once: Parquet file sinks (their commit
log ignores replayed batches), or ``foreachBatch`` writers that overwrite a
result keyed by the batch, or apply deliveries idempotently through a
:class:`~lakeprep.plans.incremental.DeliveryStore`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.plans.audits import LATE_AFTER_HOURS, data_lines, lag_hours
from lakeprep.plans.incremental import DeliveryStore
from lakeprep.plans.ingest import check_state_source
from lakeprep.sources.deliveries import LISTING_COLUMNS, Tables, is_data_file
from lakeprep.workspace import new_work_dir


@dataclass(frozen=True)
class StreamRun:
    """Folders of one streaming job: its checkpoint and its output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"


# Columns of the delivery listing, in order.
LISTING_SCHEMA = (
    "file_id bigint, file_name string, source_path string, "
    "delivered_at timestamp, exported_at timestamp, is_gzip boolean"
)


def _deepest(spark: SparkSession, folder: str, name: str) -> int:
    """A number of folder levels below ``folder`` that no listing lies deeper than.

    Lists the files; their content is not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    above = F.substring_index("path", f"/{name}", 1)
    return files.where(F.contains("path", F.lit(f"/{name}"))).agg(F.max(F.size(F.split(above, "/")))).first()[0] or 0


def listing_stream(
    spark: SparkSession, folder: str, name: str = "source_files.parquet", batch_bytes: int = 256 << 20
) -> DataFrame:
    """The listings called ``name`` in ``folder`` or anywhere below it, as a stream of rows.

    A listing is a file or a folder of part files.  New ones are picked up by
    the next run; files already processed are remembered in the
    checkpoint.  A batch takes files of up to ``batch_bytes`` together, since each
    batch costs the same however few rows it has.
    """
    levels = ["*/" * n + name for n in range(_deepest(spark, folder, name) + 1)]
    return (
        spark.readStream.schema(LISTING_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{folder.rstrip('/')}/{{{','.join(levels)}}}")
        .select(*LISTING_COLUMNS)
    )


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run_dir(spark: SparkSession, root: str | None, label: str) -> StreamRun:
    return StreamRun(root or new_work_dir(spark, label))


# What the de-duplicated listing sink holds at the end, in DuckDB SQL.
DEDUPED_LISTING_SQL = """
SELECT DISTINCT file_id, file_name, source_path,
       timezone('UTC', delivered_at) AS delivered_at,
       timezone('UTC', exported_at) AS exported_at, is_gzip
FROM source_files
"""

# The current delivery per data file name, in DuckDB SQL.
LATEST_DELIVERY_SQL = """
SELECT file_name,
       arg_max(file_id, (delivered_at, file_id)) AS file_id,
       timezone('UTC', max(delivered_at)) AS delivered_at,
       CAST(count(DISTINCT file_id) AS BIGINT) AS deliveries
FROM source_files
WHERE file_name LIKE '%.txt' OR file_name LIKE '%.txt.gz'
GROUP BY file_name
"""


def dedupe_listing(listing: DataFrame) -> DataFrame:
    """Drop listing rows whose file_id was seen before (state kept in the checkpoint)."""
    return listing.dropDuplicates(["file_id"])


def stream_dedupe_listing(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Pass every delivery downstream once; returns what the append-only sink holds."""
    run = _run_dir(spark, root, "stream-dedupe")
    q = (
        dedupe_listing(listing_stream(spark, tables_dir))
        .writeStream.format("parquet")
        .option("path", run.output)
        .option("checkpointLocation", run.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.parquet(run.output)


def late_alerts(listing: DataFrame, hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """One alert per delivery that arrived more than ``hours`` after export."""
    lag = lag_hours(F.col("delivered_at"), F.col("exported_at"))
    return (
        dedupe_listing(listing)
        .filter(F.col("exported_at").isNotNull())
        .select("file_id", "file_name", "exported_at", "delivered_at", lag.alias("lag_hours"))
        .filter(F.col("lag_hours") > hours)
    )


def stream_late_delivery_alerts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Alerts for late deliveries written exactly once to an append-only sink."""
    run = _run_dir(spark, root, "stream-late")
    q = (
        late_alerts(listing_stream(spark, tables_dir))
        .writeStream.format("parquet")
        .option("path", run.output)
        .option("checkpointLocation", run.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.schema(
        "file_id bigint, file_name string, exported_at timestamp, delivered_at timestamp, lag_hours double"
    ).parquet(run.output)


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def latest_per_file(listing: DataFrame) -> DataFrame:
    """Current delivery and delivery count per data file name (complete-mode aggregate)."""
    d = dedupe_listing(listing.filter(is_data_file()))
    return d.groupBy("file_name").agg(
        F.max(F.struct("delivered_at", "file_id")).alias("w"), F.count(F.lit(1)).alias("deliveries")
    ).select("file_name", "w.file_id", "w.delivered_at", "deliveries")


def stream_latest_delivery_per_file(
    spark: SparkSession, tables_dir: str, root: str | None = None
) -> DataFrame:
    """Which delivery is current for every data file name, maintained from the stream."""
    run = _run_dir(spark, root, "stream-latest")
    q = (
        latest_per_file(listing_stream(spark, tables_dir))
        .writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(run.output))
        .option("checkpointLocation", run.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.parquet(run.output)


def data_line_counts(source_lines: DataFrame) -> DataFrame:
    """Data lines (non-blank, after the header, header repeats excluded) per delivered file."""
    files = source_lines.filter(F.col("line_no") == 0).select("file_id")
    return data_lines(files, source_lines).groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))


def lines_per_day(listing: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Deliveries and delivered data lines per UTC arrival day; late rows still count."""
    d = dedupe_listing(listing.filter(is_data_file())).join(line_counts, "file_id", "left")
    return d.groupBy(F.window("delivered_at", "1 day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
    ).select(utc_day(F.col("window.start")).alias("day"), "deliveries", "lines")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def stream_lines_per_delivery_day(
    spark: SparkSession, tables_dir: str, root: str | None = None
) -> DataFrame:
    """Daily windows of deliveries and lines, window state kept in the checkpoint."""
    run = _run_dir(spark, root, "stream-days")
    tables = Tables(spark, tables_dir)
    counts_path = f"{run.root}/line_counts"
    data_line_counts(tables.source_lines).write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    q = (
        lines_per_day(listing_stream(spark, tables_dir), counts)
        .writeStream.outputMode("complete")
        .foreachBatch(_overwrite_each_batch(run.output))
        .option("checkpointLocation", run.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return spark.read.parquet(run.output)


def _apply_to_store(store: DeliveryStore, lines: DataFrame, counts_dir: str | None = None):
    def apply(batch: DataFrame, epoch: int) -> None:
        store.apply(batch, lines)
        if counts_dir is not None:
            store.per_state().write.mode("overwrite").parquet(f"{counts_dir}/epoch={epoch:06d}")

    return apply


def stream_into_store(
    spark: SparkSession, tables_dir: str, root: str, counts: bool = False
) -> DeliveryStore:
    """Apply the delivery stream to a store under ``root`` (checkpoint beside it)."""
    tables = Tables(spark, tables_dir)
    run = StreamRun(root)
    store = DeliveryStore(spark, f"{run.root}/store")
    counts_dir = f"{run.root}/counts" if counts else None
    q = (
        listing_stream(spark, tables_dir)
        .writeStream.foreachBatch(_apply_to_store(store, tables.source_lines, counts_dir))
        .option("checkpointLocation", run.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return store


def stream_ingest_deliveries(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stage deliveries as they stream in; per file name, the staged delivery and rows."""
    root = root or new_work_dir(spark, "stream-ingest")
    store = stream_into_store(spark, tables_dir, root)
    return store.per_file().select("file_name", "file_id", "n")


def stream_running_links_by_state(
    spark: SparkSession, tables_dir: str, root: str | None = None
) -> DataFrame:
    """Running staged links per state, re-emitted after every micro-batch; the latest counts."""
    root = root or new_work_dir(spark, "stream-states")
    store = stream_into_store(spark, tables_dir, root, counts=True)
    check_state_source(store.schema(), store.spec)
    return store.per_state()
