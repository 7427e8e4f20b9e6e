"""Incremental staging: apply deliveries one batch at a time, resumably.

A :class:`DeliveryStore` only ever adds folders:

* ``raw/<attempt>/`` -- the files that one attempt landed;
* ``rows/run=<run>/ano=<y>/uf=<s>/`` -- staged rows, each with its ``delivery_id``;
* ``_schema/<name>/`` -- column names and types, from the smallest visible delivery;
* ``_log/entry=<n>/`` -- which deliveries count, with their row counts, and the
  folders that hold their files, rows and schema.

A log entry is written last and never changed, so an attempt that stops
half-way leaves folders that nothing refers to, and the next one starts afresh.
When a smaller delivery arrives late, one log entry of the next *generation*
switches all visible deliveries to its schema at once.  Only if that schema has
other columns or types are they staged again, into new folders.

The visible table holds, per file name, the rows of its newest logged delivery
(latest ``delivered_at``, then larger ``file_id``).  A store has one writer at
a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.operators.joins import maybe_broadcast
from lakeprep.plans.ingest import (
    IngestSpec,
    check_state_source,
    derive_schema,
    landed_sample,
    stage_records,
    staged_schema,
)
from lakeprep.plans.presets import EMPLOYMENT_2020
from lakeprep.sinks.landing import land_raw, read_manifest
from lakeprep.sinks.parquet import write_staged
from lakeprep.sources.deliveries import Tables, is_data_file
from lakeprep.sources.delimited import SampledSchema, raw_records, schema_of
from lakeprep.sources.staged import read_staged
from lakeprep.workspace import new_work_dir

_LOG_SCHEMA = (
    "file_name string, file_id bigint, delivered_at timestamp, n bigint, "
    "states array<struct<uf: int, n: bigint>>, raw string, run string, "
    "schema string, generation int"
)

# A batch of at most this many deliveries is also a filter on the scan of lines.
SCAN_FILTER_IDS = 5_000


def _newer(at: str, fid: str, cur_at: str, cur_id: str):
    return F.col(cur_id).isNull() | (F.struct(F.col(at), F.col(fid)) > F.struct(F.col(cur_at), F.col(cur_id)))


class DeliveryStore:
    """A staged table maintained by applying deliveries (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str, spec: IngestSpec = EMPLOYMENT_2020):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.rows_dir = f"{self.root}/rows"
        self.log_dir = f"{self.root}/_log"

    # -- state -------------------------------------------------------------

    def log(self) -> DataFrame:
        """Every logged delivery, once for each generation that it is in."""
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_dir)
        except AnalysisException:
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def current(self) -> DataFrame:
        """The visible delivery of every file name; ``applied`` counts the name's deliveries."""
        log = self.log()
        counts = log.groupBy("file_name").agg(F.count_distinct("file_id").alias("applied"))
        last = log.agg(F.max("generation")).first()[0]
        columns = [c for c in log.columns if c not in ("file_name", "delivered_at", "file_id")]
        newest = F.max_by(F.struct(*columns), F.struct("delivered_at", "file_id")).alias("w")
        key = F.max(F.struct("delivered_at", "file_id")).alias("k")
        found = log.where(F.col("generation") == F.lit(last)).groupBy("file_name").agg(key, newest)
        return found.select("file_name", "k.*", "w.*").join(counts, "file_name")

    def _schema_name(self) -> str | None:
        last = self.log().orderBy(F.desc("generation")).first()
        return None if last is None else last["schema"]

    def schema(self, name: str | None = None) -> SampledSchema:
        rows = self._schema_rows(name or self._schema_name())
        return SampledSchema(
            headers=[r["header"] for r in rows],
            names=[r["name"] for r in rows],
            types=[r["type"] for r in rows],
        )

    def _schema_rows(self, name: str) -> list:
        return self.spark.read.parquet(f"{self.root}/_schema/{name}").orderBy("position").collect()

    def _new_schema(self, raw: str, file_name: str, sample_id: int) -> str:
        """Derives and saves the schema of a landed delivery; returns its name."""
        raw_dir = f"{self.root}/raw/{raw}"
        manifest = read_manifest(self.spark, raw_dir)
        schema = derive_schema(self.spark, raw_dir, manifest, file_name, self.spec)
        rows = [
            (i, h, n, t, sample_id)
            for i, (h, n, t) in enumerate(zip(schema.headers, schema.names, schema.types))
        ]
        name = uuid.uuid4().hex
        df = self.spark.createDataFrame(
            rows, "position int, header string, name string, type string, sample_id bigint"
        )
        df.coalesce(1).write.parquet(f"{self.root}/_schema/{name}")
        return name

    def _stage(self, deliveries: DataFrame, raw: str, schema: str, generation: int) -> DataFrame:
        """Stages ``deliveries`` from their landed files; returns their log rows, not yet written."""
        run, raw_dir = uuid.uuid4().hex, f"{self.root}/raw/{raw}"
        own = deliveries.select("file_name", "file_id", "delivered_at")
        manifest = read_manifest(self.spark, raw_dir)
        keep = manifest.join(maybe_broadcast(own.select("file_id")), "file_id", "left_semi")
        keyed = maybe_broadcast(keep.select("delivery", F.col("file_id").alias("delivery_id")))
        records = raw_records(self.spark, raw_dir, manifest, self.spec.dialect).join(keyed, "delivery")
        rows = stage_records(records, self.schema(schema), self.spec, carry=["delivery_id"])
        # Deliveries share files, so that their number doesn't set the number of files.
        write_staged(rows, f"{self.rows_dir}/run={run}", self.spec.partition_by)
        written = self._rows(schema).where(F.col("run") == run)
        per_state = written.groupBy("delivery_id", "uf").agg(F.count(F.lit(1)).alias("n"))
        counts = per_state.groupBy(F.col("delivery_id").alias("file_id")).agg(
            F.sum("n").alias("n"), F.collect_list(F.struct("uf", "n")).alias("states")
        )
        return own.join(counts, "file_id", "left").select(
            "file_name",
            "file_id",
            "delivered_at",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            "states",
            F.lit(raw).alias("raw"),
            F.lit(run).alias("run"),
            F.lit(schema).alias("schema"),
            F.lit(generation).alias("generation"),
        )

    def _commit(self, rows: DataFrame) -> None:
        rows.coalesce(1).write.parquet(f"{self.log_dir}/entry={uuid.uuid4().hex}")

    def _follow_sample(self) -> None:
        """Switches to the schema of the smallest visible delivery if it isn't in use yet."""
        visible = self.current().checkpoint()
        first = visible.orderBy("file_id").first()
        if first is None or first["file_id"] == self._schema_rows(first["schema"])[0]["sample_id"]:
            return
        schema = self._new_schema(first["raw"], first["file_name"], first["file_id"])
        self._commit(self._switched(visible, first["schema"], schema, first["generation"] + 1))

    def _switched(self, visible: DataFrame, old: str, new: str, generation: int) -> DataFrame:
        """Log rows of ``visible`` under another schema; they are staged again only if it differs."""
        before, after = self.schema(old), self.schema(new)
        same = visible.drop("applied", "entry").withColumns(
            {"schema": F.lit(new), "generation": F.lit(generation)}
        )
        if (before.names, before.types) == (after.names, after.types):
            return same
        staged = same.limit(0)
        for landed in visible.select("raw").distinct().collect():
            own = visible.where(F.col("raw") == landed["raw"])
            staged = staged.unionByName(self._stage(own, landed["raw"], new, generation))
        return staged

    # -- applying ----------------------------------------------------------

    def pending(self, deliveries: DataFrame) -> DataFrame:
        """Of ``deliveries``, the newest data delivery per name that is newer than the visible one."""
        d = deliveries.filter(is_data_file()).dropDuplicates(["file_id"])
        newest = d.groupBy("file_name").agg(F.max(F.struct("delivered_at", "file_id")).alias("w"))
        newest = newest.select("file_name", "w.delivered_at", "w.file_id")
        cur = self.current().select(
            "file_name", F.col("delivered_at").alias("_c_at"), F.col("file_id").alias("_c_id")
        )
        joined = newest.join(cur, "file_name", "left")
        return joined.filter(_newer("delivered_at", "file_id", "_c_at", "_c_id")).select(
            "file_id", "file_name", "delivered_at"
        )

    def apply(self, deliveries: DataFrame, lines: DataFrame) -> int:
        """Apply a batch of listing rows; returns how many deliveries became visible.

        Lands and stages what is pending and logs it last.  Then, also when
        nothing was pending, makes sure that the schema is the right one, which
        completes a switch that an earlier run did not finish.
        """
        todo = self.pending(deliveries).checkpoint(eager=True)
        n = todo.count()
        if n:
            if n <= SCAN_FILTER_IDS:
                ids = [r["file_id"] for r in todo.select("file_id").collect()]
                lines = lines.where(F.col("file_id").isin(ids))
            raw = uuid.uuid4().hex
            manifest = land_raw(todo, lines, f"{self.root}/raw/{raw}")
            schema, others = self._schema_name(), None
            generation = self.log().agg(F.max("generation")).first()[0] or 0
            sample_id, sample = landed_sample(manifest)
            stay = self.current().join(maybe_broadcast(todo.select("file_name")), "file_name", "left_anti")
            stay = stay.checkpoint()
            lowest = stay.agg(F.min("file_id")).first()[0]
            if schema is None:
                schema = self._new_schema(raw, sample, sample_id)
            elif lowest is None or sample_id < lowest:
                # The batch brings the next schema, so it is staged under that at once.
                old, schema = schema, self._new_schema(raw, sample, sample_id)
                generation += 1
                others = self._switched(stay, old, schema, generation)
            rows = self._stage(todo, raw, schema, generation)
            self._commit(rows if others is None else rows.unionByName(others))
        self._follow_sample()
        return n

    # -- reading -----------------------------------------------------------

    def _rows(self, name: str | None = None) -> DataFrame:
        schema = self.schema(name)
        names, types = list(schema.names), list(schema.types)
        data = schema_of(names, types)
        fields = list(data.fields) + [
            T.StructField("file_name", T.StringType(), True),
            T.StructField("delivery_id", T.LongType(), True),
            T.StructField("run", T.StringType(), True),
        ] + [T.StructField(k, T.IntegerType(), True) for k in self.spec.partition_by]
        typed = T.StructType(fields)
        converted = {n: T.IntegerType() for n in self.spec.lenient_int_columns}
        converted.update({n: T.DoubleType() for n in names if self.spec.is_decimal_comma(n)})
        typed = T.StructType(
            [T.StructField(f.name, converted.get(f.name, f.dataType), True) for f in typed.fields]
        )
        return self.spark.read.schema(typed).parquet(self.rows_dir)

    def table(self) -> DataFrame:
        """The visible staged rows (same columns as the normalized staging).

        While deliveries arrive, the schema may come from one whose header does
        not name the state's source; then there is no table to read yet.
        """
        check_state_source(self.schema(), self.spec)
        visible = self.current().select("run", F.col("file_id").alias("delivery_id"))
        rows = self._rows().join(maybe_broadcast(visible), ["run", "delivery_id"], "left_semi")
        return rows.drop("run", "delivery_id")

    def per_state(self) -> DataFrame:
        """Visible rows per state, from the logged counts."""
        states = self.current().select(F.explode("states").alias("s")).select("s.*")
        return states.groupBy("uf").agg(F.sum("n").cast("bigint").alias("n"))

    def per_file(self) -> DataFrame:
        """Visible delivery and row count per file name."""
        return self.current().select("file_name", "file_id", "n", "applied")


def compact(store: DeliveryStore, path: str) -> DataFrame:
    """Write the store's visible rows as one plain staged folder at ``path`` and open it.

    Readers of the compacted folder need no delivery log; the store itself is
    left as it is (its folders are still the record of what was applied).
    """
    visible = store.table()
    write_staged(visible, path, store.spec.partition_by)
    return read_staged(store.spark, path, schema=staged_schema(visible, store.spec.partition_by))


def store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply deliveries in monthly batches, then compact the store into a plain staged folder."""
    store = ingest_incremental(spark, tables_dir)
    return compact(store, f"{store.root}/compacted")


def arrival_batches(deliveries: DataFrame, unit: str = "month") -> list:
    """Batch keys (start of each arrival ``unit``), in order; one small row per batch."""
    key = F.date_trunc(unit, "delivered_at")
    return [r[0] for r in deliveries.select(key.alias("k")).distinct().orderBy("k").collect()]


def ingest_incremental(
    spark: SparkSession, tables_dir: str, root: str | None = None, unit: str = "month"
) -> DeliveryStore:
    """Stage deliveries in arrival batches of one ``unit`` each into a store at ``root``.

    Rerunning with the same ``root`` resumes: deliveries already applied are
    skipped without being landed or parsed again.
    """
    tables = Tables(spark, tables_dir)
    store = DeliveryStore(spark, root or new_work_dir(spark, "incremental"))
    listing = tables.source_files
    key = F.date_trunc(unit, "delivered_at")
    for start in arrival_batches(listing, unit):
        batch = listing.filter(key == F.lit(start))
        store.apply(batch, tables.source_lines)
    return store


def ingest_incremental_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged delivery and row count per file name after applying monthly arrival batches."""
    store = ingest_incremental(spark, tables_dir)
    return store.per_file().select("file_name", "file_id", "n")


def redelivery_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage each name's first delivery, then merge every redelivery in arrival order.

    Merge round ``r`` applies the ``r``-th redelivery of every name at once;
    ``replaced`` counts the merges applied to a name.
    """
    tables = Tables(spark, tables_dir)
    store = DeliveryStore(spark, new_work_dir(spark, "upsert"))
    d = tables.source_files.filter(is_data_file()).dropDuplicates(["file_id"])
    order = Window.partitionBy("file_name").orderBy("delivered_at", "file_id")
    ranked = d.withColumn("_r", F.row_number().over(order) - 1).checkpoint(eager=True)
    rounds = ranked.agg(F.max("_r")).first()[0] or 0
    for r in range(rounds + 1):
        store.apply(ranked.filter(F.col("_r") == r).drop("_r"), tables.source_lines)
    return store.per_file().select(
        "file_name", "file_id", "n", (F.col("applied") - 1).cast("int").alias("replaced")
    )
