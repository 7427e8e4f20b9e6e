"""Resumable and streaming staging: results equal the one-shot staging across restarts."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeprep.plans import incremental, ingest
from lakeprep.plans.incremental import DeliveryStore, arrival_batches
from lakeprep.sources.deliveries import Tables
from lakeprep.streaming import deliveries as streams

from tests import brute_force as bf
from tests.compare import assert_df


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def expected(folder):
    names, rows = bf.stage_rows(folder)
    current = bf.current_files(folder)
    per_file = Counter(r["source_name"] for r in rows)
    files = [dict(file_name=n, file_id=i, n=per_file[n]) for n, i in zip(current.file_name, current.file_id)]
    return files, Counter(r["uf"] for r in rows)


def test_incremental_resume_after_stop(spark, folder, expected):
    files, _ = expected
    root = tempfile.mkdtemp(prefix="resume-", dir="/tmp")
    tables = Tables(spark, folder)
    listing = tables.source_files
    starts = arrival_batches(listing)

    key = F.date_trunc("month", "delivered_at")
    first = DeliveryStore(spark, root)
    for s in starts[: len(starts) // 2]:
        first.apply(listing.filter(key == F.lit(s)), tables.source_lines)
    store = incremental.ingest_incremental(spark, folder, root=root)
    assert_df(store.per_file().select("file_name", "file_id", "n"), files)
    for s in starts:
        assert store.apply(listing.filter(key == F.lit(s)), tables.source_lines) == 0
    assert store.table().count() == sum(f["n"] for f in files)


def test_redelivery_upsert(spark, folder, expected):
    files, _ = expected
    listing = bf.load(folder, "source_files").drop_duplicates("file_id")
    listing = listing[listing.file_name.str.endswith(".txt") | listing.file_name.str.endswith(".txt.gz")]
    merges = Counter(listing.file_name)
    exp = [dict(f, replaced=merges[f["file_name"]] - 1) for f in files]
    assert_df(incremental.redelivery_upsert(spark, folder), exp)


@pytest.fixture()
def arrivals(folder):
    """A tables folder whose listing arrives in two files; the second repeats a row of the first."""
    root = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    shutil.copy(os.path.join(folder, "source_lines.parquet"), root)
    listing = pq.read_table(os.path.join(folder, "source_files.parquet")).to_pandas()
    listing = listing.sort_values("delivered_at").reset_index(drop=True)
    half = len(listing) // 2
    early, late = listing.iloc[:half], listing.iloc[half - 1:]

    def drop(part, name):
        own = os.path.join(root, "arrivals", "by", "day", name)
        os.makedirs(own)
        part.to_parquet(os.path.join(own, "source_files.parquet"), index=False)

    return root, lambda: drop(early, "1"), lambda: drop(late, "2")


def test_compaction_equals_one_shot_staging(spark, folder, expected):
    names, rows = bf.stage_rows(folder)
    out = incremental.store_compaction(spark, folder)
    assert out.columns[-3:] == ["file_name", "ano", "uf"]
    cols = [c for c in names if c != "file_name"] + ["ano", "uf"]
    assert_df(out, rows, cols)


def test_streams_accept_late_arrivals(spark, folder, expected):
    """The newest deliveries arrive first and the oldest last; results must not change."""
    files, per_uf = expected
    tables_dir = tempfile.mkdtemp(prefix="late-arrivals-", dir="/tmp")
    shutil.copy(os.path.join(folder, "source_lines.parquet"), tables_dir)
    listing = pq.read_table(os.path.join(folder, "source_files.parquet")).to_pandas()
    listing = listing.sort_values("delivered_at", ascending=False).reset_index(drop=True)
    half = len(listing) // 2
    roots = {k: tempfile.mkdtemp(prefix=f"{k}-", dir="/tmp") for k in ("ingest", "days", "latest")}
    for i, part in enumerate((listing.iloc[:half], listing.iloc[half:])):
        os.makedirs(os.path.join(tables_dir, "arrivals", str(i)))
        part.to_parquet(os.path.join(tables_dir, "arrivals", str(i), "source_files.parquet"), index=False)
        ingest = streams.stream_ingest_deliveries(spark, tables_dir, roots["ingest"])
        days = streams.stream_lines_per_delivery_day(spark, tables_dir, roots["days"])
        latest = streams.stream_latest_delivery_per_file(spark, tables_dir, roots["latest"])
    assert_df(ingest, files)
    batch_days = streams.stream_lines_per_delivery_day(spark, folder)
    assert_df(days, batch_days.collect(), ["day", "deliveries", "lines"])
    assert_df(latest, streams.stream_latest_delivery_per_file(spark, folder).collect(),
              ["file_name", "file_id", "deliveries"])


def _same_table(store, spark, folder):
    whole = ingest.ingest_normalized(spark, folder)
    names = [c for c in whole.columns if c != "file_name"]
    seen, want = store.table().select(names), whole.select(names)
    assert seen.exceptAll(want).isEmpty() and want.exceptAll(seen).isEmpty()
    per_state = {r["uf"]: r["n"] for r in store.per_state().collect()}
    assert per_state == {r["uf"]: r["count"] for r in whole.groupBy("uf").count().collect()}


def test_store_equals_one_shot_staging_in_any_order(spark, folder, tmp_path, monkeypatch):
    """Newest deliveries first, one month split over two runs, and a stop before each log entry."""
    tables = Tables(spark, folder)
    listing = tables.source_files.dropDuplicates(["file_id"])
    ids = [r["file_id"] for r in listing.orderBy(F.desc("delivered_at"), "file_id").collect()]
    store = incremental.DeliveryStore(spark, str(tmp_path / "store"))
    half = len(ids) // 2
    for part in (ids[:half], ids[half:]):
        batch = listing.where(F.col("file_id").isin(part))
        with monkeypatch.context() as m:
            m.setattr(store, "_commit", lambda rows: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                store.apply(batch, tables.source_lines)
        with monkeypatch.context() as m:
            m.setattr(store, "_follow_sample", lambda: None)  # stopped before the schema switch
            store.apply(batch, tables.source_lines)
        assert store.apply(batch, tables.source_lines) == 0
    _same_table(store, spark, folder)


def test_listing_may_be_a_folder_of_part_files(spark, folder, tmp_path):
    listing = spark.read.parquet(os.path.join(folder, "source_files.parquet"))
    listing.repartition(3).write.parquet(str(tmp_path / "source_files.parquet"))
    rows = streams.stream_dedupe_listing(spark, str(tmp_path))
    assert rows.count() == listing.select("file_id").distinct().count() > 0


def test_many_listing_files_are_one_batch(spark, folder, tmp_path):
    listing = spark.read.parquet(os.path.join(folder, "source_files.parquet"))
    listing.repartition(4).write.parquet(str(tmp_path / "tables" / "source_files.parquet"))
    streams.stream_latest_delivery_per_file(spark, str(tmp_path / "tables"), str(tmp_path / "run"))
    assert [f for f in os.listdir(tmp_path / "run" / "_checkpoint" / "commits") if f.isdigit()] == ["0"]


def test_store_shares_files_and_keeps_rows_when_the_schema_stays(spark, folder, tmp_path):
    """Two copies of one delivery, made up for the test; the smaller id arrives last."""
    tables = Tables(spark, folder)
    one = tables.source_files.where(F.col("file_name").endswith(".txt.gz")).orderBy("file_id").limit(1)
    known = one.first()["file_id"]
    lines = tables.source_lines.where(F.col("file_id") == known)
    smaller = one.withColumns({"file_id": F.lit(known - 1), "file_name": F.lit("copy.txt.gz")})
    both = lines.union(lines.withColumn("file_id", F.lit(known - 1)))
    store = incremental.DeliveryStore(spark, str(tmp_path / "store"))
    store.apply(one, both)
    store.apply(smaller, both)
    assert len(os.listdir(tmp_path / "store" / "rows")) == 2  # a run for each, and none again
    assert store._schema_rows(store._schema_name())[0]["sample_id"] == known - 1
    assert store.apply(smaller, both) == 0
    counts = [r["n"] for r in store.per_file().collect()]
    assert len(counts) == 2 and counts[0] == counts[1] > 0
    assert store.table().count() == sum(counts)

    together = incremental.DeliveryStore(spark, str(tmp_path / "together"))
    together.apply(one.union(smaller), both)
    (run,) = (tmp_path / "together" / "rows").iterdir()
    states = together.per_state().count()
    assert len(list(run.rglob("*.parquet"))) == states


def test_a_batch_with_the_next_schema_is_staged_once(spark, tmp_path, monkeypatch):
    """Two deliveries, made up for the test; the smaller id arrives last and has a text column."""
    row = "file_id long, file_name string, source_path string, delivered_at timestamp, exported_at timestamp, is_gzip boolean"
    listing = spark.createDataFrame([(i, f"{i}.txt", "x", None, None, False) for i in (1, 2)], row)
    listing = listing.withColumn("delivered_at", F.timestamp_seconds(10 - F.col("file_id")))
    lines = [(i, n, t) for i, code in ((1, b"a;5"), (2, b"7;5")) for n, t in enumerate([b"Codigo;Municipio", code])]
    lines = spark.createDataFrame(lines, "file_id long, line_no int, line binary")
    store = DeliveryStore(spark, str(tmp_path / "store"), ingest.IngestSpec(state_source="municipio", partition_by=["uf"]))
    staged, stage = [], store._stage

    def noted(own, *rest):
        staged.append(sorted(r.file_id for r in own.collect()))
        return stage(own, *rest)

    monkeypatch.setattr(store, "_stage", noted)
    for i in (2, 1):
        assert store.apply(listing.where(F.col("file_id") == i), lines) == 1
    assert sorted(staged) == [[1], [2], [2]]
    assert sorted(r[0] for r in store.table().collect()) == ["7", "a"]
