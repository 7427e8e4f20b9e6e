"""Generic readers and writers on small files written by the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeprep.functions.names import sanitize_columns, snake_case_columns
from lakeprep.operators.explore import count_by, preview
from lakeprep.sinks import catalog
from lakeprep.sinks.catalog import register_table
from lakeprep.sinks.landing import choose_part_lines, choose_tasks, land_raw
from lakeprep.sinks.parquet import write_staged
from lakeprep.sources.delimited import Dialect, infer_types, read_delimited, with_source_file
from lakeprep.sources.staged import read_staged


def _write(folder: str, name: str, text: str, encoding: str = "latin-1") -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(text.encode(encoding))
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="io-", dir="/tmp")


def test_pinned_scan_keeps_malformed_rows(spark, scratch):
    _write(scratch, "a.txt", "a;b\n1;x\n2\n3;4;5\n;\n")
    df = read_delimited(spark, scratch, schema="a int, b int")
    assert sorted(df.collect(), key=str) == sorted(
        [(1, None), (2, None), (3, 4), (None, None)], key=str
    )


def test_pinned_scan_binds_by_position(spark, scratch):
    _write(scratch, "a.txt", "b;a\n20;10\n")
    row = read_delimited(spark, scratch, schema="a int, b int").first()
    assert (row.a, row.b) == (20, 10)


def test_inference_and_charset(spark, scratch):
    _write(scratch, "a.txt", "Idade;Mês;Vl\n  12;não;1,5\n   3;01;2,0\n")
    raw = read_delimited(spark, scratch, Dialect(encoding="latin1"))
    assert dict(raw.dtypes)["Idade"] == "double"
    trimmed = read_delimited(spark, scratch, trim=True)
    assert dict(trimmed.dtypes)["Idade"] == "int"
    assert {r["Mês"] for r in trimmed.collect()} == {"não", "01"}
    tagged = with_source_file(trimmed)
    assert tagged.first().file_name.endswith("a.txt")


def test_gzip_and_name_cleaning(spark, scratch):
    import gzip

    with gzip.open(os.path.join(scratch, "a.txt.gz"), "wb") as f:
        f.write("CNAE 2.0 Classe;Vínculo Ativo 31/12\n01113;1\n".encode("latin-1"))
    df = read_delimited(spark, scratch)
    cleaned = sanitize_columns(snake_case_columns(df))
    assert cleaned.columns == ["cnae_2_0_classe", "vinculo_ativo_31_12"]
    assert cleaned.first().cnae_2_0_classe == 1113


def test_null_partition_key_and_overwrite_modes(spark, scratch):
    path = os.path.join(scratch, "staged")
    df = spark.createDataFrame([(1, 10, "a"), (2, None, "b")], "y int, g int, v string")
    write_staged(df, path, ("y", "g"))
    assert os.path.isdir(os.path.join(path, "y=2", "g=__HIVE_DEFAULT_PARTITION__"))
    back = read_staged(spark, path, schema="v string, y int, g int")
    assert back.columns == ["v", "y", "g"] and back.count() == 2
    write_staged(spark.createDataFrame([(2, 5, "c")], "y int, g int, v string"), path, ("y", "g"), dynamic=True)
    assert sorted(r.y for r in read_staged(spark, path).collect()) == [1, 2, 2]
    write_staged(spark.createDataFrame([(2, 5, "c")], "y int, g int, v string"), path, ("y", "g"))
    assert [r.y for r in read_staged(spark, path).collect()] == [2]


def test_balancing_shuffles_unsorted_whatever_the_session_says(spark, scratch, monkeypatch):
    asked = []
    df = spark.range(9).selectExpr("id", "id % 2 as uf")
    hint = type(df).hint
    monkeypatch.setattr(type(df), "hint", lambda self, *a: asked.append(a) or hint(self, *a))
    write_staged(df, f"{scratch}/t", ["uf"])
    assert asked == [("rebalance", 200, "uf")]
    assert spark.read.parquet(f"{scratch}/t").count() == 9


def test_writer_cap_and_partition_pruning(spark, scratch):
    path = os.path.join(scratch, "capped")
    df = spark.range(5000).select((F.col("id") % 3).cast("int").alias("uf"), F.col("id"))
    write_staged(df, path, ("uf",), max_writers=2)
    for d in os.listdir(path):
        if d.startswith("uf="):
            files = [f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet")]
            assert 1 <= len(files) <= 2
    back = read_staged(spark, path).filter(F.col("uf") == 1)
    assert back.count() == len([i for i in range(5000) if i % 3 == 1])


def test_merged_schemas(spark, scratch):
    path = os.path.join(scratch, "merged")
    spark.createDataFrame([(1, 1)], "a int, k int").write.partitionBy("k").parquet(path)
    spark.createDataFrame([(2, 3, 2)], "a int, b int, k int").write.mode("append").partitionBy("k").parquet(path)
    rows = {r.a: r.b for r in read_staged(spark, path, merge_schema=True).collect()}
    assert rows == {1: None, 2: 3}
    bad = os.path.join(scratch, "conflict")
    spark.createDataFrame([(1, 1)], "a int, k int").write.partitionBy("k").parquet(bad)
    spark.createDataFrame([(2, 2)], "a bigint, k int").write.mode("append").partitionBy("k").parquet(bad)
    with pytest.raises(Exception):
        read_staged(spark, bad, merge_schema=True).collect()


def test_registration_recovers_partitions(spark, scratch):
    path = os.path.join(scratch, "reg")
    df = spark.createDataFrame([(i, i % 4) for i in range(4)], "v int, uf int")
    write_staged(df, path, ("uf",))
    spark.sql("CREATE DATABASE IF NOT EXISTS io_probe")
    spark.sql("DROP TABLE IF EXISTS io_probe.raw_t")
    spark.catalog.createTable("io_probe.raw_t", path=path, source="parquet")
    assert spark.table("io_probe.raw_t").count() == 0
    t = register_table(spark, path, "io_probe", "t")
    assert t.count() == 4
    assert sorted(r.uf for r in count_by(t, "uf").collect()) == [0, 1, 2, 3]


def test_preview_orders_and_limits(spark):
    df = spark.range(100).select((F.col("id") * 7 % 100).alias("x"))
    assert [r.x for r in preview(df, 3, [F.col("x").desc()]).collect()] == [99, 98, 97]
    assert preview(df, 10).count() == 10


def test_registration_shows_the_columns_of_all_files(spark, scratch):
    spark.range(2).selectExpr("id AS a", "1 AS k").write.partitionBy("k").parquet(f"{scratch}/t")
    more = spark.range(3).selectExpr("id AS a", "'x' AS b", "2 AS k")
    more.write.mode("append").partitionBy("k").parquet(f"{scratch}/t")
    table = register_table(spark, f"{scratch}/t", "io_tests", "two_column_sets")
    assert set(table.columns) == {"a", "b", "k"}
    assert table.where("b = 'x'").count() == 3 and table.count() == 5


def test_failed_registration_keeps_the_earlier_table(spark, scratch, monkeypatch):
    spark.range(4).selectExpr("id", "id % 2 AS k").write.partitionBy("k").parquet(f"{scratch}/t")
    register_table(spark, f"{scratch}/t", "io_tests", "kept")
    before = {t.name for t in spark.catalog.listTables("io_tests")}

    def fail(self, name):
        raise RuntimeError("no recovery")

    monkeypatch.setattr(type(spark.catalog), "recoverPartitions", fail)
    with pytest.raises(RuntimeError):
        register_table(spark, f"{scratch}/t", "io_tests", "kept")
    assert {t.name for t in spark.catalog.listTables("io_tests")} == before
    assert spark.table("io_tests.kept").count() == 4


def test_failed_exchange_brings_the_earlier_table_back(spark, scratch, monkeypatch):
    spark.range(4).selectExpr("id", "id % 2 AS k").write.partitionBy("k").parquet(f"{scratch}/t")
    register_table(spark, f"{scratch}/t", "io_tests", "exchanged")
    before = {t.name for t in spark.catalog.listTables("io_tests")}
    rename = catalog._rename

    def fail_last(session, table, to):
        if to.endswith("`exchanged`") and not table.endswith("_earlier`"):
            raise RuntimeError("no exchange")
        rename(session, table, to)

    monkeypatch.setattr(catalog, "_rename", fail_last)
    with pytest.raises(RuntimeError):
        register_table(spark, f"{scratch}/t", "io_tests", "exchanged")
    assert {t.name for t in spark.catalog.listTables("io_tests")} == before
    assert spark.table("io_tests.exchanged").count() == 4


def test_incompatible_types_and_managed_tables_are_not_registered(spark, scratch):
    spark.range(4).selectExpr("id", "id % 2 AS k").write.partitionBy("k").parquet(f"{scratch}/t")
    register_table(spark, f"{scratch}/t", "io_tests", "typed")
    spark.range(2).selectExpr("string(id) AS id", "5 AS k").write.partitionBy("k").parquet(f"{scratch}/u")
    spark.range(4).selectExpr("id", "id % 2 AS k").write.mode("append").partitionBy("k").parquet(f"{scratch}/u")
    with pytest.raises(Exception, match="(?i)merge|type"):
        register_table(spark, f"{scratch}/u", "io_tests", "typed")
    assert spark.table("io_tests.typed").count() == 4
    spark.range(3).write.mode("overwrite").saveAsTable("io_tests.managed")
    with pytest.raises(ValueError):
        register_table(spark, f"{scratch}/t", "io_tests", "managed")
    assert spark.table("io_tests.managed").count() == 3


def test_landing_shuffles_into_as_many_partitions_as_parts(spark, scratch):
    files = spark.createDataFrame([(1, "a.txt"), (2, "b.txt")], "file_id long, file_name string")
    lines = spark.range(22).selectExpr(
        "id % 2 + 1 AS file_id", "int(id / 2) AS line_no", "cast(concat('x;', id) AS binary) AS line"
    )
    asked = []
    repartition = type(files).repartition

    def noted(self, *args):
        asked.append(args)
        return repartition(self, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(files), "repartition", noted)
        manifest = land_raw(files, lines, f"{scratch}/raw", part_lines=3)
    assert asked == [(8, "delivery", "part")]
    assert {r.parts for r in manifest.collect()} == {4}


def test_parts_of_large_deliveries_fit_in_memory():
    assert choose_part_lines(70_000_000, 12) == 250_000
    assert choose_part_lines(1_000, 12) == 10_000


def test_many_parts_share_tasks_that_need_no_sorted_shuffle():
    assert choose_tasks(11_000_000, 370) == 200
    assert choose_tasks(1_000, 8) == 8
    assert choose_tasks(1_000_000_000, 5_000) == 2_000


def test_landed_header_is_the_first_line_whatever_its_number(spark, scratch):
    files = spark.createDataFrame([(1, "a.txt"), (2, "b.txt")], "file_id long, file_name string")
    lines = spark.createDataFrame(
        [(1, 0, b"a;b"), (1, 1, b"1;2"), (2, 4, b"0;0"), (2, 3, b"c;d")],
        "file_id long, line_no int, line binary",
    )
    manifest = land_raw(files, lines, f"{scratch}/raw")
    assert {r.delivery: bytes(r.header) for r in manifest.collect()} == {"a.txt": b"a;b", "b.txt": b"c;d"}


def test_inference_skips_columns_and_keeps_space_in_quotes(spark):
    rows = spark.createDataFrame([('7;" 7";7;+3000000000',), ("-1;8;8;1",)], "value string")
    assert infer_types(rows, 4, skip=[2]) == ["int", "string", "string", "bigint"]
