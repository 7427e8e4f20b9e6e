from __future__ import annotations

import math
import os
from collections import Counter

import pytest

from pyspark.sql import functions as F

from lakeprep.plans import staging
from lakeprep.plans.ingest import (
    IngestSpec,
    check_state_source,
    ingest_mapped_job,
    ingest_normalized_job,
    stage_records,
)
from lakeprep.plans.presets import EMPLOYMENT_2020
from lakeprep.plans.staging import source_file_name
from lakeprep.sources.delimited import SampledSchema

from tests import brute_force


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    return v


def _rows(records, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in records)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def staged_pair(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    df, run = ingest_normalized_job(spark, folder)
    return folder, df, run, brute_force.stage(folder)


def test_staged_rows_match_brute_force(staged_pair):
    folder, df, run, expected = staged_pair
    cols = [c for c in expected.columns if c != "source_name"]
    assert df.columns[-3:] == ["file_name", "ano", "uf"]
    assert set(cols) <= set(df.columns)
    got = _rows(df.select(*cols).collect(), cols)
    want = _rows(
        [dict(zip(cols, t)) for t in expected[cols].astype(object).itertuples(index=False)], cols
    )
    assert got == want


def test_lineage_points_at_landed_file(staged_pair):
    folder, df, run, expected = staged_pair
    got = Counter(
        r["name"] for r in df.select(source_file_name("file_name").alias("name")).collect()
    )
    assert got == Counter(expected["source_name"])
    assert all(r.file_name.startswith("file:") for r in df.select("file_name").limit(5).collect())


def test_partition_folders_and_types(staged_pair):
    folder, df, run, expected = staged_pair
    local = run.staged_dir.replace("file:", "")
    dirs = sorted(os.listdir(os.path.join(local, "ano=2020")))
    assert any(d == "uf=__HIVE_DEFAULT_PARTITION__" for d in dirs) == expected.uf.isna().any()
    types = dict(df.dtypes)
    assert types["ano"] == "int" and types["uf"] == "int"
    assert types["mes_desligamento"] == "int"
    assert all(types[c] == "double" for c in df.columns if c.startswith("vl_"))


def test_partition_filter_is_pruned(spark, staged_pair):
    folder, df, run, expected = staged_pair
    df.createOrReplaceTempView("staged_probe")
    plan = spark.sql("EXPLAIN FORMATTED SELECT count(*) FROM staged_probe WHERE uf = 35").first()[0]
    assert "PartitionFilters: [isnotnull(uf" in plan


def test_mapped_agrees_with_normalized(spark, small):
    norm, _ = ingest_normalized_job(spark, small)
    mapped, run = ingest_mapped_job(spark, small)
    assert "file_name" not in mapped.columns
    listed = ["ano", "uf", "mes_desligamento"] + [c for c in mapped.columns if c.startswith("vl_")]
    assert len(listed) == 18
    a = _rows(norm.select(*listed).collect(), listed)
    b = _rows(mapped.select(*listed).collect(), listed)
    assert a == b
    local = run.staged_dir.replace("file:", "")
    for root, _, files in os.walk(local):
        parts = [f for f in files if f.endswith(".parquet")]
        assert len(parts) <= 50


def test_small_parts_keep_one_lineage_per_file(spark, small):
    import gzip
    import tempfile

    from lakeprep.sinks.landing import land_raw
    from lakeprep.sources.deliveries import Tables, current_data_files
    from lakeprep.sources.delimited import raw_records

    tables = Tables(spark, small)
    files = current_data_files(tables.source_files)
    raw = tempfile.mkdtemp(prefix="parts-", dir="/tmp") + "/raw"
    manifest = land_raw(files, tables.source_lines, raw, part_lines=100)
    lines = brute_force.file_lines(small)
    for r in manifest.collect():
        assert r.parts == max(1, -(-(len(lines[r.file_id]) - 1) // 100))
        folder = os.path.join(raw, f"delivery={r.delivery}")
        parts = sorted(os.listdir(folder))
        assert len(parts) == r.parts
        for p in parts:
            gz = [f for f in os.listdir(os.path.join(folder, p)) if f.endswith(".gz")]
            assert len(gz) == 1
            assert gzip.open(os.path.join(folder, p, gz[0])).readline().rstrip(b"\n") == bytes(r.header)
    records = raw_records(spark, raw, manifest)
    assert records.select("file_name").distinct().count() == files.count()
    expected = sum(len(brute_force.data_lines(lines[int(f)])) for f in brute_force.current_files(small).file_id)
    assert records.count() == expected


def test_a_header_without_the_state_source_is_an_error():
    schema = SampledSchema(headers=["MunicÃ\xadpio"], names=["munica_pio"], types=["int"])
    with pytest.raises(ValueError, match="municipio"):
        check_state_source(schema, EMPLOYMENT_2020)


def test_state_comes_from_the_code_as_a_number(spark):
    spec = IngestSpec(state_source="municipio")
    records = spark.createDataFrame([("0355030",), ("355030",), ("",)], "value string")
    schema = SampledSchema(headers=["m"], names=["municipio"], types=["string"])
    records = records.withColumn("file_name", F.lit("f"))
    assert [r.uf for r in stage_records(records, schema, spec).collect()] == [35, 35, None]


def test_changed_input_is_staged_again(spark, tmp_path):
    for name in ("source_files", "source_lines"):
        spark.range(1).write.parquet(f"{tmp_path}/{name}.parquet")
    first = staging.input_fingerprint(spark, str(tmp_path))
    assert staging.input_fingerprint(spark, f"file://{tmp_path}")[2:] == first[2:]
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/source_lines.parquet")
    assert staging.input_fingerprint(spark, str(tmp_path)) != first
