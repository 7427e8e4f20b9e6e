"""Plan shapes: what Catalyst must keep for the jobs to scale."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeprep.functions.convert import decimal_comma, lenient_int
from lakeprep.plans import links, pay
from lakeprep.plans.ingest import stage_records
from lakeprep.plans.presets import EMPLOYMENT_2020
from lakeprep.plans.staging import staged, staged_run
from lakeprep.sinks.landing import read_manifest
from lakeprep.sources.delimited import raw_records

from tests import brute_force as bf


def _plan(spark, df, name):
    df.createOrReplaceTempView(name)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {name}").first()[0]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_staging_transform_is_one_pipeline(spark, folder):
    run = staged_run(spark, folder)
    records = raw_records(spark, run.raw_dir, read_manifest(spark, run.raw_dir))
    plan = _plan(spark, stage_records(records, run.schema, EMPLOYMENT_2020), "staging_probe")
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_counts_prune_columns_and_combine_map_side(spark, folder):
    plan = _plan(spark, links.count_by_industry(staged(spark, folder)), "count_probe")
    assert "ReadSchema: struct<cnae_2_0_classe:int>" in plan
    assert "partial_count" in plan


def test_pay_filters_reach_the_scan(spark, folder):
    plan = _plan(spark, pay.pay_by_schooling_level(staged(spark, folder)), "pay_probe")
    assert "PushedFilters: [IsNotNull(vl_remun_media_nom), GreaterThan(vl_remun_media_nom,0.0)]" in plan


# Text drawn from the characters that matter to the parsers.
numeric_text = st.text(alphabet="0123456789 +-.,eEnão", max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(numeric_text, min_size=50, max_size=200))
def test_conversions_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(lenient_int("v").alias("i"), decimal_comma("v").alias("d")).collect()
    for v, r in zip(values, got):
        assert r.i == bf.lenient_int(v)
        want = bf.decimal_comma(v)
        assert (r.d is None and want is None) or r.d == pytest.approx(want)
