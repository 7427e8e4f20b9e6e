"""Estimates within their error bounds; models against numpy brute force or held-out accuracy."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

from lakeprep.plans import estimates, models
from lakeprep.plans.staging import staged

from tests import brute_force as bf
from tests.compare import assert_df


@pytest.fixture(scope="module")
def case(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    names, rows = bf.stage_rows(folder)
    return spark, folder, staged(spark, folder), rows


def test_distinct_occupations_within_bound(case):
    spark, folder, df, rows = case
    exact = defaultdict(set)
    n = Counter()
    for r in rows:
        n[r["uf"]] += 1
        if r["cbo_ocupacao_2002"] is not None:
            exact[r["uf"]].add(r["cbo_ocupacao_2002"])
    got = estimates.approx_distinct_occupations_by_state(df).collect()
    assert len(got) == len(n)
    for g in got:
        assert g.n == n[g.uf]
        assert abs(g.occupations - len(exact[g.uf])) <= 0.05 * len(exact[g.uf])


def _q(values, x):
    v = sorted(values)
    if x <= 0:
        return v[0]
    if x >= 1:
        return v[-1]
    return v[math.ceil(x * len(v)) - 1]


def test_pay_quantiles_within_rank_error(case):
    spark, folder, df, rows = case
    per = defaultdict(list)
    for r in rows:
        if r["vl_remun_media_nom"] is not None and r["vl_remun_media_nom"] > 0:
            per[r["uf"]].append(r["vl_remun_media_nom"])
    got = estimates.approx_pay_quantiles_by_state(df).collect()
    assert len(got) == len(per)
    for g in got:
        v = per[g.uf]
        assert g.n == len(v)
        for q, val in ((0.1, g.p10), (0.5, g.p50), (0.9, g.p90)):
            assert _q(v, q - 0.01) <= val <= _q(v, q + 0.01)


def test_stratified_sample(case):
    spark, folder, df, rows = case
    a = estimates.stratified_sample_by_state(spark, folder).collect()
    b = estimates.stratified_sample_by_state(spark, folder).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    n = Counter(r["uf"] for r in rows)
    for g in a:
        assert g.n == n[g.uf]
        assert abs(g.sampled - 0.01 * g.n) <= 4 * math.sqrt(0.0099 * g.n) + 1


def test_heavy_municipalities(case):
    spark, folder, df, rows = case
    c = Counter(r["municipio"] for r in rows if r["municipio"] is not None)
    total = sum(c.values())
    got = {g.municipio: g.estimate for g in estimates.approx_heavy_municipalities(df).collect()}
    for m, k in c.items():
        if k >= 0.01 * total:
            assert m in got
        if k < 0.009 * total:
            assert m not in got
    for m, e in got.items():
        assert abs(e - c[m]) <= 0.001 * total


def test_wage_regression_matches_least_squares(case):
    spark, folder, df, rows = case
    per = defaultdict(lambda: ([], []))
    for r in rows:
        if (r["uf"] is not None and r["vl_remun_media_nom"] and r["vl_remun_media_nom"] > 0
                and r["idade"] is not None and r["escolaridade_apos_2005"] is not None
                and r["sexo_trabalhador"] in (1, 2) and r["qtd_hora_contr"] and r["qtd_hora_contr"] > 0):
            a = float(r["idade"])
            x, y = per[r["uf"]]
            x.append([1.0, a, a * a, float(r["sexo_trabalhador"] == 2), float(r["escolaridade_apos_2005"]),
                      math.log(r["qtd_hora_contr"])])
            y.append(math.log(r["vl_remun_media_nom"]))
    exp = []
    for uf, (x, y) in per.items():
        if len(y) < 200:
            continue
        coef = np.linalg.lstsq(np.array(x), np.array(y), rcond=None)[0]
        exp += [dict(uf=uf, term=t, coef=float(c), n=len(y)) for t, c in zip(models.WAGE_TERMS, coef)]
    got = models.wage_regression_by_state(df).collect()
    assert len(got) == len(exp) and exp
    want = {(e["uf"], e["term"]): e for e in exp}
    for g in got:
        e = want[(g.uf, g.term)]
        assert g.n == e["n"]
        assert math.isclose(g.coef, e["coef"], rel_tol=1e-6, abs_tol=1e-9)


def _mix(rows, min_rows=0):
    counts = defaultdict(Counter)
    for r in rows:
        s = r["ibge_subsetor"]
        if r["municipio"] is not None and s is not None and 1 <= s <= 25:
            counts[r["municipio"]][s] += 1
    out = {}
    for m, c in counts.items():
        total = sum(c.values())
        if total >= min_rows:
            out[m] = (total, np.array([c[s] / total for s in range(1, 26)]))
    return out


def test_kmeans_matches_numpy(case):
    spark, folder, df, rows = case
    mix = _mix(rows)
    codes = sorted(mix)
    mat = np.array([mix[m][1] for m in codes])
    seeds = sorted(codes, key=lambda m: (-mix[m][0], m))[:8]
    centers = np.array([mix[m][1] for m in seeds])
    for _ in range(20):
        d = ((mat[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        for k in range(len(centers)):
            if (assign == k).any():
                centers[k] = mat[assign == k].mean(axis=0)
    exp = [dict(municipio=m, cluster=int(a), rows=mix[m][0]) for m, a in zip(codes, assign)]
    assert_df(models.kmeans_municipality_industry_mix(df), exp)


def test_similar_municipalities_brute_force(case):
    spark, folder, df, rows = case
    mix = _mix(rows, 50)
    codes = sorted(mix)
    unit = {m: v / np.linalg.norm(v) for m, (_, v) in mix.items()}
    exp = []
    for m in codes:
        sims = sorted(((float(unit[m] @ unit[o]), o) for o in codes if o != m), key=lambda t: (-t[0], t[1]))[:5]
        exp += [dict(municipio=m, rank=i + 1, neighbour=o, similarity=s) for i, (s, o) in enumerate(sims)]
    assert_df(models.similar_municipalities_top5(df), exp)


def test_classifier_beats_majority_on_held_out(case):
    spark, folder, df, rows = case
    out = {r.band: r for r in models.pay_band_classifier(df).collect()}
    overall = out.pop("all")
    assert overall.n == sum(r.n for r in out.values())
    majority = max(r.n for r in out.values()) / overall.n
    assert overall.accuracy > majority


def test_imputation_fills_missing_pay(case):
    spark, folder, df, rows = case
    got = {r.column: r for r in models.impute_missing_pay(df).collect()}
    for c in models.IMPUTED_PAY:
        missing = sum(r[c] is None for r in rows)
        observed = sum(r[c] for r in rows if r[c] is not None)
        assert got[c].imputed == missing
        assert math.isclose(got[c].total_observed, observed, rel_tol=1e-9)
        assert got[c].total_with_imputed >= got[c].total_observed


def test_similarity_block_path_equals_broadcast_path(case):
    spark, folder, df, rows = case
    broadcast = models.similar_municipalities_top5(df).collect()
    blocked = models.similar_municipalities_top5(df, broadcast_max=0, block_rows=40).collect()
    cols = ["municipio", "rank", "neighbour", "similarity"]
    assert_df(spark.createDataFrame(blocked, "municipio int, rank int, neighbour int, similarity double"),
              [r.asDict() for r in broadcast], cols)


def test_stratified_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(4000).selectExpr("cast(id % 3 as int) AS uf", "id % 1500 AS v")
    few, many = (
        estimates.stratified_sample(rows.repartition(n), 0.1, seed=5).groupBy("uf", "v").count()
        for n in (2, 9)
    )
    assert few.exceptAll(many).isEmpty() and many.exceptAll(few).isEmpty()
    assert 250 < few.agg({"count": "sum"}).first()[0] < 550


def test_imputed_total_is_close_to_the_true_one(case):
    spark, folder, df, rows = case
    for column in models.IMPUTED_PAY:
        known = df.where(F.col(column).isNotNull())
        hidden = F.when(F.xxhash64("*") % 5 != 0, F.col(column)).alias(column)
        masked = known.select(*[hidden if c == column else F.col(c) for c in df.columns])
        true = known.agg(F.sum(column)).first()[0]
        (got,) = [r for r in models.impute_missing_pay(masked).collect() if r.column == column]
        assert got.imputed > 0
        assert math.isclose(got.total_with_imputed, true, rel_tol=0.02)
        filled = models.impute_pay(masked)
        assert filled.count() == known.count()
        assert math.isclose(filled.agg(F.sum(column)).first()[0], got.total_with_imputed, rel_tol=1e-9)
