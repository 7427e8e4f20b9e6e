"""Mart, release, commuting areas, survival and the pay gap against plain Python."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeprep.plans import commuting, mart, pay_gap, release, survival
from lakeprep.plans.staging import staged
from lakeprep.sources.deliveries import Tables

from tests import brute_force
from tests.compare import assert_df


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, staged(spark, folder), brute_force.stage_rows(folder)[1]


def test_mart(spark, case, tmp_path):
    folder, df, rows = case
    codes = {
        "uf": set(brute_force.load(folder, "states").uf_code),
        "municipio": set(brute_force.load(folder, "municipalities").municipio_code),
        "cnae_2_0_classe": {
            int("".join(filter(str.isdigit, c))) for c in brute_force.load(folder, "industry_classes").class_code
        },
    }
    sums: dict = defaultdict(lambda: [0, 0, 0.0])
    for r in rows:
        known = [r[c] if r[c] in codes[c] else -1 for c in mart.CODES]
        s = sums[(2020, *known, r["sexo_trabalhador"], r["faixa_etaria"])]
        s[0] += 1
        s[1] += r["vinculo_ativo_31_12"] == 1
        s[2] += r["vl_remun_dezembro_nom"] or 0.0
    columns = ["ano", *mart.CODES, *mart.GROUPS, "n", "active", "payroll"]
    facts = mart.build_mart(df, Tables(spark, folder), str(tmp_path))
    assert_df(facts, [dict(zip(columns, (*k, *s))) for k, s in sums.items()], columns)
    for code in mart.CODES:
        members = [r[code] for r in spark.read.parquet(f"{tmp_path}/{code}").collect()]
        assert sorted(members) == sorted(codes[code] | {-1})


def test_mart_with_a_wrong_total_or_code_is_an_error(spark, case):
    folder, df, _ = case
    tables = [Tables(spark, folder).read(t) for t in ("states", "municipalities", "industry_classes")]
    known = mart.dictionaries(*tables)
    facts = mart.fact_table(df, known)
    with pytest.raises(ValueError, match="totals"):
        mart.check_mart(facts.withColumn("active", F.col("active") + 1), known, df)
    with pytest.raises(ValueError, match="uf"):
        mart.check_mart(facts, known | {"uf": known["uf"].where("uf > 0")}, df.where("uf IS NULL"))


def _released(rows: list[dict]) -> Counter:
    keys = [
        lambda r: (r["uf"], r["municipio"], r["cnae_2_0_classe"], r["idade"], r["sexo_trabalhador"]),
        lambda r: (r["uf"], None, _down(r["cnae_2_0_classe"], 1000, 1), _down(r["idade"], 10, 10), r["sexo_trabalhador"]),
        lambda r: (r["uf"], None, None, _down(r["idade"], 10, 10), r["sexo_trabalhador"]),
    ]
    out: Counter = Counter()
    for level, key in enumerate(keys):
        n = Counter(map(key, rows))
        out.update({(level, *k): c for k, c in n.items() if c >= 5})
        rows = [r for r in rows if n[key(r)] < 5]
    return out + Counter({(3,) + (None,) * 5: len(rows)})


def _down(v: int | None, step: int, times: int) -> int | None:
    return None if v is None else v // step * times


def test_release(spark, case, tmp_path):
    _, df, rows = case
    expected = _released(rows)
    columns = ["level", *release.SHARED, "n"]
    assert_df(release.release_records(df, f"{tmp_path}/r"), [dict(zip(columns, (*k, n))) for k, n in expected.items()])
    records = spark.read.parquet(f"{tmp_path}/r").groupBy("level", *release.SHARED).count().collect()
    assert {tuple(r)[:-1]: r["count"] for r in records} == {k: n for k, n in expected.items() if k[0] < 3}


def _areas(pairs: list[tuple[int, int]]) -> list[dict]:
    size, flow = Counter(b for _, b in pairs), defaultdict(Counter)
    for a, b in pairs:
        if a != b:
            flow[a][b] += 1
    parent = {}
    for a in {x for p in pairs for x in p}:
        best = max(flow[a], key=lambda b: (flow[a][b], size[b], -b), default=None)
        parent[a] = best if best is not None and (size[best], -best) > (size[a], -a) else None
    out = []
    for a in parent:
        centre, distance = a, 0
        while parent[centre] is not None:
            centre, distance = parent[centre], distance + 1
        out.append(dict(municipio=a, parent=parent[a], centre=centre, distance=distance))
    return out


def test_commuting_areas(spark, case):
    _, df, rows = case
    pairs = [(r["municipio"], r["mun_trab"]) for r in rows if None not in (r["municipio"], r["mun_trab"])]
    assert_df(commuting.commuting_areas(df), _areas(pairs))


def test_long_ways_to_a_centre(spark):
    # Place k sends its workers to k + 1, which is larger.
    draw = random.Random(1)
    pairs = [(k, k + 1) for k in range(1, 40) for _ in range(k)] + [(100, 100), (7, 100), (7, None), (None, 7)]
    pairs += [(draw.randrange(200, 230), draw.randrange(200, 230)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "municipio int, mun_trab int")
    expected = _areas([p for p in pairs if None not in p])
    assert max(r["distance"] for r in expected) > 30
    assert_df(commuting.commuting_areas(df), expected)
    assert commuting.commuting_areas(df.where("false")).count() == 0


def test_survival(spark, case):
    _, df, rows = case
    spans = defaultdict(list)
    for r in rows:
        tenure = brute_force.decimal_comma(None if r["tempo_emprego"] is None else str(r["tempo_emprego"]))
        if r["ibge_subsetor"] is None or tenure is None or tenure < 0:
            continue
        end, month = math.floor(tenure), r["mes_desligamento"]
        ended = month is not None and 1 <= month <= 12
        hired = r["mes_admissao"] is not None and 1 <= r["mes_admissao"] <= 12
        start = 0 if hired else max(0, end - (month if ended else 12))
        spans[r["ibge_subsetor"]].append((start, end, ended))
    expected = []
    for sector, links in spans.items():
        left = 1.0
        for month in sorted({end for _, end, ended in links if ended}):
            at_risk = sum(start <= month <= end for start, end, _ in links)
            n = sum(end == month and ended for _, end, ended in links)
            left *= 1 - n / at_risk
            expected.append(dict(ibge_subsetor=sector, month=month, at_risk=at_risk, ended=n, survival=left))
    assert expected
    assert_df(survival.link_survival_by_subsector(df), expected)


def _gaps(rows: list[dict], least: int) -> list[dict]:
    people = defaultdict(lambda: ([], []))
    for r in rows:
        needed = (r["uf"], r["idade"], r["escolaridade_apos_2005"])
        if None not in needed and (r["vl_remun_media_nom"] or 0) > 0 and (r["qtd_hora_contr"] or 0) > 0:
            if r["sexo_trabalhador"] in (1, 2):
                terms = [1.0, r["idade"], r["idade"] ** 2, r["escolaridade_apos_2005"], math.log(r["qtd_hora_contr"])]
                people[r["uf"]][r["sexo_trabalhador"] - 1].append((terms, math.log(r["vl_remun_media_nom"])))
    out = []
    for uf, (men, women) in people.items():
        if min(len(men), len(women)) < least:
            continue
        gap = fmean(y for _, y in men) - fmean(y for _, y in women)
        x, other = (np.array([t for t, _ in group]) for group in (men, women))
        scaled = x / np.abs(x).max(0)
        explained = None
        if np.linalg.matrix_rank(scaled) == x.shape[1]:
            rule = np.linalg.lstsq(scaled, np.array([y for _, y in men]), rcond=None)[0] / np.abs(x).max(0)
            explained = float((x.mean(0) - other.mean(0)) @ rule)
        out.append(dict(uf=uf, men=len(men), women=len(women), gap=gap, explained=explained,
                        unexplained=None if explained is None else gap - explained))
    return out


def test_pay_gap(spark, case):
    _, df, rows = case
    expected = _gaps(rows, 50)
    assert expected
    assert_df(pay_gap.pay_gap_decomposition_by_state(df), expected)


def test_pay_gap_with_dependent_terms(spark):
    # Made-up staff: in state 11 men have two ages only, in 12 all work the same hours.
    draw = random.Random(2)
    rows = [
        dict(uf=uf, sexo_trabalhador=1 + k % 2, idade=draw.choice([30, 41]) if uf == 11 else draw.randint(18, 70),
             escolaridade_apos_2005=draw.randint(1, 9), qtd_hora_contr=44 if uf == 12 else draw.randint(10, 44),
             vl_remun_media_nom=draw.uniform(900, 9000))
        for uf in (11, 12, 13) for k in range(400)
    ]
    expected = _gaps(rows, 50)
    assert [r["explained"] is None for r in sorted(expected, key=lambda r: r["uf"])] == [True, True, False]
    assert_df(pay_gap.pay_gap_decomposition_by_state(spark.createDataFrame(rows).repartition(5)), expected)
