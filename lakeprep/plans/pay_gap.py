"""Splits the pay gap between men and women into an explained part and the rest.

The explained part is what women would earn less if men's pay rules applied to
both: men's coefficients of a pay equation, applied to the difference of means.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.plans.staging import over_staged

TERMS = ["idade", "idade_sq", "escolaridade", "log_horas"]
# Below this share of the terms' joint spread, one term follows from the others.
DEPENDENT = 1e-11


def _explained(row: dict) -> float | None:
    """The terms' part of the gap, or None if the terms depend on each other."""
    k = len(TERMS)
    spread = np.zeros((k, k))
    for i, j in combinations_with_replacement(range(k), 2):
        spread[i, j] = spread[j, i] = row[f"c_{i}_{j}"]
    scale = np.sqrt(np.diag(spread))
    if not (scale > DEPENDENT * np.array([abs(row[f"m_{i}"]) for i in range(k)])).all():
        return None
    related = spread / np.outer(scale, scale)
    if np.linalg.eigvalsh(related)[0] < DEPENDENT:
        return None
    with_pay = np.array([row[f"p_{i}"] for i in range(k)]) / scale
    coefficients = np.linalg.solve(related, with_pay) / scale
    return float(coefficients @ [row[f"m_{i}"] - row[f"w_{i}"] for i in range(k)])


def pay_gap_decomposition_by_state(staged_df: DataFrame, least: int = 50) -> DataFrame:
    """The gap in log average pay per state with at least ``least`` men and women.

    Age, age squared, schooling and log hours explain; ``explained`` and
    ``unexplained`` are null where these depend on each other among men.  Only
    one row of means and covariances per state leaves the aggregation.
    """
    rows = staged_df.where(
        "uf IS NOT NULL AND idade IS NOT NULL AND escolaridade_apos_2005 IS NOT NULL"
        " AND vl_remun_media_nom > 0 AND qtd_hora_contr > 0 AND sexo_trabalhador IN (1, 2)"
    )
    age = F.col("idade").cast("double")
    rows = rows.select(
        "uf",
        (F.col("sexo_trabalhador") == 1).alias("man"),
        F.log("vl_remun_media_nom").alias("pay"),
        age.alias("idade"),
        (age * age).alias("idade_sq"),
        F.col("escolaridade_apos_2005").cast("double").alias("escolaridade"),
        F.log(F.col("qtd_hora_contr").cast("double")).alias("log_horas"),
    )

    def of(who: F.Column, column: str) -> F.Column:
        return F.when(who, F.col(column))

    man = F.col("man")
    stats = [F.count(F.when(man, 1)).alias("men"), F.count(F.when(~man, 1)).alias("women")]
    stats += [(F.avg(of(man, "pay")) - F.avg(of(~man, "pay"))).alias("gap")]
    for i, term in enumerate(TERMS):
        stats += [F.avg(of(man, term)).alias(f"m_{i}"), F.avg(of(~man, term)).alias(f"w_{i}")]
        stats += [F.covar_pop(of(man, term), of(man, "pay")).alias(f"p_{i}")]
    for i, j in combinations_with_replacement(range(len(TERMS)), 2):
        stats += [F.covar_pop(of(man, TERMS[i]), of(man, TERMS[j])).alias(f"c_{i}_{j}")]
    states = rows.groupBy("uf").agg(*stats).where((F.col("men") >= least) & (F.col("women") >= least))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[["uf", "men", "women", "gap"]].copy()
            out["explained"] = pd.Series([_explained(r) for r in batch.to_dict("records")], batch.index, float)
            yield out

    found = states.mapInPandas(split, "uf int, men bigint, women bigint, gap double, explained double")
    explained = F.nanvl("explained", F.lit(None).cast("double"))
    return found.withColumn("explained", explained).withColumn("unexplained", F.col("gap") - F.col("explained"))


pay_gap_decomposition_by_state_job = over_staged(pay_gap_decomposition_by_state)
