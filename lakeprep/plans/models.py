"""Statistical models over the staged table.

* Earnings regressions are fitted from sufficient statistics: one grouped
  aggregation produces X'X and X'y per state, and a pandas function solves
  each state's 6x6 system on the executors.
* Municipality subsector mixes are 25-value share vectors built with a
  pivot; k-means moves ``k`` centers held on the driver (k x 25 numbers),
  assigning with column expressions, and the nearest-neighbour search runs in
  vectorised pandas batches against a size-checked broadcast of the vectors.
* The pay-band classifier is a Spark ML decision tree with a held-out split
  chosen by a hash of each row.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.operators.joins import maybe_broadcast
from lakeprep.plans.staging import over_staged

# Terms of the earnings equation, in output order.
WAGE_TERMS = ("intercept", "idade", "idade_sq", "female", "escolaridade", "log_horas")

# Economic subsectors are coded 1 to 25.
SUBSECTORS = tuple(range(1, 26))


def _wage_design(staged_df: DataFrame) -> DataFrame:
    rows = staged_df.filter(
        F.col("uf").isNotNull()
        & (F.col("vl_remun_media_nom") > 0)
        & F.col("idade").isNotNull()
        & F.col("escolaridade_apos_2005").isNotNull()
        & F.col("sexo_trabalhador").isin(1, 2)
        & (F.col("qtd_hora_contr") > 0)
    )
    idade = F.col("idade").cast("double")
    return rows.select(
        "uf",
        F.lit(1.0).alias("intercept"),
        idade.alias("idade"),
        (idade * idade).alias("idade_sq"),
        (F.col("sexo_trabalhador") == 2).cast("double").alias("female"),
        F.col("escolaridade_apos_2005").cast("double").alias("escolaridade"),
        F.log(F.col("qtd_hora_contr").cast("double")).alias("log_horas"),
        F.log(F.col("vl_remun_media_nom")).alias("y"),
    )


def _solve_ols(pdf: pd.DataFrame) -> pd.DataFrame:
    """Solve one state's normal equations (columns xx_i_j and xy_i)."""
    k = len(WAGE_TERMS)
    row = pdf.iloc[0]
    xtx = np.zeros((k, k))
    for i, j in combinations_with_replacement(range(k), 2):
        xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    xty = np.array([row[f"xy_{i}"] for i in range(k)])
    scale = np.sqrt(np.diag(xtx))
    coefs: list[float | None] = [None] * k
    if np.all(scale > 0):
        a = xtx / np.outer(scale, scale)
        s = np.linalg.svd(a, compute_uv=False)
        if s[-1] > s[0] * 1e-12:
            coefs = list(np.linalg.solve(a, xty / scale) / scale)
    return pd.DataFrame(
        {
            "uf": [int(row["uf"])] * k,
            "term": list(WAGE_TERMS),
            "coef": coefs,
            "n": [int(row["n"])] * k,
        }
    )


def wage_regression_by_state(staged_df: DataFrame, min_rows: int = 200) -> DataFrame:
    """OLS of log average pay on age, age squared, sex, schooling and log hours, per state."""
    design = _wage_design(staged_df)
    k = len(WAGE_TERMS)
    sums = [
        F.sum(F.col(WAGE_TERMS[i]) * F.col(WAGE_TERMS[j])).alias(f"xx_{i}_{j}")
        for i, j in combinations_with_replacement(range(k), 2)
    ] + [F.sum(F.col(WAGE_TERMS[i]) * F.col("y")).alias(f"xy_{i}") for i in range(k)]
    stats = design.groupBy("uf").agg(F.count(F.lit(1)).alias("n"), *sums)
    stats = stats.filter(F.col("n") >= min_rows)
    schema = "uf int, term string, coef double, n bigint"
    return stats.groupBy("uf").applyInPandas(_solve_ols, schema)


def subsector_mix(staged_df: DataFrame) -> DataFrame:
    """Per municipality: link count and the share of links in each subsector (s1..s25).

    One grouped aggregation with a conditional count per subsector.
    """
    sub = F.col("ibge_subsetor")
    rows = staged_df.filter(F.col("municipio").isNotNull() & sub.between(1, len(SUBSECTORS)))
    counts = rows.groupBy("municipio").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(sub == s, 1)).alias(f"c{s}") for s in SUBSECTORS],
    )
    return counts.select(
        F.col("municipio").cast("int").alias("municipio"),
        "rows",
        *[(F.col(f"c{s}") / F.col("rows")).alias(f"s{s}") for s in SUBSECTORS],
    )


def _nearest(centers: list[list[float]]) -> Column:
    """Index of the nearest center by Euclidean distance (ties: lower index).

    The centers travel as one array literal, so the generated code is the
    same in every round.
    """
    vec = F.array(*[F.col(f"s{s}") for s in SUBSECTORS])
    table = F.lit(centers)
    dist = F.transform(
        table,
        lambda c: F.aggregate(
            F.zip_with(c, vec, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        ),
    )
    return (F.array_position(dist, F.array_min(dist)) - 1).cast("int")


def kmeans_municipality_industry_mix(staged_df: DataFrame, k: int = 8, rounds: int = 20) -> DataFrame:
    """k-means over municipality subsector mixes, seeded by the largest municipalities."""
    vectors = subsector_mix(staged_df).checkpoint(eager=True)
    cols = [f"s{s}" for s in SUBSECTORS]
    seeds = vectors.orderBy(F.col("rows").desc(), F.col("municipio").asc()).limit(k).collect()
    centers = [[float(r[c]) for c in cols] for r in seeds]
    assigned = vectors
    for _ in range(rounds):
        # Assign with the current centers, then move each center to its members' mean.
        assigned = vectors.withColumn("cluster", _nearest(centers))
        moved = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        for r in moved:
            centers[r["cluster"]] = [float(r[c]) for c in cols]
    if rounds == 0:
        assigned = vectors.withColumn("cluster", _nearest(centers))
    return assigned.select("municipio", F.col("cluster").cast("int"), "rows")


# Largest number of vectors broadcast whole to the similarity search.
SIMILARITY_BROADCAST_MAX = 200_000
# Vectors per block when the search runs block against block instead.
SIMILARITY_BLOCK_ROWS = 20_000


def _unit_rows(mat: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(mat, axis=1)
    return np.divide(mat, norms[:, None], out=np.zeros_like(mat), where=norms[:, None] > 0)


def _top_similar(q_codes, q_unit, c_codes, c_unit, top: int) -> pd.DataFrame:
    """For each query vector, the ``top`` most similar candidates (ties: smaller code), self excluded."""
    sims = q_unit @ c_unit.T
    out = []
    for row, code in enumerate(q_codes):
        keep = c_codes != code
        cand_codes, cand_s = c_codes[keep], sims[row][keep]
        order = np.lexsort((cand_codes, -cand_s))[:top]
        out.append(
            pd.DataFrame(
                {
                    "municipio": np.int32(code),
                    "neighbour": cand_codes[order].astype(np.int32),
                    "similarity": cand_s[order],
                }
            )
        )
    if not out:
        return pd.DataFrame({"municipio": [], "neighbour": [], "similarity": []})
    return pd.concat(out, ignore_index=True)


def _rank(df: pd.DataFrame, top: int) -> pd.DataFrame:
    df = df.sort_values(["municipio", "similarity", "neighbour"], ascending=[True, False, True])
    df = df.groupby("municipio", sort=False).head(top).copy()
    df["rank"] = df.groupby("municipio").cumcount().astype(np.int32) + 1
    return df[["municipio", "rank", "neighbour", "similarity"]]


def similar_municipalities_top5(
    staged_df: DataFrame,
    min_rows: int = 50,
    top: int = 5,
    broadcast_max: int = SIMILARITY_BROADCAST_MAX,
    block_rows: int = SIMILARITY_BLOCK_ROWS,
) -> DataFrame:
    """For each municipality with enough links, the ``top`` most similar mixes (cosine).

    Exact: every pair is scored.  Up to ``broadcast_max`` vectors the whole
    set is broadcast and each task scores its slice against it; beyond that,
    vectors are hashed into blocks, every (query block, candidate block)
    pair is scored in its own task keeping a local top list, and the lists
    are merged per municipality.
    """
    spark = staged_df.sparkSession
    cols = [f"s{s}" for s in SUBSECTORS]
    vectors = subsector_mix(staged_df).filter(F.col("rows") >= min_rows).select("municipio", *cols)
    vectors = vectors.checkpoint(eager=True)
    n = vectors.count()
    schema = "municipio int, rank int, neighbour int, similarity double"
    if n <= broadcast_max:
        pdf = vectors.toPandas().sort_values("municipio")
        shared = spark.sparkContext.broadcast(
            (pdf["municipio"].to_numpy(), _unit_rows(pdf[cols].to_numpy(dtype=float)))
        )

        def search(batches):
            all_codes, all_unit = shared.value
            for b in batches:
                q = _unit_rows(b[cols].to_numpy(dtype=float))
                yield _rank(_top_similar(b["municipio"].to_numpy(), q, all_codes, all_unit, top), top)

        return vectors.mapInPandas(search, schema)

    blocks = max(2, -(-n // block_rows))
    block = F.pmod(F.xxhash64("municipio"), F.lit(blocks)).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    queries = vectors.select(block.alias("qb"), others.alias("cb"), "municipio", *cols)
    # Both sides come from the same vectors: the candidate columns get their
    # own names so the two sides of the cogroup stay distinct.
    candidates = vectors.select(
        others.alias("qb"),
        block.alias("cb"),
        F.col("municipio").alias("c_municipio"),
        *[F.col(c).alias(f"c_{c}") for c in cols],
    )

    def score(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        if q.empty or c.empty:
            return pd.DataFrame(
                {
                    "municipio": pd.Series([], dtype="int32"),
                    "neighbour": pd.Series([], dtype="int32"),
                    "similarity": pd.Series([], dtype="float64"),
                }
            )
        local = _top_similar(
            q["municipio"].to_numpy(),
            _unit_rows(q[cols].to_numpy(dtype=float)),
            c["c_municipio"].to_numpy(),
            _unit_rows(c[[f"c_{x}" for x in cols]].to_numpy(dtype=float)),
            top,
        )
        return local.astype({"municipio": "int32", "neighbour": "int32", "similarity": "float64"})

    partial = queries.groupBy("qb", "cb").cogroup(candidates.groupBy("qb", "cb")).applyInPandas(
        score, "municipio int, neighbour int, similarity double"
    )
    return partial.groupBy("municipio").applyInPandas(lambda g: _rank(g, top), schema)


# Features of the pay-band classifier: worker, job and employer attributes.
BAND_FEATURES = (
    "idade",
    "sexo_trabalhador",
    "escolaridade_apos_2005",
    "raca_cor",
    "qtd_hora_contr",
    "tamanho_estabelecimento",
    "ibge_subsetor",
    "natureza_juridica",
    "tipo_vinculo",
    "uf",
    "faixa_etaria",
    "faixa_hora_contrat",
)


def pay_band_classifier(
    staged_df: DataFrame, holdout: int = 5, max_depth: int = 4, min_leaf: int = 100
) -> DataFrame:
    """Train a decision tree for the average-pay band and score held-out links.

    Rows are split by a hash of their content (not of the lineage column,
    which changes with every staging): one in ``holdout`` is held out.  The tree is kept shallow with large leaves: pay bands are noisy and
    a deep tree fits the noise.  Returns, per true band of the held-out links, how many there are,
    how many the model gets right and the accuracy, plus an ``all`` row.
    """
    label = F.col("faixa_remun_media_sm").cast("double")
    feats = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in BAND_FEATURES]
    rows = staged_df.filter(F.col("faixa_remun_media_sm").between(1, 12)).select(
        label.alias("label"),
        *feats,
        F.xxhash64(*[c for c in staged_df.columns if c != "file_name"]).alias("_h"),
    )
    held = F.pmod(F.col("_h"), F.lit(holdout)) == 0
    train, test = rows.filter(~held), rows.filter(held)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(BAND_FEATURES), outputCol="features"),
            DecisionTreeClassifier(
                maxDepth=max_depth, maxBins=64, minInstancesPerNode=min_leaf, seed=7
            ),
        ]
    ).fit(train)
    scored = model.transform(test).select(
        F.col("label").cast("int").alias("band"), (F.col("prediction") == F.col("label")).alias("ok")
    )
    per_band = scored.groupBy(F.col("band").cast("string").alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("ok"), 1)).alias("correct")
    )
    overall = scored.agg(
        F.lit("all").alias("band"),
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("ok"), 1)).alias("correct"),
    )
    out = per_band.unionByName(overall)
    return out.withColumn("accuracy", F.col("correct") / F.col("n"))


# Pay columns whose missing values are imputed.
IMPUTED_PAY = ("vl_remun_dezembro_nom", "vl_remun_media_nom")


SIMILAR_LINKS = ["cbo_ocupacao_2002", "uf"]


def usual_pay(staged_df: DataFrame, columns: tuple[str, ...] = IMPUTED_PAY) -> DataFrame:
    """Pay of similar links: one row per occupation and state.

    Per column ``<c>_sum`` of known pay, ``<c>_missing`` links without it, and
    ``<c>_usual``, the mean of the known.  A group without known pay takes the
    occupation's mean, else that of all links.  Means keep payroll totals
    unbiased, which medians of skewed pay would not.
    """
    sums = [F.sum(c).alias(f"{c}_sum") for c in columns]
    known = [F.count(c).alias(f"{c}_known") for c in columns]
    missing = [F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}_missing") for c in columns]
    cells = staged_df.groupBy(*SIMILAR_LINKS).agg(*sums, *known, *missing)
    totals = cells.agg(*[(F.sum(f"{c}_sum") / F.sum(f"{c}_known")).alias(c) for c in columns]).first()
    occupation = Window.partitionBy(SIMILAR_LINKS[0])
    usual = {
        f"{c}_usual": F.coalesce(
            F.try_divide(f"{c}_sum", f"{c}_known"),
            F.try_divide(F.sum(f"{c}_sum").over(occupation), F.sum(f"{c}_known").over(occupation)),
            F.lit(totals[c]).cast("double"),
        )
        for c in columns
    }
    return cells.withColumns(usual)


def impute_pay(staged_df: DataFrame, columns: tuple[str, ...] = IMPUTED_PAY) -> DataFrame:
    """Fill NULL pay with the mean of similar links (see :func:`usual_pay`).

    Adds a boolean ``<column>_imputed`` per column.
    """
    usual = usual_pay(staged_df, columns).select(
        *[F.col(k).alias(f"_{k}") for k in SIMILAR_LINKS], *[f"{c}_usual" for c in columns]
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in SIMILAR_LINKS]
    out = staged_df.join(maybe_broadcast(usual), same, "left")
    filled = {c: F.coalesce(c, f"{c}_usual").alias(c) for c in columns}
    flags = [
        (F.col(c).isNull() & F.col(f"{c}_usual").isNotNull()).alias(f"{c}_imputed") for c in columns
    ]
    return out.select(*[filled.get(c, F.col(c)) for c in staged_df.columns], *flags)


def impute_missing_pay(staged_df: DataFrame) -> DataFrame:
    """Per imputed pay column: values filled, and payroll before and after.

    Works on one aggregate per occupation and state, not on the filled rows.
    """
    per_column = [
        F.struct(
            F.lit(c).alias("column"),
            F.when(F.col(f"{c}_usual").isNotNull(), F.col(f"{c}_missing")).alias("missing"),
            F.col(f"{c}_sum").alias("observed"),
            (F.col(f"{c}_missing") * F.col(f"{c}_usual")).alias("filled"),
        )
        for c in IMPUTED_PAY
    ]
    cells = usual_pay(staged_df).select(F.inline(F.array(*per_column)))
    observed = F.sum("observed")
    return cells.groupBy("column").agg(
        F.coalesce(F.sum("missing"), F.lit(0)).alias("imputed"),
        observed.alias("total_observed"),
        (observed + F.coalesce(F.sum("filled"), F.lit(0.0))).alias("total_with_imputed"),
    )


wage_regression_by_state_job = over_staged(wage_regression_by_state)
kmeans_municipality_industry_mix_job = over_staged(kmeans_municipality_industry_mix)
similar_municipalities_top5_job = over_staged(similar_municipalities_top5)
pay_band_classifier_job = over_staged(pay_band_classifier)
impute_missing_pay_job = over_staged(impute_missing_pay)
