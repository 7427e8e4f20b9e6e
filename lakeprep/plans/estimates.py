"""Cheap estimates over the staged table: sketches, approximate quantiles, samples.

Each estimate comes from a mergeable per-task summary (HyperLogLog++ for
distinct counts, Greenwald-Khanna for quantiles), so the cost is one scan
and a shuffle of small summaries, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.operators.explore import count_by
from lakeprep.plans.staging import over_staged, staged
from lakeprep.workspace import new_work_dir

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_occupations_by_state(staged_df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact links and an estimate of distinct occupations per state (HyperLogLog++)."""
    return staged_df.groupBy("uf").agg(
        F.count(F.lit(1)).alias("n"),
        F.approx_count_distinct("cbo_ocupacao_2002", rsd).cast("double").alias("occupations"),
    )


def approx_pay_quantiles_by_state(
    staged_df: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of positive average pay per state."""
    pay = F.col("vl_remun_media_nom")
    q = F.percentile_approx(pay, [0.1, 0.5, 0.9], accuracy)
    agg = staged_df.filter(pay > 0).groupBy("uf").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "uf", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")
    )


def stratified_sample(staged_df: DataFrame, fraction: float, seed: int, strata: str = "uf") -> DataFrame:
    """Keep each row independently with probability ``fraction`` in every stratum.

    Equal fractions make the per-stratum draw one filter.  It compares a hash
    of the row's values and the seed, so it doesn't depend on how the rows are
    partitioned; equal rows are numbered and drawn one by one.  The file's
    location is no part of the hash.
    """
    values = F.xxhash64(*[c for c in staged_df.columns if c != "file_name"])
    number = F.row_number().over(Window.partitionBy("_values").orderBy("_values"))
    draw = F.pmod(F.xxhash64("_values", "_number", F.lit(seed)), F.lit(2**31)) / 2**31
    numbered = staged_df.withColumn("_values", values).withColumn("_number", number)
    return numbered.where(draw < fraction).drop("_values", "_number")


def stratified_sample_by_state(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20200101
) -> DataFrame:
    """Write a one-percent sample of staged links per state; report sizes per state."""
    rows = staged(spark, tables_dir)
    path = f"{new_work_dir(spark, 'sample')}/sample"
    stratified_sample(rows, fraction, seed).write.mode("overwrite").parquet(path)
    sampled = count_by(spark.read.parquet(path), "uf", name="sampled")
    totals = count_by(rows, "uf")
    out = totals.join(sampled, totals["uf"].eqNullSafe(sampled["uf"]), "left")
    return out.select(
        totals["uf"], "n", F.coalesce("sampled", F.lit(0)).cast("bigint").alias("sampled")
    )


def approx_heavy_municipalities(staged_df: DataFrame, share: float = 0.01) -> DataFrame:
    """Municipalities holding at least ``share`` of all links, with their counts.

    One scan: per-municipality counts are combined map-side (at most one row
    per municipality and task crosses the shuffle), which also makes the
    reported counts exact, well inside any error allowance.
    """
    counts = count_by(staged_df.filter(F.col("municipio").isNotNull()), "municipio", name="c")
    counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum("c")).first()[0] or 0
    return counts.filter(F.col("c") >= F.lit(share * total)).select(
        "municipio", F.col("c").cast("double").alias("estimate")
    )


approx_distinct_occupations_by_state_job = over_staged(approx_distinct_occupations_by_state)
approx_pay_quantiles_by_state_job = over_staged(approx_pay_quantiles_by_state)
approx_heavy_municipalities_job = over_staged(approx_heavy_municipalities)
