"""Pay analyses over the staged table.

Exact quantiles (medians, quartile fences) are computed from a histogram of
(group, value) counts: the histogram is built with partial aggregation, so a
hot group is spread over all tasks, and the exact ``percentile`` aggregate
then works on distinct values with their frequencies instead of raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions.convert import decimal_comma
from lakeprep.operators.joins import maybe_broadcast
from lakeprep.plans.staging import over_staged

AVG_PAY = "vl_remun_media_nom"
DEC_PAY = "vl_remun_dezembro_nom"

# Monthly pay columns in calendar order; December uses the nominal December pay.
MONTHLY_PAY = (
    "vl_rem_janeiro_sc",
    "vl_rem_fevereiro_sc",
    "vl_rem_marco_sc",
    "vl_rem_abril_sc",
    "vl_rem_maio_sc",
    "vl_rem_junho_sc",
    "vl_rem_julho_sc",
    "vl_rem_agosto_sc",
    "vl_rem_setembro_sc",
    "vl_rem_outubro_sc",
    "vl_rem_novembro_sc",
    "vl_remun_dezembro_nom",
)

# Lower edges of the average-pay bands 1 to 12, in minimum-wage units; band k
# covers [edge k, edge k+1) and band 12 has no upper limit.
PAY_BAND_EDGES = (0, 0.5, 1, 1.5, 2, 3, 4, 5, 7, 10, 15, 20)


def _positive(c: str) -> Column:
    return F.col(c) > 0


def value_histogram(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, value, freq) counts; the input of exact frequency-weighted quantiles."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("freq"))


def pay_summary_by_state(staged: DataFrame) -> DataFrame:
    """December pay per state: rows, paid rows, and total/mean/min/max over paid rows."""
    pay = F.col(DEC_PAY)
    paid = F.when(pay > 0, pay)
    return staged.groupBy("uf").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(paid).alias("paid"),
        F.sum(paid).alias("total"),
        F.avg(paid).alias("mean"),
        F.min(paid).alias("min"),
        F.max(paid).alias("max"),
    )


def median_pay_by_industry(staged: DataFrame) -> DataFrame:
    """Exact median of positive average pay per industry class."""
    hist = value_histogram(staged.filter(_positive(AVG_PAY)), ["cnae_2_0_classe"], AVG_PAY)
    return hist.groupBy("cnae_2_0_classe").agg(
        F.sum("freq").cast("bigint").alias("n"),
        F.percentile(AVG_PAY, F.lit(0.5), F.col("freq")).alias("median"),
    )


def monthly_payroll_by_state(staged: DataFrame) -> DataFrame:
    """Payroll and paid links per state and month (wide pay columns as a long table)."""
    long = staged.select(
        "uf",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("month"), F.col(c).alias("v"))
                    for i, c in enumerate(MONTHLY_PAY)
                ]
            )
        ),
    )
    return long.groupBy("uf", "month").agg(
        F.coalesce(F.sum("v"), F.lit(0.0)).alias("payroll"),
        F.count(F.when(F.col("v") > 0, 1)).alias("paid"),
    )


def pay_gap_by_sex_and_state(staged: DataFrame) -> DataFrame:
    """Mean average pay of men and women per state and the women/men ratio."""
    sex = F.col("sexo_trabalhador")
    rows = staged.filter(_positive(AVG_PAY) & sex.isin(1, 2))
    pay = F.col(AVG_PAY)
    agg = rows.groupBy("uf").agg(
        F.count(F.when(sex == 1, 1)).alias("men"),
        F.count(F.when(sex == 2, 1)).alias("women"),
        F.avg(F.when(sex == 1, pay)).alias("mean_men"),
        F.avg(F.when(sex == 2, pay)).alias("mean_women"),
    )
    return agg.withColumn("ratio", F.col("mean_women") / F.col("mean_men"))


def pay_by_schooling_level(staged: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of positive average pay per schooling level."""
    return staged.filter(_positive(AVG_PAY)).groupBy("escolaridade_apos_2005").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(AVG_PAY).alias("mean"),
        F.stddev_samp(AVG_PAY).alias("sd"),
    )


def top_paid_occupations_by_state(staged: DataFrame, min_links: int = 30, top: int = 3) -> DataFrame:
    """The best-paid occupations per state among those with at least ``min_links`` links."""
    rows = staged.filter(
        F.col("uf").isNotNull() & F.col("cbo_ocupacao_2002").isNotNull() & _positive(AVG_PAY)
    )
    pairs = rows.groupBy("uf", "cbo_ocupacao_2002").agg(
        F.count(F.lit(1)).alias("n"), F.avg(AVG_PAY).alias("mean")
    ).filter(F.col("n") >= min_links)
    w = Window.partitionBy("uf").orderBy(F.col("mean").desc(), F.col("cbo_ocupacao_2002").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    occupation = F.col("cbo_ocupacao_2002").cast("string").alias("cbo_ocupacao_2002")
    return ranked.select("uf", F.col("rank").cast("int"), occupation, "n", "mean")


def pay_band_consistency(staged: DataFrame) -> DataFrame:
    """Whether the declared average-pay band matches the pay in wage units."""
    band = F.col("faixa_remun_media_sm")
    v = F.col("vl_remun_media_sm")
    lows = F.array(*[F.lit(float(e)) for e in PAY_BAND_EDGES])
    highs = F.array(*[F.lit(float(e)) for e in PAY_BAND_EDGES[1:]], F.lit(float("inf")))
    valid_band = band.between(1, len(PAY_BAND_EDGES))
    lo = F.try_element_at(lows, band.cast("int"))
    hi = F.try_element_at(highs, band.cast("int"))
    checked = v.isNotNull() & (v >= 0)
    consistent = checked & valid_band & (v >= lo) & (v < hi)
    return staged.groupBy("faixa_remun_media_sm").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(checked, 1)).alias("checked"),
        F.count(F.when(consistent, 1)).alias("consistent"),
    )


def pay_outliers_by_occupation(staged: DataFrame, min_links: int = 20, k: float = 3.0) -> DataFrame:
    """Average-pay values above ``q3 + k (q3 - q1)`` per occupation with enough links."""
    rows = staged.filter(F.col("cbo_ocupacao_2002").isNotNull() & _positive(AVG_PAY))
    hist = value_histogram(rows, ["cbo_ocupacao_2002"], AVG_PAY)
    q = hist.groupBy("cbo_ocupacao_2002").agg(
        F.sum("freq").cast("bigint").alias("n"),
        F.percentile(AVG_PAY, F.array(F.lit(0.25), F.lit(0.75)), F.col("freq")).alias("_q"),
    ).filter(F.col("n") >= min_links)
    q = q.select(
        "cbo_ocupacao_2002", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")
    ).withColumn("fence", F.col("q3") + k * (F.col("q3") - F.col("q1")))
    above = hist.join(q.select("cbo_ocupacao_2002", "fence"), "cbo_ocupacao_2002").groupBy(
        "cbo_ocupacao_2002"
    ).agg(F.sum(F.when(F.col(AVG_PAY) > F.col("fence"), F.col("freq")).otherwise(0)).alias("outliers"))
    occupation = F.col("cbo_ocupacao_2002").cast("string").alias("cbo_ocupacao_2002")
    return q.join(above, "cbo_ocupacao_2002").select(
        occupation, "n", "q1", "q3", "fence", F.col("outliers").cast("bigint")
    )


def state_share_of_national_payroll(staged: DataFrame) -> DataFrame:
    """December payroll per state, its share of the national total and its rank.

    The window spans the per-state result only (one row per state).
    """
    rows = staged.filter(F.col("uf").isNotNull() & F.col(DEC_PAY).isNotNull())
    per = rows.groupBy("uf").agg(F.sum(DEC_PAY).alias("payroll"))
    everything = Window.partitionBy()
    return per.select(
        "uf",
        "payroll",
        (F.col("payroll") / F.sum("payroll").over(everything)).alias("share"),
        F.rank().over(Window.orderBy(F.col("payroll").desc())).cast("int").alias("rank"),
    )


def payroll_by_region(staged: DataFrame, states: DataFrame) -> DataFrame:
    """December payroll and active links per macro-region (unmatched states: region NULL)."""
    per_uf = staged.groupBy("uf").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("vinculo_ativo_31_12") == 1, 1)).alias("active"),
        F.sum(DEC_PAY).alias("payroll"),
    )
    st = states.select(F.col("uf_code").alias("uf"), "region")
    labelled = per_uf.join(maybe_broadcast(st), "uf", "left")
    per_region = labelled.groupBy("region").agg(
        F.sum("n").alias("n"), F.sum("active").alias("active"), F.sum("payroll").alias("payroll")
    )
    regions = st.select("region").distinct()
    out = regions.join(per_region, "region", "full")
    return out.select(
        "region",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce("payroll", F.lit(0.0)).alias("payroll"),
    )


def capital_vs_interior_pay(staged: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Mean positive average pay in state capitals and elsewhere, per state."""
    per_muni = staged.filter(_positive(AVG_PAY)).groupBy("uf", "municipio").agg(
        F.count(F.lit(1)).alias("n"), F.sum(AVG_PAY).alias("s")
    )
    m = municipalities.select(F.col("municipio_code").alias("municipio"), "is_capital")
    joined = per_muni.join(maybe_broadcast(m), "municipio")
    agg = joined.groupBy("uf", "is_capital").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    return agg.select("uf", "is_capital", F.col("n").cast("bigint"), (F.col("s") / F.col("n")).alias("mean"))


def age_pay_profile(staged: DataFrame) -> DataFrame:
    """Links, paid links and mean positive average pay per single year of age."""
    age = F.floor(F.col("idade").cast("double")).cast("int")
    pay = F.col(AVG_PAY)
    return staged.filter(F.col("idade").isNotNull()).groupBy(age.alias("idade")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(pay > 0, 1)).alias("paid"),
        F.avg(F.when(pay > 0, pay)).alias("mean_pay"),
    )


def tenure_distribution(staged: DataFrame, cap: int = 40) -> DataFrame:
    """Links per whole year of tenure parsed from decimal-comma months (capped at ``cap``)."""
    months = decimal_comma(F.trim(F.col("tempo_emprego").cast("string")))
    years = F.when(months >= 0, F.least(F.floor(months / 12), F.lit(cap))).cast("int")
    return staged.groupBy(years.alias("years")).agg(F.count(F.lit(1)).alias("n"))


def pay_growth_by_state(staged: DataFrame) -> DataFrame:
    """Mean January and November pay per state over links paid in both months, and the change.

    ``growth`` is the November mean over the January mean, minus one; links
    paid in only one of the months are left out so that hires and exits do
    not pass for pay changes.
    """
    jan, nov = F.col(MONTHLY_PAY[0]), F.col(MONTHLY_PAY[10])
    both = staged.filter((jan > 0) & (nov > 0))
    agg = both.groupBy("uf").agg(
        F.count(F.lit(1)).alias("n"), F.avg(jan).alias("mean_jan"), F.avg(nov).alias("mean_nov")
    )
    return agg.withColumn("growth", F.col("mean_nov") / F.col("mean_jan") - 1)


pay_summary_by_state_job = over_staged(pay_summary_by_state)
pay_growth_by_state_job = over_staged(pay_growth_by_state)
median_pay_by_industry_job = over_staged(median_pay_by_industry)
monthly_payroll_by_state_job = over_staged(monthly_payroll_by_state)
pay_gap_by_sex_and_state_job = over_staged(pay_gap_by_sex_and_state)
pay_by_schooling_level_job = over_staged(pay_by_schooling_level)
top_paid_occupations_by_state_job = over_staged(top_paid_occupations_by_state)
pay_band_consistency_job = over_staged(pay_band_consistency)
pay_outliers_by_occupation_job = over_staged(pay_outliers_by_occupation)
state_share_of_national_payroll_job = over_staged(state_share_of_national_payroll)
payroll_by_region_job = over_staged(payroll_by_region, "states")
capital_vs_interior_pay_job = over_staged(capital_vs_interior_pay, "municipalities")
age_pay_profile_job = over_staged(age_pay_profile)
tenure_distribution_job = over_staged(tenure_distribution)
