"""How long employment links last, with those counted that haven't ended yet.

Links that began before the year are only observed from January, and links that
go on are only known to last until December.  A month's share of endings is
therefore taken over the links observed at that tenure, and survival is the
product of what remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions.convert import decimal_comma
from lakeprep.plans.staging import over_staged


def observed_spans(staged_df: DataFrame) -> DataFrame:
    """``ibge_subsetor, start, end, ended``: the months of tenure at which a link was observed."""
    tenure = decimal_comma(F.trim(F.col("tempo_emprego").cast("string")))
    rows = staged_df.select("ibge_subsetor", "mes_admissao", "mes_desligamento", tenure.alias("tenure"))
    rows = rows.where("ibge_subsetor IS NOT NULL AND tenure >= 0 AND tenure < double('inf')")
    ended = F.coalesce(F.col("mes_desligamento").between(1, 12), F.lit(False))
    end = F.floor("tenure")
    last = F.when(ended, F.col("mes_desligamento")).otherwise(12)
    hired = F.coalesce(F.col("mes_admissao").between(1, 12), F.lit(False))
    start = F.when(hired, 0).otherwise(F.greatest(F.lit(0), end - last))
    return rows.select("ibge_subsetor", start.alias("start"), end.alias("end"), ended.alias("ended"))


def link_survival_by_subsector(staged_df: DataFrame) -> DataFrame:
    """Survival after each month of tenure at which a link of the subsector ended.

    Links are first counted by their span, then turned into arrivals and
    departures, whose running sum is the number of links at risk.
    """
    spans = observed_spans(staged_df).groupBy("ibge_subsetor", "start", "end")
    spans = spans.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("ended"), 1)).alias("ended"))
    none = F.lit(0).cast("bigint")
    events = F.array(
        F.struct(F.col("start").alias("month"), F.col("n").alias("change"), none.alias("ended")),
        F.struct(F.col("end").alias("month"), none.alias("change"), F.col("ended").alias("ended")),
        F.struct((F.col("end") + 1).alias("month"), (-F.col("n")).alias("change"), none.alias("ended")),
    )
    months = spans.select("ibge_subsetor", F.inline(events)).groupBy("ibge_subsetor", "month")
    months = months.agg(F.sum("change").alias("change"), F.sum("ended").alias("ended"))
    so_far = Window.partitionBy("ibge_subsetor").orderBy("month")
    at_risk = months.withColumn("at_risk", F.sum("change").over(so_far)).where("ended > 0")
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far)
    return at_risk.select(
        "ibge_subsetor", F.col("month").cast("int").alias("month"), "at_risk", "ended", left.alias("survival")
    )


link_survival_by_subsector_job = over_staged(link_survival_by_subsector)
