"""Counts of employment links over the staged table.

Every analysis aggregates the staged rows first (partial aggregation on the
map side, so a hot municipality or class costs no more shuffle than a cold
one) and only then joins the small result to a dictionary.  Dictionaries are
broadcast behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.operators.explore import count_by
from lakeprep.operators.joins import maybe_broadcast
from lakeprep.plans.staging import over_staged


def _flag(c: str, value: int = 1) -> Column:
    return F.count(F.when(F.col(c) == value, 1))


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (not only ASCII spaces)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def class_sections(industry_classes: DataFrame) -> DataFrame:
    """Dictionary classes keyed by the integer of their digits ('01.11-3' -> 1113).

    Two spellings of one class collapse to one key (smallest section kept).
    """
    return (
        industry_classes.select(
            F.regexp_replace("class_code", r"[^0-9]", "").try_cast("int").alias("cnae_2_0_classe"),
            "section",
        )
        .filter(F.col("cnae_2_0_classe").isNotNull())
        .groupBy("cnae_2_0_classe")
        .agg(F.min("section").alias("section"))
    )


def count_by_industry(staged: DataFrame) -> DataFrame:
    """Employment links per industry class (NULL class is a group)."""
    return count_by(staged, "cnae_2_0_classe")


def count_by_year_state_industry(staged: DataFrame) -> DataFrame:
    """Employment links per year, state and industry class; NULLs form groups."""
    return count_by(staged, "ano", "uf", "cnae_2_0_classe")


def active_links_by_state(staged: DataFrame, states: DataFrame) -> DataFrame:
    """All and 31-December-active links for every state, zero when absent."""
    per_uf = staged.groupBy("uf").agg(
        F.count(F.lit(1)).alias("total"), _flag("vinculo_ativo_31_12").alias("active")
    )
    st = states.select("uf_code", "abbrev", "name")
    out = st.join(maybe_broadcast(per_uf), st["uf_code"] == per_uf["uf"], "left")
    return out.select(
        "uf_code",
        "abbrev",
        "name",
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
    )


def ranked_top(counts: DataFrame, value: str, k: int) -> DataFrame:
    """Rows of ``counts`` whose competition rank by ``value`` (descending) is at most ``k``.

    Rank is 1 plus the number of rows with a strictly larger value, so ties at
    the boundary are all kept.  Only the at most ``k`` largest distinct values
    are ranked (a distributed top-k), then joined back.
    """
    values = counts.groupBy(value).agg(F.count(F.lit(1)).alias("_k"))
    top = values.orderBy(F.col(value).desc()).limit(k)
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top.withColumn("rank", (F.coalesce(F.sum("_k").over(w), F.lit(0)) + 1).cast("int"))
    ranked = ranked.filter(F.col("rank") <= k).drop("_k")
    return counts.join(F.broadcast(ranked), value)


def top_municipalities_by_links(staged: DataFrame, municipalities: DataFrame) -> DataFrame:
    """The twenty municipalities with most links, ties at the boundary kept."""
    counts = count_by(staged.filter(F.col("municipio").isNotNull()), "municipio")
    top = ranked_top(counts, "n", 20)
    names = municipalities.select(
        F.col("municipio_code").alias("municipio"), strip_ws("name").alias("name")
    )
    return top.join(maybe_broadcast(names), "municipio", "left").select(
        "municipio", "name", "n", "rank"
    )


def industry_section_rollup(staged: DataFrame, industry_classes: DataFrame) -> DataFrame:
    """Links per class, section subtotals and a grand total (levels class/section/total)."""
    per_class = count_by(staged, "cnae_2_0_classe")
    sections = class_sections(industry_classes)
    labelled = per_class.join(maybe_broadcast(sections), "cnae_2_0_classe", "left")
    rolled = labelled.rollup("section", "cnae_2_0_classe").agg(
        F.sum("n").alias("n"), F.grouping_id().alias("_g")
    )
    level = (
        F.when(F.col("_g") == 0, "class").when(F.col("_g") == 1, "section").otherwise("total")
    )
    return rolled.select(level.alias("level"), "section", "cnae_2_0_classe", F.col("n").cast("bigint"))


def links_by_age_band_and_sex(staged: DataFrame) -> DataFrame:
    """Links by age band and sex with every subtotal (grouping 0 cell, 1 band, 2 sex, 3 total)."""
    cells = count_by(staged, "faixa_etaria", "sexo_trabalhador")
    return cells.cube("faixa_etaria", "sexo_trabalhador").agg(
        F.grouping_id().cast("int").alias("grouping"), F.sum("n").alias("n")
    ).select("grouping", "faixa_etaria", "sexo_trabalhador", "n")


def terminations_by_month_and_reason(staged: DataFrame) -> DataFrame:
    """Terminated links per month and reason, with the reason's share of the month."""
    ended = staged.filter(F.col("mes_desligamento").between(1, 12))
    counts = count_by(ended, "mes_desligamento", "motivo_desligamento")
    month = Window.partitionBy("mes_desligamento")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(month))


def links_by_establishment_size(staged: DataFrame) -> DataFrame:
    """Links, active links and mean positive December pay per establishment size band."""
    pay = F.col("vl_remun_dezembro_nom")
    return staged.groupBy("tamanho_estabelecimento").agg(
        F.count(F.lit(1)).alias("n"),
        _flag("vinculo_ativo_31_12").alias("active"),
        F.avg(F.when(pay > 0, pay)).alias("mean_dec_pay"),
    )


def commuting_links_by_state(staged: DataFrame) -> DataFrame:
    """Share of links per state whose place of work differs from the establishment's."""
    both = staged.filter(F.col("mun_trab").isNotNull() & F.col("municipio").isNotNull())
    agg = both.groupBy("uf").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("mun_trab") != F.col("municipio"), 1)).alias("commuting"),
    )
    return agg.withColumn("share", F.col("commuting") / F.col("n"))


def foreign_workers_by_arrival_decade(staged: DataFrame) -> DataFrame:
    """Foreign workers by nationality and decade of arrival."""
    foreign = staged.filter(F.col("nacionalidade").isNotNull() & (F.col("nacionalidade") != 10))
    decade = (F.floor(F.col("ano_chegada_brasil").cast("double") / 10) * 10).cast("int")
    return count_by(foreign.withColumn("decade", decade), "nacionalidade", "decade")


def links_per_thousand_inhabitants(staged: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Links per thousand inhabitants for every dictionary municipality."""
    counts = count_by(staged.filter(F.col("municipio").isNotNull()), "municipio")
    m = municipalities.select("municipio_code", strip_ws("name").alias("name"), "population")
    out = m.join(counts, m["municipio_code"] == counts["municipio"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    pop = F.col("population")
    per = F.when(pop.isNotNull() & (pop != 0), 1000 * n / pop)
    return out.select("municipio_code", "name", n.alias("n"), per.alias("per_thousand"))


def leave_days_by_cause(staged: DataFrame) -> DataFrame:
    """Links with leave and leave days per cause of the first leave (99 = none)."""
    cause = F.col("causa_afastamento_1")
    on_leave = staged.filter(cause.isNotNull() & (cause != 99))
    days = F.col("qtd_dias_afastamento")
    agg = on_leave.groupBy("causa_afastamento_1").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(days), F.lit(0)).cast("bigint").alias("days"),
        F.count(days).alias("_with_days"),
    )
    mean = F.when(F.col("_with_days") > 0, F.col("days") / F.col("_with_days"))
    return agg.select("causa_afastamento_1", "n", "days", mean.alias("mean_days"))


def disability_share_by_state(staged: DataFrame) -> DataFrame:
    """Links of workers with a disability per state and type, and their share of the state."""
    g = staged.groupBy(
        "uf", "tipo_defic", (F.col("ind_portador_defic") == 1).alias("_d")
    ).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("uf"))
    return (
        g.withColumn("_total", total)
        .filter(F.col("_d"))
        .select("uf", "tipo_defic", "n", (F.col("n") / F.col("_total")).alias("share"))
    )


def part_time_and_intermittent_by_section(staged: DataFrame, industry_classes: DataFrame) -> DataFrame:
    """Part-time and intermittent links per industry section."""
    per_class = staged.groupBy("cnae_2_0_classe").agg(
        F.count(F.lit(1)).alias("n"),
        _flag("ind_trab_parcial").alias("part_time"),
        _flag("ind_trab_intermitente").alias("intermittent"),
    )
    sections = class_sections(industry_classes)
    labelled = per_class.join(maybe_broadcast(sections), "cnae_2_0_classe", "left")
    agg = labelled.groupBy("section").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum("part_time").cast("bigint").alias("part_time"),
        F.sum("intermittent").cast("bigint").alias("intermittent"),
    )
    return agg.select(
        "section",
        "n",
        "part_time",
        "intermittent",
        (F.col("part_time") / F.col("n")).alias("part_time_share"),
        (F.col("intermittent") / F.col("n")).alias("intermittent_share"),
    )


def hires_and_separations_by_month(staged: DataFrame) -> DataFrame:
    """Hires, separations and net change for every month of the year."""
    events = staged.select(
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("hire"), F.col("mes_admissao").cast("int").alias("m")),
                F.struct(F.lit(False).alias("hire"), F.col("mes_desligamento").cast("int").alias("m")),
            )
        ).alias("e")
    ).filter(F.col("e.m").between(1, 12))
    agg = events.groupBy(F.col("e.m").alias("month")).agg(
        F.count(F.when(F.col("e.hire"), 1)).alias("hires"),
        F.count(F.when(~F.col("e.hire"), 1)).alias("separations"),
    )
    months = staged.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    out = months.join(F.broadcast(agg), "month", "left")
    hires = F.coalesce("hires", F.lit(0)).cast("bigint")
    seps = F.coalesce("separations", F.lit(0)).cast("bigint")
    return out.select("month", hires.alias("hires"), seps.alias("separations"), (hires - seps).alias("net"))


def industry_concentration_by_state(staged: DataFrame) -> DataFrame:
    """Herfindahl index of employment across industry classes per state."""
    known = staged.filter(F.col("uf").isNotNull() & F.col("cnae_2_0_classe").isNotNull())
    per_class = count_by(known, "uf", "cnae_2_0_classe", name="c")
    agg = per_class.groupBy("uf").agg(
        F.sum("c").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("classes"),
        F.sum(F.col("c") * F.col("c")).alias("_sq"),
    )
    hhi = F.col("_sq").cast("double") / (F.col("n").cast("double") * F.col("n").cast("double"))
    return agg.select("uf", "n", "classes", hhi.alias("hhi"))


count_by_industry_job = over_staged(count_by_industry)
count_by_year_state_industry_job = over_staged(count_by_year_state_industry)
active_links_by_state_job = over_staged(active_links_by_state, "states")
top_municipalities_by_links_job = over_staged(top_municipalities_by_links, "municipalities")
industry_section_rollup_job = over_staged(industry_section_rollup, "industry_classes")
links_by_age_band_and_sex_job = over_staged(links_by_age_band_and_sex)
terminations_by_month_and_reason_job = over_staged(terminations_by_month_and_reason)
links_by_establishment_size_job = over_staged(links_by_establishment_size)
commuting_links_by_state_job = over_staged(commuting_links_by_state)
foreign_workers_by_arrival_decade_job = over_staged(foreign_workers_by_arrival_decade)
links_per_thousand_inhabitants_job = over_staged(links_per_thousand_inhabitants, "municipalities")
leave_days_by_cause_job = over_staged(leave_days_by_cause)
disability_share_by_state_job = over_staged(disability_share_by_state)
part_time_and_intermittent_by_section_job = over_staged(
    part_time_and_intermittent_by_section, "industry_classes"
)
hires_and_separations_by_month_job = over_staged(hires_and_separations_by_month)
industry_concentration_by_state_job = over_staged(industry_concentration_by_state)
