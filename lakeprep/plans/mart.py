"""The reporting layer: dictionary tables and one summed fact table.

Dashboards read a few thousand summed rows instead of single links.  Codes that
a dictionary doesn't have count under its unknown member, ``-1``, so every fact
joins to every dictionary and no link drops out of a total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.operators.joins import join_small
from lakeprep.plans.staging import staged
from lakeprep.sinks.parquet import write_staged
from lakeprep.sources.deliveries import Tables
from lakeprep.sources.staged import read_staged
from lakeprep.workspace import new_work_dir

UNKNOWN = -1
# The staged codes that are checked against a dictionary.
CODES = ["uf", "municipio", "cnae_2_0_classe"]
GROUPS = ["sexo_trabalhador", "faixa_etaria"]
# Sums of doubles differ in the last digits with the order of their terms.
ROUNDING = 1e-9


def dictionaries(states: DataFrame, municipalities: DataFrame, classes: DataFrame) -> dict[str, DataFrame]:
    """A table per code, with the code as its first column and the unknown member.

    Of classes that are listed in two spellings, one stays.
    """
    number = F.regexp_replace("class_code", "[^0-9]", "").try_cast("int")
    plain = {
        "uf": states.withColumnRenamed("uf_code", "uf"),
        "municipio": municipalities.withColumnRenamed("municipio_code", "municipio"),
        "cnae_2_0_classe": classes.select(number.alias("cnae_2_0_classe"), "section", "description"),
    }
    out = {}
    for code, table in plain.items():
        labels = F.struct(*[c for c in table.columns if c != code])
        known = table.where(F.col(code).isNotNull()).groupBy(code).agg(F.min(labels).alias("_labels"))
        member = table.sparkSession.createDataFrame([(UNKNOWN,)], f"{code} int")
        out[code] = known.select(code, "_labels.*").unionByName(member, allowMissingColumns=True)
    return out


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in ("n", "active", "payroll")]


def fact_table(staged_df: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    """Links, active links and December payroll per group of codes.

    Rows are summed by their own codes before these are looked up.
    """
    facts = staged_df.groupBy("ano", *CODES, *GROUPS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("vinculo_ativo_31_12") == 1, 1)).alias("active"),
        F.coalesce(F.sum("vl_remun_dezembro_nom"), F.lit(0.0)).alias("payroll"),
    )
    for code in CODES:
        members = known[code].select(code, F.lit(True).alias("_known"))
        found = F.when(F.col("_known"), F.col(code)).otherwise(UNKNOWN).alias(code)
        facts = join_small(facts, members, code, "left")
        facts = facts.select(*[c for c in facts.columns if c not in (code, "_known")], found)
    return facts.groupBy("ano", *CODES, *GROUPS).agg(*_sums())


def check_mart(facts: DataFrame, known: dict[str, DataFrame], staged_df: DataFrame) -> None:
    """Raises if a fact has a code without a member, or the totals aren't those of the staged table."""
    for code in CODES:
        codes = facts.select(code).distinct()
        if not codes.join(known[code], code, "left_anti").isEmpty():
            raise ValueError(f"facts with a {code!r} that its dictionary table lacks")
    got = facts.agg(*_sums()).first()
    expected = staged_df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("vinculo_ativo_31_12") == 1, 1)).alias("active"),
        F.sum("vl_remun_dezembro_nom").alias("payroll"),
    ).first()
    a, b = ([r["n"] or 0, r["active"] or 0, r["payroll"] or 0.0] for r in (got, expected))
    if a[:2] != b[:2] or abs(a[2] - b[2]) > ROUNDING * max(abs(a[2]), abs(b[2])):
        raise ValueError(f"totals of the fact table {a} differ from the staged table's {b}")


def build_mart(staged_df: DataFrame, tables: Tables, path: str) -> DataFrame:
    """Writes ``<path>/<code>`` for each dictionary and ``<path>/facts``; returns the checked facts."""
    spark = staged_df.sparkSession
    known = dictionaries(*[tables.read(t) for t in ("states", "municipalities", "industry_classes")])
    for code, table in known.items():
        table.coalesce(1).write.parquet(f"{path}/{code}")
        known[code] = spark.read.parquet(f"{path}/{code}")
    facts = fact_table(staged_df, known).select(*GROUPS, "municipio", "cnae_2_0_classe", "n", "active", "payroll", "ano", "uf")
    write_staged(facts, f"{path}/facts", ("ano", "uf"))
    facts = read_staged(spark, f"{path}/facts", schema=facts.schema)
    check_mart(facts, known, staged_df)
    return facts


def build_reporting_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table of the reporting layer, built and checked from the staged table."""
    path = new_work_dir(spark, "mart")
    facts = build_mart(staged(spark, tables_dir), Tables(spark, tables_dir), path)
    return facts.select("ano", *CODES, *GROUPS, "n", "active", "payroll")
