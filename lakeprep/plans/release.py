"""Releases records in which nobody stands out by workplace, industry, age and sex.

A record is released with as much detail as at least five records share.  Where
a combination is rarer, its records are coarsened a step and counted again with
the others that are still unreleased; what stays rare in the end is withheld.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.plans.staging import staged
from lakeprep.sinks.parquet import write_staged
from lakeprep.workspace import new_work_dir

LEAST_ROWS = 5
SHARED = ["uf", "municipio", "industry", "age", "sexo_trabalhador"]
# What a released record tells beside these.
MEASURES = ["vinculo_ativo_31_12", "escolaridade_apos_2005", "vl_remun_dezembro_nom"]


def _levels() -> list[dict[str, Column]]:
    """Per level, the columns that records must share, coarsened from those of level 0."""
    group, decade = F.expr("int(floor(industry / 1000))"), F.expr("int(floor(age / 10) * 10)")
    uf, sex = F.col("uf"), F.col("sexo_trabalhador")
    return [
        {c: F.col(c) for c in SHARED},
        {"uf": uf, "industry": group, "age": decade, "sexo_trabalhador": sex},
        {"uf": uf, "age": decade, "sexo_trabalhador": sex},
        {},
    ]


def detailed(staged_df: DataFrame, *others: str) -> DataFrame:
    """Staged rows with the columns of :data:`SHARED` in full detail."""
    industry = F.floor("cnae_2_0_classe").cast("int").alias("industry")
    age = F.floor("idade").cast("int").alias("age")
    return staged_df.select("uf", "municipio", industry, age, "sexo_trabalhador", *others)


def release_levels(rows: DataFrame, least: int = LEAST_ROWS) -> DataFrame:
    """``n`` and the ``level`` of release for each combination of full detail.

    A combination moves from level to level as a whole, so only combinations
    are counted, not rows.  The last level is the one of withheld rows.
    """
    cells = rows.groupBy(*SHARED).agg(F.count(F.lit(1)).alias("n"))
    level = F.lit(None).cast("int")
    cells = cells.withColumn("level", level)
    levels = _levels()
    for number, shared in enumerate(levels[:-1]):
        left = F.when(F.col("level").isNull(), F.col("n"))
        total = F.sum(left).over(Window.partitionBy(*shared.values()))
        reached = F.col("level").isNull() & (total >= least)
        cells = cells.withColumn("level", F.when(reached, number).otherwise(F.col("level")))
    return cells.withColumn("level", F.coalesce("level", F.lit(len(levels) - 1)))


def coarsened(rows: DataFrame, *others: str) -> DataFrame:
    """Rows with a ``level``, their shared columns reduced to what that level tells."""
    columns = []
    for c in SHARED:
        value = F.lit(None).cast("int")
        for number, shared in enumerate(_levels()):
            if c in shared:
                value = F.when(F.col("level") == number, shared[c]).otherwise(value)
        columns.append(value.cast("int").alias(c))
    return rows.select("level", *columns, *others)


def release_records(staged_df: DataFrame, path: str, least: int = LEAST_ROWS) -> DataFrame:
    """Writes the released records to ``path``; returns the rows of every group, the withheld one too."""
    rows = detailed(staged_df, *MEASURES)
    cells = release_levels(rows, least).checkpoint()
    released = cells.where(F.col("level") < len(_levels()) - 1).drop("n")
    released = released.withColumnsRenamed({c: f"_{c}" for c in SHARED})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SHARED]
    write_staged(coarsened(rows.join(released, same), *MEASURES), path, ("uf",))
    return coarsened(cells, "n").groupBy("level", *SHARED).agg(F.sum("n").alias("n"))


def release_protected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Releases the staged records and reports how many share each released combination."""
    df = staged(spark, tables_dir)
    return release_records(df, f"{new_work_dir(spark, 'release')}/records")
