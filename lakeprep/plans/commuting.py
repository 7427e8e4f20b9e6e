"""Labour-market areas: municipalities around the centres that their workers commute to.

A municipality belongs to the one where most of its commuters work, if more
people work there than at home.  Following these steps leads to a centre.  All
municipalities follow at once, and each round doubles how far they have come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.plans.staging import over_staged
from lakeprep.workspace import work_root


def main_destinations(staged_df: DataFrame) -> DataFrame:
    """``municipio, parent``: where most commuters work, if that place is larger; else null.

    A place is as large as the number of links worked there; of equally large
    ones the smaller code counts as larger.
    """
    links = staged_df.where("municipio IS NOT NULL AND mun_trab IS NOT NULL")
    flows = links.groupBy("municipio", "mun_trab").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = flows.groupBy(F.col("mun_trab").alias("place")).agg(F.sum("n").alias("size"))
    places = flows.select(F.explode(F.array("municipio", "mun_trab")).alias("place")).distinct()
    places = places.join(sizes, "place", "left").select(
        "place", F.struct(F.coalesce("size", F.lit(0)).alias("size"), (-F.col("place")).alias("code")).alias("weight")
    )
    to = places.select(F.col("place").alias("mun_trab"), F.col("weight").alias("there"))
    best = flows.where("municipio != mun_trab").join(to, "mun_trab").groupBy("municipio")
    best = best.agg(F.max(F.struct("n", "there")).alias("best"))
    parent = F.when(F.col("best.there") > F.col("weight"), -F.col("best.there.code"))
    return (
        places.withColumnRenamed("place", "municipio")
        .join(best, "municipio", "left")
        .select("municipio", parent.cast("int").alias("parent"))
    )


def follow_parents(forest: DataFrame) -> DataFrame:
    """``forest`` (``municipio, parent``) with the ``centre`` of each and its ``distance``."""
    start = F.coalesce("parent", "municipio").alias("centre")
    reached = forest.select("*", start, F.col("parent").isNotNull().cast("int").alias("distance")).checkpoint()
    before = None
    while (now := reached.agg(F.sum("distance")).first()[0]) != before:
        before = now
        further = reached.select(
            F.col("municipio").alias("centre"), F.col("centre").alias("next"), F.col("distance").alias("more")
        )
        reached = reached.join(further, "centre").select(
            "municipio", "parent", F.col("next").alias("centre"), (F.col("distance") + F.col("more")).alias("distance")
        )
        reached = reached.checkpoint()
    return reached


def commuting_areas(staged_df: DataFrame) -> DataFrame:
    """Every municipality with the centre that its commuters lead to."""
    work_root(staged_df.sparkSession)  # makes sure that there is a checkpoint folder
    return follow_parents(main_destinations(staged_df))


commuting_areas_job = over_staged(commuting_areas)
