"""Exploration operators: grouped counts and small ordered previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str | Column, name: str = "n") -> DataFrame:
    """Row count per group; NULL keys form their own group.

    Planned as a partial (map-side) aggregate, one exchange on the keys and a
    final aggregate, so only one row per group and task is shuffled.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def preview(df: DataFrame, n: int, order_by: list[Column] | None = None) -> DataFrame:
    """``n`` rows; in no defined order unless ``order_by`` is given.

    With an order Spark plans a distributed top-k (each task keeps its own
    best ``n``), never a full sort.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
