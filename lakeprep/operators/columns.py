"""Projection operators: rename, select, add constants, drop.

All are single ``Project`` nodes over the input (renames go through one
``toDF``), so long chains do not grow the analyzed plan call by call.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.names import check_names


def resolve_renames(columns: list[str], mapping: Mapping[str | int, str]) -> list[str]:
    """New column names after applying ``mapping`` to ``columns``.

    Keys are names or 0-based positions, all resolved against the original
    names, so a swap (``{'a': 'b', 'b': 'a'}``) works.  Absent names and
    out-of-range positions are ignored.
    """
    out = list(columns)
    for pos, name in enumerate(columns):
        if pos in mapping:
            out[pos] = mapping[pos]
        elif name in mapping:
            out[pos] = mapping[name]
    return out


def rename_columns(df: DataFrame, mapping: Mapping[str | int, str]) -> DataFrame:
    """Rename columns by name or position in one projection; collisions raise ``ValueError``."""
    new = resolve_renames(df.columns, mapping)
    check_names(df.columns, new)
    return df.toDF(*new)


def _ref(df: DataFrame, key: str | int) -> Column:
    if isinstance(key, int):
        return df[df.columns[key]]
    return F.col(f"`{key.replace('`', '``')}`")


def select_columns(df: DataFrame, *keys: str | int) -> DataFrame:
    """Project by name or position; names with dots or spaces are quoted."""
    return df.select(*[_ref(df, k) for k in keys])


def with_constants(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Add typed constant columns (``{'ano': 2020}``) in one projection."""
    return df.withColumns({k: F.lit(v) for k, v in constants.items()})


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns; names that are absent are ignored."""
    return df.drop(*names)
