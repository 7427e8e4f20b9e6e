"""Joins whose small side is broadcast only after its size is checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast.  Dictionaries (states,
# municipalities, industry classes) and per-file tables sit far below it; a
# side above it is joined with a shuffle instead.
BROADCAST_MAX_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` with a broadcast hint when it holds at most ``max_rows`` rows.

    The count is an action over the small side only.  When the side is larger,
    the frame is returned unchanged and Spark (with adaptive execution) picks a
    shuffle join.
    """
    return F.broadcast(small) if is_small(small, max_rows) else small


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` when it is proven small."""
    return big.join(maybe_broadcast(small, max_rows), on, how)
