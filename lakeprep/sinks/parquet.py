"""Writing the staged zone: Parquet partitioned by year and state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many partitions, Spark shuffles rows straight to files instead of
# holding a task's whole input in memory to sort it, which spills.  Large ones
# are split afterwards.
UNSORTED_PARTITIONS = 200


def write_staged(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("ano", "uf"),
    max_writers: int | None = None,
    balance: bool = True,
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``.

    * ``mode='overwrite'`` with ``dynamic=False`` replaces the whole dataset,
      including partitions absent from ``df``; ``dynamic=True`` replaces only
      the partitions ``df`` holds rows for.
    * ``balance`` shuffles rows by the partition keys first (a rebalance:
      adaptive execution splits a skewed key into several tasks and merges
      small ones), so each folder gets a few large files instead of one small
      file per input task.
    * ``max_writers`` caps the files written into each partition folder: rows
      go to one of ``max_writers`` buckets per partition by a hash of the row,
      so a hot partition is still written by ``max_writers`` parallel tasks
      and the scan upstream keeps its full parallelism.

    NULL keys go to the ``__HIVE_DEFAULT_PARTITION__`` folder.
    """
    keys = list(partition_by)
    if max_writers is not None:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(max_writers))
        df = df.repartition(*[F.col(k) for k in keys], bucket)
    elif balance and keys:
        df = df.hint("rebalance", UNSORTED_PARTITIONS, *keys)
    writer = df.write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if keys:
        writer = writer.partitionBy(*keys)
    writer.parquet(path)
