"""Rows that share a key with others, found in one sorted pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def in_runs(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The rows whose ``key`` several rows have, and ``first``, the smallest ``order`` of these.

    All columns are longs without nulls.  Each key's rows stream past one
    task in order, so memory doesn't grow with their number.
    """
    names = rows.columns
    at_key, at_order = names.index(key), names.index(order)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row waits for the next batch, which may continue its run.
        held, held_first, held_repeats = np.zeros((len(names), 0), np.int64), 0, False

        def batch_of(values: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v) for v in [*values, first]], [*names, "first"])

        for batch in batches:
            if not len(batch):
                continue
            values = np.hstack([held, np.stack([c.to_numpy() for c in batch.columns])])
            same = values[at_key][1:] == values[at_key][:-1]
            begins = np.concatenate([[True], ~same])
            begin = np.maximum.accumulate(np.where(begins, np.arange(len(begins)), 0))
            first = values[at_order][begin]
            repeats = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            if held.shape[1]:
                first[begin == 0] = held_first
                repeats[0] |= held_repeats
            done = repeats[:-1]
            yield batch_of(values[:, :-1][:, done], first[:-1][done])
            held, held_first, held_repeats = values[:, -1:], first[-1], repeats[-1]
        if held_repeats:
            yield batch_of(held, np.array([held_first]))

    schema = ", ".join(f"{name} long" for name in [*names, "first"])
    return rows.repartition(key).sortWithinPartitions(key, order).mapInArrow(scan, schema)
