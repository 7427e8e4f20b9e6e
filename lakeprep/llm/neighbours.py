"""Nearest vectors by cosine, found along space-filling curves.

Vectors are projected to a few dimensions in several ways and sorted along a
shifted Hilbert curve for each.  Vectors that are near each other are mostly
near on one of the curves too, so every query looks at a window around its
place on each, and the windows' best are merged.

In high dimensions a curve can miss neighbours.  Therefore the vectors, in
blocks cut from one curve, are checked against the worst of each query's five
finds: a block whose cone around its mean direction can't hold anything better
is skipped, and the others are scored.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.workspace import work_root

NEAREST = 5
QUERY_STEP = 50
CURVES = 4
CURVE_DIMENSIONS, CURVE_BITS = 6, 10
WINDOW = 1000
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
ROUNDING = 1e-9

MATCH = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each row of grid coordinates below ``2 ** bits``."""
    x = cells.astype(np.int64).copy()
    dimensions = x.shape[1]
    for level in range(bits - 1, 0, -1):  # undo the turns of each finer level
        low = (1 << level) - 1
        for i in range(dimensions):
            upper = (x[:, i] >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] ^= np.where(upper, low, swapped)
            x[:, i] ^= swapped
    for i in range(1, dimensions):
        x[:, i] ^= x[:, i - 1]
    flips = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[:, -1] >> level & 1, (1 << level) - 1, 0)
    x ^= flips[:, None]
    keys = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(dimensions):
            keys = keys << 1 | (x[:, i] >> level & 1)
    return keys


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """The key of each vector's direction on every curve."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    keys = []
    for curve in range(CURVES):
        random = np.random.default_rng(curve)
        onto = random.standard_normal((vectors.shape[1], CURVE_DIMENSIONS))
        shift = random.uniform(0.0, 1.0, CURVE_DIMENSIONS)
        # Projections are spread like a normal distribution; 4 deviations fill the grid.
        at = (np.clip(units @ onto / 4, -1, 1) + 1) / 3 + shift / 3
        cells = (at * (1 << CURVE_BITS)).astype(np.int64)
        keys.append(hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS))
    return np.stack(keys, 1)


def _matrix(lists: pa.Array) -> np.ndarray:
    """Rows of equal length as doubles."""
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(lists), -1)


def best_matches(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, at_least=-2.0
) -> list[tuple[int, int, float]]:
    """Up to five nearest of ``vectors`` for each query, itself excluded.

    Ties go to the smaller id.  Scores are summed the same way for every pair,
    so equal vectors get equal scores.
    """
    if not len(queries) or not len(vectors):
        return []
    lengths = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    rough = (queries / lengths[0][:, None]) @ (vectors / lengths[1][:, None]).T
    rough[query_ids[:, None] == ids] = -3
    if len(vectors) > NEAREST:
        fifth = np.partition(rough, -NEAREST, axis=1)[:, -NEAREST]
    else:
        fifth = np.full(len(queries), -2.0)
    wanted = rough >= np.maximum(np.maximum(fifth, at_least), -2)[:, None] - ROUNDING
    rows, columns = np.nonzero(wanted)
    scores = (queries[rows] * vectors[columns]).sum(1) / (lengths[0][rows] * lengths[1][columns])
    order = np.lexsort((ids[columns], -scores, rows))
    rows, columns, scores = rows[order], columns[order], scores[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    top = rank < NEAREST
    return list(
        zip(query_ids[rows[top]].tolist(), ids[columns[top]].tolist(), scores[top].tolist())
    )


def _match_batch(found: list[tuple[int, int, float]]) -> pa.RecordBatch:
    columns = list(zip(*found)) if found else [(), (), ()]
    kinds = [pa.int64(), pa.int64(), pa.float64()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(columns, kinds)], ["query_id", "vec_id", "score"]
    )


def _along_curves(rows: DataFrame) -> DataFrame:
    """Best matches of each query in the window around it on every curve."""

    @F.arrow_udf("array<bigint>")
    def keys(vectors: pa.Array) -> pa.Array:
        return pa.array(list(curve_keys(_matrix(vectors))), pa.list_(pa.int64()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # what the next queries can still see
        n_before = 0  # rows held whose queries are answered

        def answer(last: bool) -> pa.RecordBatch:
            nonlocal held, n_before
            table = pa.Table.from_batches(held).combine_chunks()
            end = len(table) if last else max(n_before, len(table) - WINDOW)
            found: list[tuple[int, int, float]] = []
            ids, vectors = table["vec_id"].to_numpy(), _matrix(table["embedding"].combine_chunks())
            curve, asked = table["curve"].to_numpy(), table["is_query"].to_numpy()
            offered = table["is_candidate"].to_numpy()
            for start in range(n_before, end, WINDOW):
                stop = min(start + WINDOW, end)
                near = slice(max(0, start - WINDOW), stop + WINDOW)
                for c in np.unique(curve[start:stop]):
                    own = np.flatnonzero(asked[start:stop] & (curve[start:stop] == c)) + start
                    seen = np.flatnonzero(offered[near] & (curve[near] == c)) + near.start
                    found += best_matches(ids[own], vectors[own], ids[seen], vectors[seen])
            keep_from = max(0, end - WINDOW)
            held = table.slice(keep_from).to_batches()
            n_before = end - keep_from
            return _match_batch(found)

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 8 * WINDOW:
                yield answer(last=False)
        if held:
            yield answer(last=True)

    placed = rows.select("*", F.posexplode(keys("embedding")).alias("curve", "key"))
    return (
        placed.repartitionByRange("curve", "key")
        .sortWithinPartitions("curve", "key")
        .mapInArrow(search, MATCH)
    )


def _nearest(matches: DataFrame) -> DataFrame:
    """The five best of each query, with their ``rank``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEAREST)


def _in_blocks(rows: DataFrame, first: DataFrame) -> DataFrame:
    """Matches that beat a query's fifth find, from all blocks that can hold one."""
    fifth = first.groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) == NEAREST, F.min("score")).otherwise(-2.0).alias("fifth")
    )
    asked = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding")
    n_queries, n_rows = asked.count(), rows.count()
    n_groups = max(1, -(-n_queries // BLOCK_QUERIES))

    @F.arrow_udf("bigint")
    def key(vectors: pa.Array) -> pa.Array:
        return pa.array(curve_keys(_matrix(vectors))[:, 0])

    query_group = F.pmod(F.xxhash64("query_id"), F.lit(n_groups)).alias("query_group")
    bar = F.coalesce("fifth", F.lit(-2.0)).alias("fifth")
    queries = (
        asked.join(fifth, "query_id", "left")
        .groupBy(query_group)
        .agg(F.collect_list(F.struct("query_id", "embedding", bar)).alias("queries"))
    )
    # Blocks are runs along a curve, so that their vectors point in similar directions.
    blocks = (
        rows.where("is_candidate")
        .select("vec_id", "embedding", key("embedding").alias("key"))
        .repartitionByRange(max(1, -(-n_rows // BLOCK_VECTORS)), "key")
        .select("vec_id", "embedding", F.spark_partition_id().alias("block"))
        .checkpoint()
        .groupBy("block")
        .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("vectors"))
        .withColumn("query_group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, offered in zip(batch["queries"], batch["vectors"]):
                asked, offered = asked.values, offered.values
                ids, vectors = offered.field("vec_id").to_numpy(), _matrix(offered.field("embedding"))
                queries, bar = _matrix(asked.field("embedding")), asked.field("fifth").to_numpy()
                units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                middle = units.mean(0)
                middle /= max(np.linalg.norm(middle), 1e-300)
                width = np.arccos(np.clip((units @ middle).min(), -1, 1))
                cosine = queries @ middle / np.linalg.norm(queries, axis=1)
                gap = np.maximum(np.arccos(np.clip(cosine, -1, 1)) - width, 0)
                open_ = np.flatnonzero(np.cos(gap) >= bar - 1e-6)
                yield _match_batch(
                    best_matches(
                        asked.field("query_id").to_numpy()[open_],
                        queries[open_],
                        ids,
                        vectors,
                        bar[open_],
                    )
                )

    return blocks.join(queries, "query_group").select("queries", "vectors").mapInArrow(score, MATCH)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    """``query_id, rank, vec_id, score``: the five nearest other rows of each query row.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that are null, zero
    or not finite and rows without an id take no part.  Only vectors of equal
    length can be compared, so each length is searched on its own.  Rows that
    repeat an id and vector count once.
    """
    work_root(vectors.sparkSession)  # makes sure that there is a checkpoint folder
    good = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    good = good.select("vec_id", "embedding")
    length = F.size("embedding")
    lengths = [r["n"] for r in good.select(length.alias("n")).distinct().orderBy("n").collect()]
    found = [_matches(good.where(length == n), is_query) for n in lengths or [0]]
    return _nearest(reduce(DataFrame.union, found)).select("query_id", "rank", "vec_id", "score")


def _matches(good: DataFrame, is_query: Column) -> DataFrame:
    """Matches among vectors of one length, with the five nearest of each query.

    Of equal vectors only the six smallest ids can be among anyone's five
    nearest, so only these are offered.
    """
    first = Window.partitionBy("embedding").orderBy("vec_id")
    offered = good.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= NEAREST + 1)
    rows = (
        offered.select("vec_id", "embedding", F.lit(True).alias("is_candidate"))
        .union(good.where(is_query).select("vec_id", "embedding", F.lit(False)))
        .groupBy("vec_id", "embedding")
        .agg(F.max("is_candidate").alias("is_candidate"))
        .withColumn("is_query", F.coalesce(is_query, F.lit(False)))
        .checkpoint()
    )
    first_finds = _nearest(_along_curves(rows)).checkpoint()
    return first_finds.select("query_id", "vec_id", "score").union(_in_blocks(rows, first_finds))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest embeddings of every row whose ``vec_id`` is divisible by 50."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % QUERY_STEP == 0)
