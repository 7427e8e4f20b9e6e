"""The highest inner products of each query vector, exactly.

Vectors have whole-number components, so that scores are exact and ties are
real ties.  They are dealt over shards of bounded size, each with its own tree:
a node is split at the median of its widest dimension and knows the tight box
around its vectors.  No vector of a box can score more with a query than the
box's best corner, so a search opens the most promising node first and stops
when no box left can improve its finds.

Every query first searches the shard that it lies in.  The last score on that
list goes with the query to all other shards, which return only what beats it.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep.workspace import work_root

HIGHEST = 20
QUERY_STEP = 20
STEPS_PER_UNIT = 64
SHARD_VECTORS = 8192
LEAF_VECTORS = 256

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

TOP_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id AND len(q.v) = len(c.v)
    WHERE q.vec_id % 20 = 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank
    FROM scored
)
SELECT query_id, rank::INT AS rank, vec_id, score FROM ranked WHERE rank <= 20
"""


def whole_steps(vector: Column, per_unit: int = STEPS_PER_UNIT) -> Column:
    """Components rounded down to whole steps; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * per_unit)))


class Tree:
    """A tree of bounding boxes over vectors; nodes are numbered from the root, 0."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.low, self.high, self.first_id, self.span, self.children = [], [], [], [], []
        todo = [(0, len(ids))]
        while todo:  # a node's two halves are appended together
            begin, end = todo.pop(0)
            own = vectors[order[begin:end]]
            low, high = own.min(0), own.max(0)
            self.low.append(low)
            self.high.append(high)
            self.first_id.append(int(ids[order[begin:end]].min()))
            self.span.append((begin, end))
            self.children.append(0)
            if end - begin > LEAF_VECTORS:
                widest = int((high - low).argmax()) if own.shape[1] else 0
                middle = (begin + end) // 2
                if own.shape[1] and high[widest] > low[widest]:
                    # Stable, so that of equal vectors the smaller ids stay together.
                    order[begin:end] = order[begin:end][np.argsort(own[:, widest], kind="stable")]
                self.children[-1] = len(self.span) + len(todo)
                todo += [(begin, middle), (middle, end)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that each query could have with a vector of each node."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, own_id: int, query: np.ndarray, bounds: list, bar: tuple | None, k: int) -> list[tuple]:
        """Up to ``k`` best ``(score, -id)`` beyond ``bar``, the query's own id left out."""
        best: list[tuple] = []
        open_ = [(-bounds[0], self.first_id[0], 0)]
        while open_:
            bound, first_id, node = heappop(open_)
            if bar is not None and (-bound, -first_id) <= bar:
                break
            child = self.children[node]
            if child:
                for c in (child, child + 1):
                    heappush(open_, (-bounds[c], self.first_id[c], c))
                continue
            begin, end = self.span[node]
            scores = self.vectors[begin:end] @ query
            wanted = range(end - begin) if bar is None else np.flatnonzero(scores >= bar[0]).tolist()
            for i in wanted:
                found = (scores[i], -int(self.ids[begin + i]))
                if -found[1] == own_id or (bar is not None and found <= bar):
                    continue
                if len(best) < k:
                    heappush(best, found)
                else:
                    heappushpop(best, found)
                if len(best) == k:
                    bar = best[0]
        return best


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), width)


def _exact(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether doubles hold every inner product of rows of ``a`` and ``b`` exactly."""
    largest = [max(-int(x.min(initial=0)), int(x.max(initial=0))) for x in (a, b)]
    return a.shape[1] * largest[0] * largest[1] < 2**53


def _search_shards(rows: DataFrame, shards: int, k: int) -> DataFrame:
    """Best matches of the queries within their shards.

    ``rows`` has ``shard, width, asked, id, vector, bar_score, bar_id``: the
    vectors of each shard and width, and its queries, which are ``asked``.
    Queries stream past the tree of their shard.
    """

    def answer(part: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray, trees: dict) -> pa.RecordBatch:
        queries = _matrix(part["vector"], vectors.shape[1])
        kind = np.float64 if _exact(queries, vectors) else object
        if kind not in trees:
            trees[kind] = Tree(ids, vectors.astype(kind))
        tree, queries = trees[kind], queries.astype(kind)
        bounds = tree.bounds(queries).tolist()
        found = []
        keys = zip(part["id"].to_pylist(), part["bar_score"].to_pylist(), part["bar_id"].to_pylist())
        for i, (own, score, last) in enumerate(keys):
            bar = None if score is None else (score, -last)
            for score, other in tree.search(own, queries[i], bounds[i], bar, k):
                found.append((own, -other, min(max(int(score), LONG_MIN), LONG_MAX)))
        columns = zip(*found) if found else ([], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"]
        )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, ids, vectors, trees = None, [], None, None, {}
        for batch in batches:
            keys = np.stack([batch[c].cast(pa.int64()).to_numpy() for c in ("shard", "width", "asked")])
            edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            for begin, end in zip([0, *edges], [*edges, len(batch)]):
                if begin == end:
                    continue
                part = batch.slice(begin, end - begin)
                shard, width, asked = keys[:, begin].tolist()
                if (shard, width) != place:
                    place, held, ids, trees = (shard, width), [], None, {}
                if not asked:
                    held.append((part["id"].to_numpy(), _matrix(part["vector"], width)))
                elif held:
                    if ids is None:
                        ids, vectors = (np.concatenate(c) for c in zip(*held))
                    yield answer(part, ids, vectors, trees)

    return (
        rows.repartitionById(shards, F.col("shard").cast("int"))
        .sortWithinPartitions("shard", "width", "asked")
        .mapInArrow(scan, "query_id long, vec_id long, score long")
    )


def highest_products(
    vectors: DataFrame, is_query: Column, k: int = HIGHEST, shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` other rows with the highest inner product.

    ``vectors`` has ``vec_id`` and ``vector``, an array of longs.  Ties go to the
    smaller ``vec_id``.  Rows without an id, null vectors and vectors that hold
    a null take no part.  Only vectors of equal length are compared.  Of rows
    that repeat an id, the one with the largest vector counts.  Scores that a
    long can't hold become the nearest long.
    """
    work_root(vectors.sparkSession)  # makes sure that there is a checkpoint folder
    whole = F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    rows = vectors.where(F.col("vec_id").isNotNull() & whole).groupBy("vec_id")
    rows = rows.agg(F.max("vector").alias("vector")).checkpoint()
    shards = max(1, -(-rows.count() // shard_vectors))
    placed = rows.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"),
        F.size("vector").alias("width"),
        F.col("vec_id").alias("id"),
        "vector",
    )
    none = F.lit(None).cast("long")
    offered = placed.select("*", F.lit(False).alias("asked"), none.alias("bar_score"), none.alias("bar_id"))
    asked = rows.where(is_query).select(F.col("vec_id").alias("id")).join(placed, "id")
    asked = asked.withColumn("asked", F.lit(True))

    at_home = asked.select("*", none.alias("bar_score"), none.alias("bar_id"))
    first = _search_shards(offered.unionByName(at_home), shards, k).checkpoint()
    last = F.min(F.struct("score", (-F.col("vec_id")).alias("id"))).alias("last")
    bars = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count(F.lit(1)) == k, last).alias("last"))
    elsewhere = asked.join(bars, "id", "left").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("to"),
        "shard", "width", "id", "vector", "asked",
        F.col("last.score").alias("bar_score"),
        (-F.col("last.id")).alias("bar_id"),
    )
    elsewhere = elsewhere.where("to != shard").drop("shard").withColumnRenamed("to", "shard")
    found = first.union(_search_shards(offered.unionByName(elsewhere), shards, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_embedding_products(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 highest products of every embedding whose ``vec_id`` is divisible by 20."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    steps = vectors.select("vec_id", whole_steps(F.col("embedding")).alias("vector"))
    return highest_products(steps, F.col("vec_id") % QUERY_STEP == 0)
