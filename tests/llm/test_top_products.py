"""The highest inner products against a plain search and a SQL statement."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from lakeprep.llm.top_products import TOP_PRODUCTS_SQL, highest_products, top_embedding_products

LARGE = 2**29  # scores then exceed what a double holds exactly


def _plain(rows: list[tuple], k: int) -> list[tuple]:
    whole = {}
    for i, v in rows:
        if i is not None and v is not None and None not in v:
            whole[i] = max(whole.get(i, v), v)
    found = []
    for q, a in whole.items():
        if q % 3 == 0:
            scores = [
                (sum(x * y for x, y in zip(a, b)), c)
                for c, b in whole.items()
                if c != q and len(b) == len(a)
            ]
            best = sorted(scores, key=lambda s: (-s[0], s[1]))[:k]
            found += [(q, rank, c, score) for rank, (score, c) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [2, 30, LARGE])
def test_equals_a_plain_search(spark, spread):
    draw = random.Random(spread)
    rows = [(i, [draw.randint(-spread, spread) for _ in range(5)]) for i in range(-20, 900)]
    rows += [(1000 + i, [1, -1, 0, 2, 1]) for i in range(700)]  # one very common vector
    rows += [(2000, [3, 4]), (2001, [1, 1]), (2002, [-1, 0]), (2004, []), (2007, [7, 7, 7])]
    rows += [(3000, None), (3003, [1, None, 1, 1, 1]), (None, [1, 1, 1, 1, 1])]
    rows += rows[:50] + [(5, [9, 9, 9, 9, 9]), (6, [1, 2])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<bigint>").repartition(4)
    vectors = vectors.withColumns({"score": F.lit("own"), "shard": F.lit(None)})
    found = highest_products(vectors, F.col("vec_id") % 3 == 0, k=7, shard_vectors=400)
    assert sorted(map(tuple, found.collect())) == _plain(rows, 7)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<bigint>")
    assert highest_products(none, F.col("vec_id") % 3 == 0).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embeddings_equal_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM '{tables}/embeddings.parquet'")
    expected = sorted(con.execute(TOP_PRODUCTS_SQL).fetchall())
    assert sorted(map(tuple, top_embedding_products(spark, tables).collect())) == expected
