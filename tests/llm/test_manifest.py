"""The manifest against a plain computation of all digests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lakeprep.llm import manifest as m

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def _h(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    values = [None if v is None else str(v) for v in row[:5]]
    return _h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def _tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and for each leaf the digests beside its way there."""
    paths, nodes = [""] * len(leaves), [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    paths[i] += "".join(d for j, (d, _) in enumerate(run) if j != k)
        nodes = [(_h(*[d for d, _ in run]), [i for _, b in run for i in b]) for run in runs]
    return nodes[0][0], paths


def _plain(rows: list[tuple]) -> list[tuple]:
    def key(row: tuple) -> tuple:
        return row[0] is not None, row[0] or 0, _leaf(row)

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [[_leaf(r) for r in sorted((r for r in rows if r[1] == s), key=key)] for s in sources]
    below = [_tree(leaves) for leaves in trees]
    root, above = _tree([subroot for subroot, _ in below])
    return sorted(
        (leaf, subroot, root, _h(path, above[k]))
        for k, (leaves, (subroot, paths)) in enumerate(zip(trees, below))
        for leaf, path in zip(leaves, paths)
    )


def _rows() -> list[tuple]:
    sizes = {None: 17, "": 1, "a": 300, "b": 16, "é": 2, "z": 4097 + 20}
    sizes |= {f"s{k}": 1 + k % 3 for k in range(40)}
    rows = [(1000 * s + i, name) for s, (name, n) in enumerate(sizes.items()) for i in range(n)]
    texts = ["Some Text", "", None, "naïve\n中文"]
    rows = [(i, s, "en" if i % 3 else None, i if i % 5 else None, texts[i % 4], "own") for i, s in rows]
    return rows + [(None, "a", None, None, None, None)] * 2 + rows[:3]


@pytest.fixture(scope="module")
def rows():
    return _rows()


def test_equals_a_plain_computation(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    received = F.struct("doc_id", "source", "lang", "n_chars", F.lower("text").alias("text"))
    found = m.verify_received(docs.withColumn("received", received)).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found) == _plain(rows)
    changed = {_leaf(r) for r in rows if r[4] == "Some Text"}
    assert all(r["verified"] == (r["leaf"] not in changed) for r in found)
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in found)


def test_one_document_and_none(spark, rows):
    docs = spark.createDataFrame(rows[:1], SCHEMA)
    row = m.manifest(docs).first()
    assert row["leaf"] == row["subroot"] == row["root"] == _leaf(rows[0]) and row["proof"] == []
    assert m.manifest(docs.where("false")).count() == 0
