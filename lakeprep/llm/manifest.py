"""A manifest of digests that proves for each document that a dataset holds it unchanged.

Every document has a digest, its leaf.  The leaves of a source, in order, are
hashed in runs of 16, then these digests again in runs of 16, until one is
left, the source's subroot.  The subroots give the dataset's root in the same
way.  A document's proof holds the digests beside its own on the way to the
root, so anyone who knows the root can check a copy of the document.

The trees are worked off node by node, in the order in which nodes end:

* *Upwards*, a node's digest is sent to its parent through a priority queue
  ordered by node.  The leaves come sorted, so the queue only holds what open
  ancestors wait for, whatever the number of leaves.
* *Downwards*, the same order reversed brings the digests beside each node from
  parents to children, until every leaf has its proof.

Spark's sorted shuffle takes the place of the part of the queue that doesn't
fit in memory.  A task works on blocks of 4096 neighbouring nodes, and the
digests of whole blocks are the leaves of the next pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from heapq import heappop, heappush
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.workspace import work_root

RUN = 16
BLOCK_LEVELS = 3
BLOCK = RUN**BLOCK_LEVELS
DIGEST_CHARS = 64
# Proofs that a batch of results holds together.
PROOFS_AT_ONCE = 2000

LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
PROOF = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each after its length in bytes; ``-`` stands for a null."""
    texts = [v.cast("string") for v in values]
    parts = [
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]
    return F.sha2(F.concat(*parts), 256)


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with their place ``at`` in their ``tree`` (from 0) and ``n``, the tree's size.

    The rows are cut into ranges, each numbered by itself, so that a large tree
    is spread over many tasks.  Nulls come first.
    """
    part = F.spark_partition_id().alias("_part")
    ranged = rows.repartitionByRange(tree, *order).select("*", part).checkpoint()
    sizes = ranged.groupBy(tree, "_part").agg(F.count(F.lit(1)).alias("_size"))
    so_far = Window.partitionBy(tree).orderBy("_part")
    sizes = sizes.select(
        F.col(tree).alias("_tree"),
        F.col("_part").alias("_range"),
        (F.sum("_size").over(so_far) - F.col("_size")).alias("_before"),
        F.sum("_size").over(Window.partitionBy(tree)).alias("n"),
    )
    own = F.row_number().over(Window.partitionBy(tree, "_part").orderBy(*order)) - 1
    same = F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("_part") == F.col("_range"))
    placed = ranged.select("*", own.alias("_own")).join(sizes, same)
    return placed.select(*rows.columns, (F.col("_before") + F.col("_own")).alias("at"), "n")


def _label(level: int, end: int) -> int:
    """Number of the node that ends before leaf ``end`` of its block; parents follow children."""
    return end * (BLOCK_LEVELS + 1) + level


def _levels(n: int) -> int:
    """How often ``n`` nodes must be joined in runs until one is left, within a block."""
    level = 0
    while n > 1 and level < BLOCK_LEVELS:
        n, level = -(-n // RUN), level + 1
    return level


def climb(nodes: DataFrame) -> DataFrame:
    """The inner nodes of every block: ``tree, block, label, n, digests, digest``.

    ``nodes`` has ``tree, at, n, digest``.  ``digests`` are those of the node's
    children in one string.  A tree of one node has none.
    """

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue: list[tuple[int, int, str]] = []  # (parent's label, place among its children, digest)
        place: tuple = (None, None, 0)
        done: list[tuple] = []

        def finish(label_now: float) -> None:
            """Works off the nodes that come before ``label_now`` in the block."""
            tree, block, n = place
            top = _levels(n)
            while queue and queue[0][0] < label_now:
                label = queue[0][0]
                children = []
                while queue and queue[0][0] == label:
                    children.append(heappop(queue)[2])
                digests = "".join(children)
                digest = sha256(digests.encode()).hexdigest()
                done.append((tree, block, label, n, digests, digest))
                end, level = divmod(label, BLOCK_LEVELS + 1)
                if level < top:
                    send(end - 1, level, digest)

        def send(leaf: int, level: int, digest: str) -> None:
            """Tells the parent of the node that lies at ``level`` over ``leaf``."""
            width = RUN ** (level + 1)
            heappush(queue, (_label(level + 1, (leaf // width + 1) * width), leaf, digest))

        for batch in batches:
            for tree, at, n, digest in zip(*(c.to_pylist() for c in batch.columns)):
                block, leaf = divmod(at, BLOCK)
                if (tree, block) != place[:2]:
                    finish(inf)
                    place = (tree, block, n)
                finish(_label(0, leaf + 1))
                if n > 1:
                    send(leaf, 0, digest)
            yield _inner(done)
            done = []
        finish(inf)
        yield _inner(done)

    schema = "tree string, block long, label long, n long, digests string, digest string"
    return (
        nodes.select("tree", "at", "n", "digest")
        .repartition("tree", F.expr(f"at div {BLOCK}"))
        .sortWithinPartitions("tree", "at")
        .mapInArrow(sweep, schema)
    )


def _inner(rows: list[tuple]) -> pa.RecordBatch:
    names = ["tree", "block", "label", "n", "digests", "digest"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _is_top() -> Column:
    """Whether an inner node is the last one of its block."""
    whole = F.least(F.col("n"), F.lit(BLOCK))
    levels = F.lit(0)
    for level in range(BLOCK_LEVELS):
        levels = levels + F.when(whole > RUN**level, 1).otherwise(0)
    return F.col("label") % (BLOCK_LEVELS + 1) == levels


def descend(nodes: DataFrame, inner: DataFrame, tops: DataFrame) -> DataFrame:
    """``nodes`` with the ``proof`` of each, given those of the blocks' ``tops``.

    ``tops`` has ``tree, at`` (the block's number), ``proof`` and ``given``, a
    struct that all nodes below get too.
    """
    given = tops.schema["given"].dataType
    own = nodes.select(
        "tree",
        F.expr(f"at div {BLOCK}").alias("block"),
        F.expr(f"(at % {BLOCK} + 1) * {BLOCK_LEVELS + 1}").alias("label"),
        F.lit(False).alias("is_message"),
        F.struct(*nodes.columns).alias("node"),
        F.lit(None).cast("string").alias("digests"),
        F.lit(None).cast(PROOF).alias("proof"),
        F.lit(None).cast(given).alias("given"),
    )
    parents = inner.select("tree", "block", "label", F.lit(False).alias("is_message"), "digests")
    # What the blocks' tops were told comes before everything else in the block.
    messages = tops.select(
        "tree", F.col("at").alias("block"), F.lit(2**62).alias("label"), F.lit(True).alias("is_message"), "proof", "given"
    )
    rows = own.unionByName(parents, allowMissingColumns=True).unionByName(messages, allowMissingColumns=True)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # (minus a node's label, the digests beside it and beside its ancestors)
        queue: list[tuple[int, tuple]] = []
        told: tuple = ()
        told_given: pa.Array | None = None
        for batch in batches:
            labels, messages = batch["label"].to_pylist(), batch["is_message"].to_pylist()
            found: list[int] = []
            proofs: list[tuple] = []
            gifts: list[pa.Array] = []
            for i, label in enumerate(labels):
                if messages[i]:
                    told = tuple((p["before"], p["after"]) for p in batch["proof"][i].as_py())
                    told_given, queue = batch["given"].slice(i, 1), []
                    continue
                beside = heappop(queue)[1] if queue else told
                end, level = divmod(label, BLOCK_LEVELS + 1)
                if not level:
                    found.append(i)
                    proofs.append(beside)
                    gifts.append(told_given)
                    if len(found) == PROOFS_AT_ONCE:
                        yield _proven(batch, found, proofs, gifts)
                        found, proofs, gifts = [], [], []
                    continue
                digests = batch["digests"][i].as_py()
                width = RUN ** (level - 1)
                begin = end - width * RUN
                for k in range(len(digests) // DIGEST_CHARS):
                    cut = k * DIGEST_CHARS
                    pair = digests[:cut], digests[cut + DIGEST_CHARS :]
                    child = _label(level - 1, begin + (k + 1) * width)
                    heappush(queue, (-child, (pair, *beside)))
            if found:
                yield _proven(batch, found, proofs, gifts)

    schema = own.select("node", "given", "proof").schema
    return (
        rows.repartition("tree", "block")
        .sortWithinPartitions("tree", "block", F.desc("label"))
        .mapInArrow(sweep, schema)
    )


def _proven(batch: pa.RecordBatch, rows: list[int], proofs: list[tuple], given: list[pa.Array]) -> pa.RecordBatch:
    pairs = [pair for proof in proofs for pair in proof]
    sides = [pa.array([p[k] for p in pairs], pa.string()) for k in range(2)]
    offsets = pa.array(np.cumsum([0, *map(len, proofs)]), pa.int32())
    lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(sides, ["before", "after"]))
    columns = [batch["node"].take(pa.array(rows)), pa.concat_arrays(given), lists]
    return pa.RecordBatch.from_arrays(columns, ["node", "given", "proof"])


def _proven_below(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node, given, proof`` for all ``nodes`` (``tree, at, n, digest`` and more).

    ``above`` takes the last node of every tree, and adds what it and all nodes
    below it are ``given``, and the ``proof`` that goes on from it.
    """
    inner = climb(nodes).checkpoint()
    tops = inner.where(_is_top()).select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"), "digest"
    )
    tops = tops.union(nodes.where("n = 1").select("tree", "at", "n", "digest"))
    if (tops.agg(F.max("n")).first()[0] or 1) > 1:
        told = _proven_below(tops, above).select("node.tree", "node.at", "given", "proof")
    else:
        told = above(tops)
    return descend(nodes, inner, told)


def _below_root(subroots: DataFrame) -> DataFrame:
    """What the last node of every source's tree is told by the tree over all sources."""

    def root(top: DataFrame) -> DataFrame:
        none = F.array().cast(PROOF).alias("proof")
        return top.select("tree", "at", F.struct(F.col("digest").alias("root")).alias("given"), none)

    leaves = subroots.select(F.lit(None).cast("string").alias("tree"), F.col("tree").alias("source"), "digest")
    found = _proven_below(numbered(leaves, "tree", ["source"]).checkpoint(), root)
    given = F.struct(F.col("node.digest").alias("subroot"), "given.root").alias("given")
    return found.select(F.col("node.source").alias("tree"), F.lit(0).cast("long").alias("at"), given, "proof")


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof`` (replaced if there).

    ``leaves`` has ``source``, ``doc_id`` and ``leaf``, a digest in hexadecimal.
    Within a source they are ordered by ``doc_id``, null first; rows that
    repeat one are ordered by ``leaf``.  A null source is a source of its own.
    A proof has a pair of strings for each node on the way to the root: the
    digests before and after the one that is already known.
    """
    work_root(leaves.sparkSession)  # makes sure that there is a checkpoint folder
    kept = leaves.drop("subroot", "root", "proof")
    rows = kept.select(
        F.col("source").alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.struct("*").alias("row")
    )
    # Finding the ranges reads the rows once more, which should not hash the texts again.
    nodes = numbered(rows.checkpoint(), "tree", ["doc_id", "digest"]).drop("doc_id").checkpoint()
    found = _proven_below(nodes, _below_root)
    return found.select("node.row.*", "given.subroot", "given.root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a document's digest and proof lead to."""
    return F.aggregate(
        proof, leaf, lambda known, p: F.sha2(F.concat(p["before"], known, p["after"]), 256)
    )


def manifest(docs: DataFrame) -> DataFrame:
    """``doc_id, source, leaf, subroot, root, proof`` for every document."""
    leaf = leaf_digest(*[F.col(c) for c in LEAF_COLUMNS]).alias("leaf")
    return prove(docs.select("doc_id", "source", leaf))


def verify_received(docs: DataFrame) -> DataFrame:
    """Checks documents that came back from elsewhere against the manifest of ``docs``.

    ``docs`` has, beside its own columns, ``received``: a struct with the same
    columns as they came back.  ``folded_root`` is what a received document and
    its proof lead to; the document is ``verified`` if that is the root.
    """
    came = leaf_digest(*[F.col(f"received.{c}") for c in LEAF_COLUMNS]).alias("received_leaf")
    leaf = leaf_digest(*[F.col(c) for c in LEAF_COLUMNS]).alias("leaf")
    beside = F.array_join(F.transform("proof", lambda p: F.concat(p["before"], p["after"])), "")
    return (
        prove(docs.select("doc_id", "source", leaf, came))
        .select(
            "doc_id", "leaf", "subroot", "root",
            F.sha2(beside, 256).alias("proof_sha256"),
            folded(F.col("received_leaf"), F.col("proof")).alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
