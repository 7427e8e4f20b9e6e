"""Removes passages that already occurred earlier in the corpus.

A passage of 20 words or more that occurs twice is found without hashing every
window: short anchors are hashed only at positions that belong, modulo a
period, to a difference cover.  Whatever the two places, some shift brings both
onto the cover, so the two occurrences share an anchor.  Only windows around
shared anchors are then compared in full.

Documents are ordered by ``doc_id``.  Rows with the same ``doc_id``, and rows
without one, lose nothing to each other.  Windows are compared by 64-bit hashes.

Hashes travel with the ``doc_id`` alone.  The texts are shuffled once, by
``doc_id``, and both times that they meet hashes they are read from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm import quality
from lakeprep.llm.runs import in_runs
from lakeprep.llm.word_windows import window_hashes, word_hashes, words_of
from lakeprep.llm.worker import forget

WINDOW_WORDS = 20
# Every difference modulo 13 is the difference of two of these.
COVER, PERIOD = (0, 1, 3, 9), 13
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1
# Documents whose hashes a worker holds together.
DOCUMENTS_AT_ONCE = 500

def anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions on the cover, and the hashes of the anchors that begin there."""
    found = window_hashes(hashes, ANCHOR_WORDS)
    at = np.flatnonzero(np.isin(np.arange(len(found)) % PERIOD, COVER))
    return at, found[at]


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _hash_rows(docs: DataFrame, make, columns: list[str], name: str) -> DataFrame:
    """A row with the ``doc_id`` for each hash that ``make`` gives for a document's ``columns``."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in batches:
            for begin in range(0, len(batch), DOCUMENTS_AT_ONCE):
                part = batch.slice(begin, DOCUMENTS_AT_ONCE)
                numbered = part["doc_id"].is_valid().to_pylist()
                rows = zip(numbered, *[part[c] for c in columns])
                none = np.zeros(0, np.uint64)
                found = [make(*row) if has_id else none for has_id, *row in rows]
                owners = np.repeat(np.arange(len(found)), [len(f) for f in found])
                values = _signed(np.concatenate([*found, none]))
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(owners)), values], ["doc_id", name])

    return docs.mapInArrow(expand, f"doc_id long, {name} long")


def _anchor_set(text: pa.Scalar) -> np.ndarray:
    """Distinct anchors of a text; what it repeats itself is found when cutting."""
    return np.unique(anchors(word_hashes(words_of(text.as_py())))[1])


def _windows_at_anchors(text: pa.Scalar, own: pa.Scalar) -> np.ndarray:
    """Distinct hashes of the windows that hold one of the given anchors, if there are any."""
    if not own.is_valid:
        return np.zeros(0, np.uint64)
    hashes = word_hashes(words_of(text.as_py()))
    shared = own.values.to_numpy().view(np.uint64)
    at, found = anchors(hashes)
    windows = window_hashes(hashes, WINDOW_WORDS)
    near = np.zeros(len(hashes) + 1, bool)
    for back in range(PERIOD):
        starts = at[np.isin(found, shared)] - back
        near[starts[starts >= 0]] = True
    return np.unique(windows[near[: len(windows)]])


def _without(text: str, seen: np.ndarray) -> tuple[str, int, int]:
    """The text without repeated passages, its number of words and how many went.

    Words that stay keep the white space after them.
    """
    words = words_of(text)
    windows = window_hashes(word_hashes(words), WINDOW_WORDS)
    repeated = np.ones(len(windows), bool)
    repeated[np.unique(windows, return_index=True)[1]] = False  # first in this text
    repeated |= np.isin(windows, seen)
    if not repeated.any():
        return text, len(words), 0
    edges = np.zeros(len(words) + 1, int)
    np.add.at(edges, np.flatnonzero(repeated), 1)
    np.add.at(edges, np.flatnonzero(repeated) + WINDOW_WORDS, -1)
    gone = np.cumsum(edges)[:-1] > 0
    raw, out, at = text.encode(), [], 0
    starts = []
    for word in words:
        at = raw.index(word, at)
        starts.append(at)
        at += len(word)
    for i in np.flatnonzero(~gone):
        out.append(raw[starts[i] : starts[i + 1] if i + 1 < len(words) else len(raw)])
    return b"".join(out).decode(), len(words), int(gone.sum())


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the words that lie in a 20-word window seen earlier.

    ``text`` loses these words; ``n_words`` and ``n_removed`` are added (and
    replaced if there).  A null text stays null, with no words.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_words", "n_removed")]
    # One struct, so that the columns' names can't clash with those added here.
    rest = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.lit(None).cast("int")
    keyed = docs.select("doc_id", "text", rest.alias("rest"))
    shared = (
        in_runs(_hash_rows(docs.select("doc_id", "text"), _anchor_set, ["text"], "anchor"), "anchor", "doc_id")
        .groupBy("doc_id")
        .agg(F.collect_set("anchor").alias("hashes"))
    )
    # Both joins feed a step that takes every column of every row, so that they
    # share one shuffle of the texts whatever columns are read later.
    near = keyed.join(shared, "doc_id", "left")
    seen = (
        in_runs(_hash_rows(near, _windows_at_anchors, ["text", "hashes"], "window"), "window", "doc_id")
        .where("doc_id > first")
        .groupBy("doc_id")
        .agg(F.collect_set("window").alias("hashes"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        none = np.zeros(0, np.uint64)
        for batch in batches:
            for begin in range(0, len(batch), DOCUMENTS_AT_ONCE):
                part = batch.slice(begin, DOCUMENTS_AT_ONCE)
                rows = []
                for text, own in zip(part["text"], part["hashes"]):
                    known = own.values.to_numpy().view(np.uint64) if own.is_valid else none
                    rows.append(_without(text.as_py(), known) if text.is_valid else (None, 0, 0))
                left, n_words, n_removed = zip(*rows)
                columns = {
                    "doc_id": part["doc_id"],
                    "rest": part["rest"],
                    "text": pa.array(left, pa.string()),
                    "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(n_removed, pa.int64()),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = keyed.select("doc_id", "rest", "text").schema.add("n_words", "long").add("n_removed", "long")
    cut_texts = keyed.join(seen, "doc_id", "left").mapInArrow(cut, schema)
    return cut_texts.select("doc_id", *(["rest.*"] if others else []), "text", "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How many words every document loses to earlier passages, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    kept_words = F.array_join(quality.words_of(F.col("text")), " ")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; emptied documents go.

    ``n_chars`` follows the text where there is such a column.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    cut = remove_repeats(docs.select("doc_id", "text", F.struct(F.lit(0), *others).alias("_row")))
    left = cut.where((F.col("n_removed") == 0) | (F.btrim("text") != ""))
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return left.select(*[new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])
