"""Byte-pair encoding and decoding of whole texts, many words at a time.

New words of a batch are grouped by length and padded into matrices.  In each
round every row merges its leftmost pair of lowest rank; as each row then has
one symbol less, dropping the merged-away cells leaves a narrower matrix.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.hash_table import HashTable
from lakeprep.llm.portions import portions
from lakeprep.llm.spans import pieces, spans
from lakeprep.llm.token_counts import merge_ends
from lakeprep.llm.worker import kept, vocabulary_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
CACHED_SPANS = 800_000
LONGEST_ROW = 256
NO_PAIR = np.int32(2**31 - 1)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, which are also their merge ranks."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class PairTable:
    """From two adjacent symbols to the token they form."""

    def __init__(self, ranks: dict[bytes, int]):
        found = {
            ranks[t[:i]] << 32 | ranks[t[i:]]: rank
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        }
        keys = np.fromiter(found.keys(), np.int64, len(found))
        self.table = HashTable(keys, np.fromiter(found.values(), np.int32, len(found)), NO_PAIR)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NO_PAIR`` where it can't merge or a side is padding (-1)."""
        keys = left.astype(np.int64) << 32 | right
        keys[(left < 0) | (right < 0)] = -2
        return self.table.get(keys)


def merge_matrix(symbols: np.ndarray, table: PairTable) -> list[np.ndarray]:
    """Token ids of each row of ``symbols``: byte ids, padded with at least one -1."""
    rows, width = symbols.shape
    out: list[np.ndarray] = [None] * rows
    index = np.arange(rows)
    rank = table.rank(symbols[:, :-1].ravel(), symbols[:, 1:].ravel()).reshape(rows, width - 1)
    while len(index):
        at = rank.argmin(1)
        best = rank[np.arange(len(index)), at]
        done = best == NO_PAIR
        for i, row in zip(index[done], symbols[done]):
            out[i] = row[row >= 0]
        index, symbols, rank, at, best = (x[~done] for x in (index, symbols, rank, at, best))
        if not len(index):
            break
        each = np.arange(len(index))
        symbols[each, at] = best
        kept_cells = np.ones(symbols.shape, bool)
        kept_cells[each, at + 1] = False
        symbols = symbols[kept_cells].reshape(len(index), -1)
        rank = rank[kept_cells[:, 1:]].reshape(len(index), -1)
        # The pair at ``at`` went with the cell after it; its place now holds the next pair.
        after = at < rank.shape[1]
        rank[each[after], at[after]] = table.rank(best[after], symbols[each[after], at[after] + 1])
        left = at > 0
        rank[each[left], at[left] - 1] = table.rank(symbols[each[left], at[left] - 1], best[left])
    return out


class BytePairs:
    """Encodes texts to int32 ids and back."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.table = PairTable(self.ranks)
        self.token = {rank: token for token, rank in self.ranks.items()}
        self.byte_id = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.plain: dict[str, bytes] = {}
        self.after_space: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word, as int32 bytes."""
        found: dict[str, bytes] = {}
        groups: dict[int, list[tuple[str, bytes]]] = {}
        for word in words:
            raw = word.encode()
            if len(raw) > LONGEST_ROW:  # a row's rounds grow with its length; these are rare
                start, ids = 0, []
                for end in merge_ends(raw, self.ranks):
                    ids.append(self.ranks[raw[start:end]])
                    start = end
                found[word] = np.array(ids, np.int32).tobytes()
            else:
                groups.setdefault((len(raw) + 3) // 4 * 4, []).append((word, raw))
        for width, group in groups.items():
            joined = b"".join(raw.ljust(width + 1, b"\0") for _, raw in group)
            symbols = self.byte_id[np.frombuffer(joined, np.uint8)].reshape(-1, width + 1)
            lengths = np.array([len(raw) for _, raw in group])
            symbols[np.arange(width + 1) >= lengths[:, None]] = -1
            for (word, _), ids in zip(group, merge_matrix(symbols, self.table)):
                found[word] = ids.astype(np.int32).tobytes()
        return found

    def _learn(self, seen: dict[str, bytes], wanted: set[str], before: str) -> None:
        """Encodes what ``seen`` lacks of ``wanted``, each with ``before`` in front."""
        if len(seen) + len(wanted) > CACHED_SPANS:
            seen.clear()
        new = {s: pieces(before + s) for s in wanted.difference(seen)}
        words = self.encode_words(list({p for parts in new.values() for p in parts}))
        for span, parts in new.items():
            seen[span] = b"".join([words[p] for p in parts])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as int32 bytes."""
        cut = [spans(t) for t in texts]
        plain = {first for first, _, _ in cut}
        after_space: set[str] = set()
        for _, rest, spaced in cut:
            (after_space if spaced else plain).update(rest)
        self._learn(self.plain, plain, "")
        self._learn(self.after_space, after_space, " ")
        return [
            self.plain[first]
            + b"".join(map((self.after_space if spaced else self.plain).__getitem__, rest))
            for first, rest, spaced in cut
        ]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


def _coder(vocabulary: str | None) -> BytePairs:
    path = vocabulary or vocabulary_path(VOCABULARY)
    return kept(("byte pairs", path), lambda: BytePairs(path))


def _encoded(texts: pa.Array, coder: BytePairs) -> pa.ListArray:
    ids = [i for part in portions(texts) for i in coder.encode(part)]
    offsets = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def _decoded(arrays: pa.ListArray, coder: BytePairs) -> pa.Array:
    offsets, ids = arrays.offsets.to_numpy(), arrays.values.to_numpy()
    out = [coder.decode(ids[start:end].tolist()) for start, end in zip(offsets[:-1], offsets[1:])]
    return pa.array(out, pa.binary(), mask=arrays.is_null().to_numpy(zero_copy_only=False))


def encode_text(text: F.Column, vocabulary: str | None = None) -> F.Column:
    """Token ids of ``text`` (null: none) as an array of ints."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(texts, _coder(vocabulary))

    return encode(text)


def round_trip(text: F.Column, vocabulary: str | None = None) -> F.Column:
    """``ids`` of ``text`` (null: none) and the ``bytes`` that they decode to, as a struct.

    Spark would encode twice if the ids were one column and decoded by another.
    """

    @F.arrow_udf("struct<ids:array<int>,bytes:binary>")
    def both(texts: pa.Array) -> pa.Array:
        coder = _coder(vocabulary)
        ids = _encoded(texts, coder)
        return pa.StructArray.from_arrays([ids, _decoded(ids, coder)], ["ids", "bytes"])

    return both(text)


def decode_ids(ids: F.Column, vocabulary: str | None = None) -> F.Column:
    """The bytes that an array of token ids stands for (null stays null)."""

    @F.arrow_udf("binary")
    def decode(arrays: pa.Array) -> pa.Array:
        return _decoded(arrays, _coder(vocabulary))

    return decode(ids)


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each text in ``ids``; a null text has none.

    Rows stay as they are, repeated ones included; a column already called
    ``ids`` is replaced.
    """
    return docs.withColumn("ids", encode_text(F.col("text"), vocabulary))


def document_encoding_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of what they decode to."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return encoding_digests(docs)


def encoding_digests(docs: DataFrame) -> DataFrame:
    """``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` by ``doc_id``; a null text counts as empty."""
    return docs.select("doc_id", round_trip(F.col("text")).alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", ","), 256).alias("ids_sha256"),
        F.sha2("coded.bytes", 256).alias("decoded_sha256"),
    )
