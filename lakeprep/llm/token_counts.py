"""Token counts of texts under a byte-pair vocabulary, without producing ids.

A word's count is its number of bytes minus the merges that apply to it.  The
merges are found with a heap of adjacent pairs by rank and a linked list of
the symbols still standing; each word is merged once per worker.
"""

from __future__ import annotations

import heapq
import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.spans import pieces, spans
from lakeprep.llm.worker import Memo, kept, vocabulary_path

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
CACHED_WORDS = 700_000


def byte_of_symbol() -> dict[str, int]:
    """The printable stand-ins that vocabulary files use for bytes.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_merges(path: str) -> tuple[dict[bytes, int], list[str]]:
    """Rank of each merged byte string, and the special strings, of a vocabulary file."""
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)
    table = byte_of_symbol()
    ranks: dict[bytes, int] = {}
    for rank, merge in enumerate(vocabulary["model"]["merges"]):
        both = merge.replace(" ", "") if isinstance(merge, str) else "".join(merge)
        ranks.setdefault(bytes(table[c] for c in both), rank)
    return ranks, [t["content"] for t in vocabulary["added_tokens"]]


def merge_ends(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """End positions of the tokens of ``word`` after all merges, in order."""
    n = len(word)
    rank_of = ranks.get
    heap = [r << 32 | i for i in range(n - 1) if (r := rank_of(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    end = list(range(1, n + 1))  # symbol i covers word[i:end[i]]; 0 once merged away
    before = list(range(-1, n - 1))
    while heap:
        entry = heapq.heappop(heap)
        i = entry & 0xFFFFFFFF
        middle = end[i]
        if not middle or middle >= n:
            continue
        stop = end[middle]
        if rank_of(word[i:stop]) != entry >> 32:
            continue  # one of the two has changed since
        end[middle] = 0
        end[i] = stop
        if stop < n:
            before[stop] = i
            if (r := rank_of(word[i : end[stop]])) is not None:
                heapq.heappush(heap, r << 32 | i)
        if (left := before[i]) >= 0 and (r := rank_of(word[left:stop])) is not None:
            heapq.heappush(heap, r << 32 | left)
    return [e for e in end if e]


class TokenCounter:
    """Counts the tokens of texts; special strings inside a text count as one each."""

    def __init__(self, path: str):
        ranks, self.special = read_merges(path)
        self.word = Memo(lambda w: len(merge_ends(w.encode(), ranks)), CACHED_WORDS)
        self.span = Memo(self._of_span, CACHED_WORDS)
        self.after_space = Memo(lambda s: self._of_span(" " + s), CACHED_WORDS)

    def _of_span(self, span: str) -> int:
        return sum(map(self.word.__getitem__, pieces(span)))

    def count(self, text: str) -> int:
        for special in self.special:
            if special in text:
                parts = text.split(special)
                return len(parts) - 1 + sum(map(self.count, parts))
        first, rest, spaced = spans(text)
        seen = self.after_space if spaced else self.word
        return self._of_span(first) + sum(map(seen.__getitem__, rest))


def token_count(text: F.Column, vocabulary: str | None = None) -> F.Column:
    """Number of tokens of ``text`` (null: 0) under the vocabulary file."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        path = vocabulary or vocabulary_path(VOCABULARY)
        counter = kept(("token counter", path), lambda: TokenCounter(path))
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return count(text)


def count_tokens(
    docs: DataFrame, vocabulary: str | None = None, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` for every text.

    A null or empty text has 0 bytes and 0 tokens.  Rows stay as they are,
    repeated ones included; columns that already have those names are replaced.
    """
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(F.coalesce("text", F.lit(""))).cast("long"),
            "n_tokens": token_count(F.col("text"), vocabulary),
        }
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return count_tokens(docs.select("doc_id", "text")).drop("text")
