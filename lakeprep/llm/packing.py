"""Packs tokenized documents into training sequences of a fixed length.

Which lengths share a sequence is decided on the histogram of lengths alone,
so that part is as small for a billion documents as for a thousand.  Patterns
of a few lengths that fill a sequence exactly are enumerated, and non-negative
least squares finds how often to repeat each.  Rounding leaves some documents
over; those are packed by best fit, longest first.
"""

from __future__ import annotations

import bisect
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeprep.llm.portions import portions
from lakeprep.llm.worker import borrowed, forget, vocabulary_path
from lakeprep.workspace import work_root

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
DOCUMENT_END = 1
WORD_END = "</w>"
CACHED_WORDS = 1_200_000
# Characters that a worker encodes together.
CHARS_AT_ONCE = 1_000_000
PARTS_AT_ONCE = 50

# Patterns hold one length of each kind that occurs, one or two typical
# lengths, and the length that fills the rest.
TYPICAL_FOR_THREE, TYPICAL_FOR_FOUR = 12, 5
FIT_ROUNDS = 200
# A length's documents are numbered in this many separate parts.
PARTS = 64

# Letters and then ASCII punctuation, which the vocabulary treats as two parts.
# Lower case depends on what follows a Σ, and leaves a mark after the letter of an İ.
_PLAIN_WORD = re.compile(r"([^\W\d_Σİ]+)([!-&(-/:-@\[-`{-~]*)")


class WordCoder:
    """Ids of texts under a vocabulary that ignores white space and case.

    Such a vocabulary treats what stands between spaces separately, so each
    word is encoded once.  New words are encoded together: each ends in a token
    that marks the end of a word.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends_word[i] = token.endswith(WORD_END)
        self.words: dict[str, bytes] = {"": b""}  # and parts of words, which are words too

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        ids = self._encode(" ".join(parts))
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(parts):  # one of them is several words to the vocabulary
            return [self._encode(p).tobytes() for p in parts]
        raw, edges = ids.tobytes(), [0, *(4 * ends).tolist()]
        return [raw[start:end] for start, end in zip(edges, edges[1:])]

    def _learn(self, words: set[str]) -> None:
        new_words = words.difference(self.words)
        if len(self.words) + len(new_words) > CACHED_WORDS:
            self.words, new_words = {"": b""}, words
        plain = {}
        for word in new_words:
            if found := _PLAIN_WORD.fullmatch(word):
                plain[word] = found[1].lower(), found[2]
            else:
                self.words[word] = self._encode(word).tobytes()
        new = list({p for both in plain.values() for p in both}.difference(self.words))
        for start in range(0, len(new), PARTS_AT_ONCE):
            own = new[start : start + PARTS_AT_ONCE]
            self.words.update(zip(own, self._encode_parts(own)))
        for word, (letters, marks) in plain.items():
            self.words[word] = self.words[letters] + self.words[marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        cut = [t.replace("\n", " ").split(" ") for t in texts]
        self._learn(set().union(*cut))
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]


PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None
) -> DataFrame:
    """Each document's token ids and an end mark, cut into pieces of ``capacity`` at most.

    Returns where each piece starts in its document, its length and a checksum
    of its ids.  A null or empty text is just the end mark.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = vocabulary or vocabulary_path(VOCABULARY)
        forget(but=("words", path))
        with borrowed(("words", path), lambda: WordCoder(path)) as coder:
            end = np.array([DOCUMENT_END], "<u4").tobytes()
            for batch in batches:
                rows: list[tuple] = []
                encoded = (ids for part in portions(batch["text"], CHARS_AT_ONCE) for ids in coder.encode(part))
                for doc_id, own_ids in zip(batch["doc_id"].to_pylist(), encoded):
                    ids = own_ids + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
                columns = list(zip(*rows)) if rows else [()] * 5
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], names
                )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def length_patterns(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Rows of up to four lengths (0: none) that add up to ``capacity`` exactly."""
    lengths = np.flatnonzero(counts)
    share = np.cumsum(counts[lengths]) / counts.sum()

    def typical(n: int) -> np.ndarray:
        return np.unique(lengths[np.searchsorted(share, (np.arange(n) + 0.5) / n)])

    none = np.zeros(1, int)
    three, four = typical(TYPICAL_FOR_THREE), typical(TYPICAL_FOR_FOUR)
    grids = [(lengths, none, none), (lengths, three, none), (lengths, four, four)]
    firsts = np.concatenate([np.stack(np.meshgrid(*g), -1).reshape(-1, 3) for g in grids])
    rest = capacity - firsts.sum(1)
    fits = (rest > 0) & (counts[np.clip(rest, 0, capacity)] > 0)
    return np.unique(np.sort(np.column_stack([firsts, rest])[fits], 1), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeats of each pattern, not negative, whose documents come closest to ``counts``.

    Least squares by multiplicative updates, which keep every value positive.
    """
    width = patterns.shape[1]

    def used(repeats: np.ndarray) -> np.ndarray:
        out = np.bincount(patterns.ravel(), np.repeat(repeats, width), len(counts))
        out[0] = 0
        return out

    wanted = counts[patterns].sum(1).astype(float)
    repeats = np.full(len(patterns), counts.sum() / max(1, 3 * len(patterns)))
    for _ in range(FIT_ROUNDS):
        repeats *= wanted / np.maximum(used(repeats)[patterns].sum(1), 1e-9)
    return repeats


class PackingPlan:
    """Sequences by the lengths that they hold, for a histogram of lengths.

    ``groups`` holds ``(number of sequences, {length: how many in each})``.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.groups: list[tuple[int, dict[int, int]]] = []
        left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            left[length] = n
        if left[capacity]:
            self.groups.append((int(left[capacity]), {capacity: 1}))
            left[capacity] = 0
        if left.any():
            self._repeat_patterns(left)
            self._best_fit(left)

    def _repeat_patterns(self, left: np.ndarray) -> None:
        patterns = length_patterns(left, self.capacity)
        if not len(patterns):
            return
        repeats = np.rint(fit_repeats(patterns, left)).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            if not repeats[i]:
                break
            lengths, each = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            n = int(min(repeats[i], (left[lengths] // each).min()))
            if n:
                left[lengths] -= n * each
                self.groups.append((n, dict(zip(lengths.tolist(), each.tolist()))))

    def _best_fit(self, left: np.ndarray) -> None:
        """Puts each length where it leaves least room, many equal sequences at a time."""
        rooms: list[int] = []  # sorted; every room with open sequences
        open_: dict[int, list[tuple[int, dict[int, int]]]] = {}

        def put(room: int, n: int, held: dict[int, int]) -> None:
            if room == 0:
                self.groups.append((n, held))
                return
            if room not in open_:
                bisect.insort(rooms, room)
            open_.setdefault(room, []).append((n, held))

        for length in np.flatnonzero(left)[::-1].tolist():
            todo = int(left[length])
            while todo:
                at = bisect.bisect_left(rooms, length)
                if at == len(rooms):
                    room, n, held = self.capacity, -(-todo // (self.capacity // length)), {}
                else:
                    room = rooms[at]
                    n, held = open_[room].pop()
                    if not open_[room]:
                        del open_[room], rooms[at]
                each = max(1, min(room // length, todo // n))
                filled = min(n, todo // each)
                together = held | {length: held.get(length, 0) + each}
                put(room - each * length, filled, together)
                if n > filled and held:
                    put(room, n - filled, held)
                todo -= filled * each
        for room, groups in open_.items():
            self.groups += groups

    def slots(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where the documents of a length go, by their number among that length:
        length, first number, first sequence, and how many go into each sequence."""
        next_number: dict[int, int] = {}
        rows, sequence = [], 0
        for n, held in self.groups:
            for length, each in held.items():
                first = next_number.get(length, 0)
                rows.append((length, first, sequence, each))
                next_number[length] = first + n * each
            sequence += n
        found = np.array(sorted(rows), np.int64).reshape(-1, 4)
        return tuple(found.T)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in the packed sequences.

    Needs ``doc_id``, ``piece``, ``length`` (1 to ``capacity``) and ``ids_crc32``
    and reads ``pieces`` several times, so pass a stored table.  A sequence's
    pieces stand next to each other from offset 0.  Equal rows are separate
    documents.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(PARTS)).cast("int")
    parted = pieces.withColumn("_part", part)
    sizes = parted.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    counted = sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()  # a row per length
    plan = PackingPlan({r["length"]: r["n"] for r in counted}, capacity)
    length_of, first_of, sequence_of, each_of = plan.slots()

    @F.arrow_udf("bigint")
    def sequence(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        shift = np.int64(2**48)
        number = numbers.to_numpy(zero_copy_only=False)
        wanted = lengths.to_numpy(zero_copy_only=False) * shift + number
        at = np.searchsorted(length_of * shift + first_of, wanted, "right") - 1
        return pa.array(sequence_of[at] + (number - first_of[at]) // each_of[at])

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(
        "length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_begin")
    )
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (
        parted.withColumn("_rank", F.row_number().over(within) - 1)
        .join(begins, ["length", "_part"])
        .withColumn("sequence_id", sequence("length", F.col("_begin") + F.col("_rank")))
    )
    before = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("length"), "_part", "_rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    return numbered.select(*pieces.columns, "sequence_id", offset)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenizes ``docs`` and places every piece in a sequence."""
    work_root(docs.sparkSession)  # makes sure that there is a checkpoint folder
    return pack(token_pieces(docs).checkpoint())


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables}/documents.parquet"))
