"""Conversations as token ids for training, with a mask over what to learn.

Each turn becomes ``<|turn|>role\\ntext<|end|>\\n``.  Markers are reserved ids
that no text can produce, because role and text are encoded on their own and
the markers are spliced in between.  Control strings inside a text are also
escaped, so that the output stays unambiguous when it is written out as text.

A conversation has no bound on its length, so its output is one row per turn,
with the turn's position in the conversation, and reading it back is a stream.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.llm.byte_pairs import read_ranks
from lakeprep.llm.spans import SPLIT_PATTERN
from lakeprep.llm.worker import kept, vocabulary_path

VOCABULARY = "byte_bpe_50k.tiktoken"
TURN, END = "<|turn|>", "<|end|>"
# Strings that chat templates give a meaning to; in a text they get a backslash
# after their first character.
CONTROL_STRINGS = [TURN, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
LEARNED_ROLE = "assistant"

_ESCAPE = re.compile("|".join(rf"({re.escape(c[0])}\\*)({re.escape(c[1:])})" for c in CONTROL_STRINGS))
_UNESCAPE = re.compile(
    "|".join(rf"({re.escape(c[0])}\\*)\\({re.escape(c[1:])})" for c in CONTROL_STRINGS)
)


def escape(text: str) -> str:
    """``text`` with one backslash more inside every (escaped or plain) control string."""
    return _ESCAPE.sub(lambda m: "\\".join(g for g in m.groups() if g is not None), text)


def unescape(text: str) -> str:
    """Undoes :func:`escape`."""
    return _UNESCAPE.sub(lambda m: "".join(g for g in m.groups() if g is not None), text)


class ChatCoder:
    """The vocabulary with two reserved ids after its last one."""

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.turn, self.end = max(ranks.values()) + 1, max(ranks.values()) + 2
        self.plain = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={TURN: self.turn, END: self.end},
        )
        self.line_end = self.plain.encode_ordinary("\n")

    def segments(self, role: str, text: str) -> list[list[int]]:
        """Ids of the turn's head, its text and its tail, encoded separately."""
        head = self.plain.encode_ordinary(escape(role)) + self.line_end
        body = self.plain.encode_ordinary(escape(text))
        return [[self.turn, *head], body, [self.end, *self.line_end]]

    def text(self, ids: list[int]) -> str:
        """What the ids stand for, markers written out."""
        return self.plain.decode(ids)


def _coder(vocabulary: str | None) -> ChatCoder:
    path = vocabulary or vocabulary_path(VOCABULARY)
    return kept(("chat", path), lambda: ChatCoder(path))


def format_turns(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per turn: ``conv_id``, ``position``, ``start``, ``ids``, ``learn_from``, ``learn_to``.

    ``position`` counts a conversation's turns from 0 and ``start`` its tokens.
    The tokens to learn are ``ids[learn_from:learn_to]`` (none unless the role
    is assistant); ``start`` and both bounds are prefix sums of segment lengths.
    Turns with one number are ordered by role and text.  Null roles and texts
    are empty; rows without a ``conv_id`` form one conversation.
    """

    @F.arrow_udf("struct<head:array<int>,body:array<int>,tail:array<int>>")
    def encode(roles: pa.Array, texts: pa.Array) -> pa.Array:
        coder = _coder(vocabulary)
        rows = [coder.segments(r.as_py(), t.as_py()) for r, t in zip(roles, texts)]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.list_(pa.int32())) for c in columns], ["head", "body", "tail"]
        )

    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    parts = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn("s", encode("role", "text"))
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    learned = F.col("role") == LEARNED_ROLE
    return parts.withColumn("ids", F.concat("s.head", "s.body", "s.tail")).select(
        "conv_id",
        (F.row_number().over(in_order) - 1).alias("position"),
        F.coalesce(F.sum(F.size("ids").cast("long")).over(before), F.lit(0)).alias("start"),
        "ids",
        F.size("s.head").alias("learn_from"),
        F.when(learned, F.size("s.head") + F.size("s.body"))
        .otherwise(F.size("s.head"))
        .alias("learn_to"),
    )


DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
    "loss_sha256 string, formatted_chars long"
)


class _Conversation:
    """Running digests of a conversation that is read turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.chars = 0
        self.said, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, coder: ChatCoder, ids: list[int], learn_from: int, learn_to: int) -> None:
        written = coder.text(ids)
        role, text = written.removeprefix(TURN).removesuffix(END + "\n").split("\n", 1)
        learned = unescape(coder.text(ids[learn_from:learn_to]))
        self.said.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        self.learned.update(learned.encode())
        self.turns += 1
        self.loss_chars += len(learned)
        self.chars += len(written)

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id,
            "n_turns": self.turns,
            "turns_sha256": self.said.hexdigest(),
            "loss_chars": self.loss_chars,
            "loss_sha256": self.learned.hexdigest(),
            "formatted_chars": self.chars,
        }


def read_back(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Digests of each conversation, recovered from its ids and learning bounds.

    The digests run over a conversation's turns in order, so these are streamed
    in order; only the running state of one conversation is held.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, current = _coder(vocabulary), None
        schema = pa.schema(
            [
                (name, pa.string() if kind == "string" else pa.int64())
                for name, kind in (column.split() for column in DIGEST_SCHEMA.split(", "))
            ]
        )
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or current.conv_id != row["conv_id"]:
                    if current:
                        done.append(current.row())
                    current = _Conversation(row["conv_id"])
                current.add(coder, row["ids"], row["learn_from"], row["learn_to"])
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    return (
        formatted.select("conv_id", "position", "ids", "learn_from", "learn_to")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(digest, DIGEST_SCHEMA)
    )
