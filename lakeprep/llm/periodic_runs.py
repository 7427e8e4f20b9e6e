"""Finds where a text says the same few words over and over, and says them once.

A run is a longest stretch of at least six words in which the same ``period``
words repeat at least four times; the last repetition may be cut short.

The suffixes of a text that begin with the same words form classes: the more
words they must share, the smaller the classes.  Runs are found by building
these classes from the longest shared beginnings down:

1. Suffixes are sorted, and for each neighbouring pair the number of words
   that they share is counted.
2. The pairs are taken in descending order of that number, and each unites the
   classes of its two suffixes.  A class keeps its positions in order.
3. Where uniting makes two positions neighbours, the text repeats after their
   distance for as many words as they share.  If that is long enough and can't
   be extended to the left, it is a run.

Only positions whose first few words occur again in the same text take part;
others can't begin or continue a run.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.llm.portions import portions
from lakeprep.llm.word_windows import window_hashes, words_of

LEAST_WORDS = 6
LEAST_REPETITIONS = 4
# Words that a run's first two repetitions share with each other, at the least.
SHARED_WORDS = min(
    max(LEAST_WORDS, LEAST_REPETITIONS * period) - period for period in range(1, LEAST_WORDS + 1)
)

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_WORD_AND_SPACE = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


def repeated_positions(ids: np.ndarray) -> np.ndarray:
    """Positions whose next ``SHARED_WORDS`` words also occur elsewhere."""
    hashes = window_hashes(ids.astype(np.uint64), SHARED_WORDS)
    ordered = np.sort(hashes)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(0, np.int64)
    at = np.searchsorted(again, hashes)
    return np.flatnonzero(again[np.minimum(at, len(again) - 1)] == hashes)


def sorted_suffixes(ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The suffixes that begin at ``positions`` in order; ``ids`` ends with words of its own.

    Suffixes are ranked by their first words, and then by twice as many in each
    step, until no two are equal.  What follows a shared beginning is ranked too.
    """
    some = np.union1d(positions, positions + SHARED_WORDS)
    some = some[some + SHARED_WORDS <= len(ids)]
    columns = [ids[some + k] for k in range(SHARED_WORDS)]
    order = np.lexsort(columns[::-1])
    some = some[order]
    new = np.ones(len(some), bool)
    new[1:] = np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0)
    rank = np.full(len(ids) + 1, -1, np.int64)
    size = SHARED_WORDS
    begin = np.maximum.accumulate(np.where(new, np.arange(len(some)), 0))
    rank[some] = begin
    while not new.all():
        # Places in the order that belong to a class of several suffixes.
        open_ = np.flatnonzero(~new | ~np.append(new[1:], True))
        held = some[open_]
        after = rank[np.minimum(held + size, len(ids))]
        turn = np.lexsort((after, begin[open_]))
        some[open_] = held[turn]
        after = after[turn]
        new[open_[1:]] |= after[1:] != after[:-1]
        begin = np.maximum.accumulate(np.where(new, np.arange(len(some)), 0))
        rank[some[open_]] = begin[open_]
        size *= 2
    return some[np.isin(some, positions, assume_unique=True)]


def shared_beginnings(ids: list[int], suffixes: list[int]) -> list[int]:
    """How many words each suffix shares with the one before it in ``suffixes`` (first: 0)."""
    before = dict(zip(suffixes[1:], suffixes))
    shared: dict[int, int] = {}
    same, last = 0, -2
    for at in sorted(suffixes):
        # One word further on at most one word less is shared, if the suffix that
        # shares it takes part as well.
        same = same - 1 if at == last + 1 and same > SHARED_WORDS else 0
        last = at
        other = before.get(at)
        if other is None:
            same = 0
        else:
            while ids[at + same] == ids[other + same]:
                same += 1
        shared[at] = same
    return [shared[at] for at in suffixes]


def runs_of(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and then period.

    ``ids`` are the numbers of the words.  The last one occurs nowhere else.
    """
    suffixes = sorted_suffixes(ids, repeated_positions(ids)).tolist()
    words = ids.tolist()
    shared = shared_beginnings(words, suffixes)
    found = []
    members: dict[int, list[int]] = {}  # the class of each position, its positions in order

    def check(left: int, right: int, same: int) -> None:
        period = right - left
        length = same + period
        if length >= max(LEAST_WORDS, LEAST_REPETITIONS * period) and words[left - 1] != words[right - 1]:
            found.append((left, length, period))

    for place in np.argsort(-np.array(shared, np.int64), kind="stable").tolist():
        same = shared[place]
        if same < SHARED_WORDS:
            break
        a, b = suffixes[place - 1], suffixes[place]
        small, large = members.get(a) or [a], members.get(b) or [b]
        if len(small) > len(large):
            small, large = large, small
        before = -1
        for k, at in enumerate(small):
            members[at] = large
            to = bisect_left(large, at)
            if to and large[to - 1] != before:
                check(large[to - 1], at, same)
            if to < len(large) and (k + 1 == len(small) or small[k + 1] > large[to]):
                check(at, large[to], same)
            large.insert(to, at)
            before = at
        members[a] = members[b] = large
    return sorted(found, key=lambda run: (run[0], run[2]))


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words."""
    number = count()
    # Every text numbers its words anew, so nothing is shared between texts.
    ids = [
        np.fromiter(map(defaultdict(number.__next__).__getitem__, words), np.int64, len(words))
        for words in texts
    ]
    begins = np.cumsum([0, *map(len, ids)])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    end = np.array([next(number) for _ in range(SHARED_WORDS)])
    runs = runs_of(np.concatenate([*ids, end]))
    owners = np.searchsorted(begins, [start for start, _, _ in runs], "right") - 1
    for text, (start, length, period) in zip(owners.tolist(), runs):
        found[text].append((start - int(begins[text]), length, period))
    return found


def without_repetitions(text: str, runs: list[tuple[int, int, int]]) -> str:
    """``text`` without the words of each run that come after its first repetition.

    Words that stay keep the white space after them.
    """
    raw = text.encode()
    words = _WORD_AND_SPACE.findall(raw)
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    stays = np.cumsum(edges)[:-1] == 0
    lead = raw[: len(raw) - sum(map(len, words))]
    return (lead + b"".join(words[i] for i in np.flatnonzero(stays).tolist())).decode()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with every run in ``text`` reduced to its first repetition.

    ``runs`` is added (and replaced if there): start, length and period in words
    of the original text, by start and then period.  A null text stays null and,
    like an empty one, has no runs.  A text is worked on as a whole, by one task.
    """

    @F.arrow_udf(f"struct<text:string,runs:{RUNS}>")
    def collapse(column: pa.Array) -> pa.Array:
        texts, rows = [], []
        for portion in portions(column):
            found = runs_of_texts([words_of(text) for text in portion])
            rows += found
            texts += [without_repetitions(t, r) if r else t for t, r in zip(portion, found)]
        flat = np.array([run for runs in rows for run in runs], np.int64).reshape(-1, 3)
        fields = ["start", "length", "period"]
        runs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields)
        offsets = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
        texts = pa.array(texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([texts, pa.ListArray.from_arrays(offsets, runs)], ["text", "runs"])

    others = [f"`{c}`" for c in docs.columns if c not in ("text", "runs")]
    return docs.select(*others, collapse("text").alias("_collapsed")).select(*others, "_collapsed.*")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, its longest run and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one with the smaller period.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("n"), -r["start"], -r["period"]))
    )
    line = F.transform(
        "runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    )
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2(words, 256).alias("collapsed_sha256"),
        longest.alias("_longest"),
    ).select(
        "doc_id",
        "n_runs",
        (-F.col("_longest.col2")).alias("start"),
        F.col("_longest.n").alias("length"),
        (-F.col("_longest.col3")).alias("period"),
        F.expr("1000 * _longest.n div -_longest.col3").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
