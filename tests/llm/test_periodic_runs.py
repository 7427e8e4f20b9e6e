"""Runs and collapsed texts against a plain search over all starts and periods."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from lakeprep.llm.periodic_runs import collapse_runs, run_digests, runs_of_texts

WORD = re.compile("[^\x20\x09-\x0d]+")


def _plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every longest stretch with a period, kept if no smaller period fits it."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start : start + length]
            smaller = any(
                all(a == b for a, b in zip(stretch, stretch[q:])) for q in range(1, period)
            )
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _looped(draw: random.Random, letters: str, n: int) -> list[bytes]:
    """Invented words with stretches that repeat."""
    words: list[str] = []
    while len(words) < n:
        some = [draw.choice(letters) for _ in range(draw.randrange(1, 7))]
        words += some * draw.choice([1, 1, 1, 3, 4, 5, 9]) + some[: draw.randrange(len(some))]
    return [w.encode() for w in words]


@pytest.mark.parametrize("letters", ["ab", "abc", "abcdefghijklmnop"])
def test_runs_equal_a_plain_search(letters):
    draw = random.Random(letters)
    texts = [_looped(draw, letters, draw.randrange(0, 90)) for _ in range(150)]
    texts += [[], [b"a"], [b"a"] * 5, [b"a"] * 6, [b"a"] * 500, [b"a", b"b"] * 4, [b"a", b"b"] * 3]
    assert runs_of_texts(texts) == [_plain_runs(words) for words in texts]


def test_one_long_text_of_one_word():
    assert runs_of_texts([[b"x"] * 60_000]) == [[(0, 60_000, 1)]]


def _expected(doc_id: int, text: str | None) -> tuple:
    words = WORD.findall(text or "")
    runs = _plain_runs(words)
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    kept = " ".join(w for i, w in enumerate(words) if i not in gone)
    lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
    numbers = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
    digests = [hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept)]
    return doc_id, len(runs), *numbers, *digests


def test_digests_of_odd_texts(spark):
    draw = random.Random(3)
    texts = [None, "", " \n\t", "one", "na " * 7, "  \u0085 " * 9, "  a\x0bb\r\na b a  b a b a b end "]
    texts += [b" ".join(_looped(draw, "abcdef", 80)).decode() for _ in range(20)] * 2
    rows = [(i, t, [i]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs array<int>").repartition(3)
    got = sorted(tuple(r) for r in run_digests(docs).collect())
    assert got == [_expected(i, t) for i, t, _ in rows]


def test_collapsed_text_keeps_its_white_space(spark):
    rows = [(1, " so\n\nha ha  ha\tha ha ha\nand on", "own"), (2, None, "own"), (3, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string")
    got = {r["doc_id"]: (r["text"], r["a.b"]) for r in collapse_runs(docs).collect()}
    assert got == {1: (" so\n\nha and on", "own"), 2: (None, "own"), 3: ("", None)}
    assert collapse_runs(docs.where("false")).columns == ["doc_id", "a.b", "text", "runs"]
    assert collapse_runs(docs.where("false")).count() == 0
