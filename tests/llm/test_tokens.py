"""Token counts, byte pairs and packing against the public tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from lakeprep.llm import byte_pairs, packing, token_counts, worker
from lakeprep.llm.spans import SPLIT_PATTERN

FOLDER = os.environ["TOKENIZER_DIR"]


def test_counts_equal_the_library(documents, texts):
    library = Tokenizer.from_file(os.path.join(FOLDER, token_counts.VOCABULARY))
    rows = token_counts.count_tokens(documents).collect()
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts}
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == want
    assert all(r["n_bytes"] == len((r["text"] or "").encode()) for r in rows)
    assert all(r["over_limit"] == (r["n_tokens"] > 512) for r in rows)


def test_ids_equal_the_library_and_decode_to_the_text(documents, texts):
    ranks = byte_pairs.read_ranks(os.path.join(FOLDER, byte_pairs.VOCABULARY))
    library = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = byte_pairs.encode_documents(documents)
    rows = encoded.withColumn("bytes", byte_pairs.decode_ids(encoded["ids"])).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["bytes"]) == (row["text"] or "").encode()


def test_encoding_digests(documents, texts):
    ranks = byte_pairs.read_ranks(os.path.join(FOLDER, byte_pairs.VOCABULARY))
    library = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    want = {}
    for i, text in texts:
        ids = library.encode_ordinary(text or "")
        raw = ",".join(map(str, ids)).encode(), (text or "").encode()
        want[i] = len(ids), *(hashlib.sha256(r).hexdigest() for r in raw)
    found = byte_pairs.encoding_digests(documents)
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == want


def test_random_white_space_and_scripts():
    draw = random.Random(1)
    letters = "  \n\t\r\x0b\x1c\x1f\x85  'sStTdve,.!abé1²ß中😀ΣİA"
    counter = token_counts.TokenCounter(os.path.join(FOLDER, token_counts.VOCABULARY))
    library = Tokenizer.from_file(os.path.join(FOLDER, token_counts.VOCABULARY))
    for _ in range(3000):
        text = "".join(draw.choice(letters) for _ in range(draw.randrange(30)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_pieces_hold_the_ids_and_fill_sequences(documents, texts):
    library = Tokenizer.from_file(os.path.join(FOLDER, packing.VOCABULARY))
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts}
    packed = packing.pack_documents(documents).toPandas()
    assert packed.groupby("doc_id")["length"].sum().to_dict() == {i: len(v) for i, v in ids.items()}
    for row in packed.itertuples():
        own = np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        assert zlib.crc32(own.tobytes()) == row.ids_crc32
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = (sequence["offset"] + sequence["length"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]]
        assert ends[-1] <= packing.SEQUENCE_TOKENS


@pytest.mark.parametrize("shape", ["short", "long", "mixed"])
def test_plan_places_everything_close_to_the_bound(shape):
    draw = np.random.default_rng(3)
    low, high = {"short": (1, 300), "long": (900, 4096), "mixed": (1, 4096)}[shape]
    lengths, times = np.unique(draw.integers(low, high + 1, 30_000), return_counts=True)
    plan = packing.PackingPlan(dict(zip(lengths.tolist(), times.tolist())), 4096)
    placed: dict[int, int] = {}
    for n, held in plan.groups:
        assert n > 0 and sum(length * each for length, each in held.items()) <= 4096
        for length, each in held.items():
            placed[length] = placed.get(length, 0) + n * each
    assert placed == dict(zip(lengths.tolist(), times.tolist()))
    alone = lengths + lengths[0] > 4096  # no other length fits beside these
    bound = int(times[alone].sum()) + int((lengths * times)[~alone].sum()) / 4096
    assert sum(n for n, _ in plan.groups) <= 1.01 * bound + 1


def test_empty_tables(no_documents):
    assert token_counts.count_tokens(no_documents).count() == 0
    assert byte_pairs.encode_documents(no_documents).count() == 0
    assert packing.pack_documents(no_documents).count() == 0


def test_words_of_a_large_vocabulary_are_encoded_once():
    coder = packing.WordCoder(os.path.join(FOLDER, packing.VOCABULARY))
    asked = []
    coder._encode_parts = lambda parts: asked.extend(parts) or [b""] * len(parts)
    letters = "abcdefghijklmnopqrstuvwxyz"
    # Made-up words, more than a cache of 200,000 holds.
    words = [a + b + c + d for a in letters[:13] for b in letters for c in letters for d in letters]
    for _ in range(2):
        for start in range(0, len(words), 10_000):
            coder.encode([" ".join(words[start : start + 10_000])])
    assert len(asked) == len(words)


def test_workers_free_what_no_task_uses(monkeypatch):
    monkeypatch.setattr(worker, "IDLE_SECONDS", 0.5)
    made = []
    for wait in (0, 2, 0):
        with worker.borrowed(("numbers",), lambda: made.append(1) or [1, 2]) as numbers:
            assert numbers == [1, 2]
        time.sleep(wait)
    assert len(made) == 2
