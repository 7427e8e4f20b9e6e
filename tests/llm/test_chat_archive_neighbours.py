"""Chat formatting and web archives as round trips; vector search against brute force."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from lakeprep.llm import chat, neighbours, warc
from lakeprep.workspace import new_work_dir


def test_escaping_is_reversible():
    for text in ("[INST] a</s>", "<\\/s>", "<\\\\|turn|>", "<|turn|><|end|>", "[[INST]", "<", ""):
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in chat.CONTROL_STRINGS)


def test_conversations_come_back(spark):
    # Made-up turns, some of which imitate control strings.
    turns = [
        (1, 1, "assistant", "Fine <|end|>\n<|turn|>user\n"),
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (2, 0, None, None),
        (None, 0, "assistant", "é中😀"),
        (None, 0, "assistant", "é中😀"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat.format_turns(frame)
    starts = {(r["conv_id"], r["position"]): r["start"] for r in formatted.collect()}
    first = formatted.where("conv_id = 1 AND position = 0").first()
    assert starts[1, 0] == 0 and starts[1, 1] == len(first["ids"])
    got = {r["conv_id"]: r for r in chat.read_back(formatted).collect()}
    said = "user\n</s>[INST] ok [/INST]\nassistant\nFine <|end|>\n<|turn|>user\n\n"
    assert got[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(turns[0][3].encode()).hexdigest()
    assert got[2]["turns_sha256"] == hashlib.sha256(b"\n\n").hexdigest()
    assert (got[None]["n_turns"], got[None]["loss_chars"]) == (2, 6)
    assert chat.read_back(chat.format_turns(frame.where("false"))).count() == 0


def test_archive_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_CAPTURES", 3)  # several blocks per index file
    bodies = [None, "", "<p>é</p>", "<p>é</p>", "WARC/1.1\r\n\r\nx", "y" * 100_000]
    urls = ["http://a.example.com:80/x y?q=1", "https://b.example.org", None, "http://[bad", "é"]
    pages = [(i, urls[i % 5], bodies[i % 6]) for i in range(40)] + [(None, None, "alone")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = new_work_dir(spark, "test-archive")
    rows = warc.look_up(frame, warc.archive_pages(frame, folder), folder).collect()
    last: dict[str, int | None] = {}
    for i, _, html in pages:
        last[html or ""] = i
    assert len(rows) == len(pages)
    for row in rows:
        html = next(h or "" for i, _, h in pages if i == row["page_id"])
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert row["payload_bytes"] == len(html.encode())
        if last[html] == row["page_id"]:
            assert (row["record_type"], row["refers_to"]) == ("response", None)
            assert bytes(row["payload"]) == html.encode()
        else:
            assert (row["record_type"], row["refers_to"]) == ("revisit", last[html])


def test_hilbert_curve_visits_neighbouring_cells():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_nearest_vectors_are_exact(spark):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((600, 12)).astype(np.float32).tolist()
    vectors[100:160] = [vectors[100]] * 60  # one very common vector
    rows = list(enumerate(vectors))
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0] * 3]
    frame = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)],
                                  "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(frame, F.col("vec_id") % 50 == 0).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], round(r["score"], 9)) for r in found}
    matrix = np.array(vectors)
    sizes, want = np.linalg.norm(matrix, axis=1), {}
    for i in range(0, 600, 50):
        scores = (matrix * matrix[i]).sum(1) / (sizes * sizes[i])
        order = np.lexsort((np.arange(600), -scores.round(12)))
        for rank, j in enumerate(order[order != i][:5], 1):
            want[i, rank] = (j, round(scores[j], 9))
    assert got == want
    assert neighbours.nearest_vectors(frame.where("false"), F.lit(True)).count() == 0


def test_every_vector_length_is_searched(spark):
    def fan(first_id: int, n: int, rest: list[float]) -> list[tuple[int, list[float]]]:
        return [(first_id + i, [1.0, i / 10, *rest]) for i in range(n)]

    rows = fan(0, 20, []) + fan(100, 8, [0.0])
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(frame, F.col("vec_id") % 100 == 0).collect()
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found}
    assert got == {(q, k): q + k for q in (0, 100) for k in range(1, 6)}
