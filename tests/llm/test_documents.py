"""Quality, language, near copies and repeated passages against plain Python."""

from __future__ import annotations

import itertools
import math
import os
import re
import time
import unicodedata
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from lakeprep.llm import language, quality, repeats
from lakeprep.llm.worker import vocabulary_path

WORD = re.compile("[^\x20\x09-\x0d]+")


def _measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures(documents, texts):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = quality.measure(documents).collect()
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in rows} == {
        i: _measures(t) for i, t in texts
    }


def test_quality_limits_follow_the_source(spark):
    # In source "code" symbols are usual; in "news" they are not.
    plain, marked = "word " * 3 + "{0} and some more words here {0} x{0}", "#a{0} $b{0} %c{0} " * 5
    rows = [(i, plain.format(i), "en", "news") for i in range(150)]
    rows += [(200 + i, marked.format(i), "en", "code") for i in range(150)]
    rows += [(999, marked.format("z"), "en", "news"), (1000, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs = docs.withColumn("text", F.regexp_replace("text", "^word word word", "one two three"))
    good = {r["doc_id"] for r in quality.keep_good_documents(docs).collect()}
    assert 999 not in good and 1000 not in good
    assert {1, 149} <= good and len(good) >= 150


def test_quality_limits_move_steadily_with_the_size_of_a_source(spark):
    # Sources that differ only in size hold symbols that their language hardly has.
    sizes = [2, 98, 99, 100, 101]
    marked = " ".join(f"#a{k}" for k in range(12))
    plain = " ".join(f"a{k}" for k in range(12))
    rows = [(marked, "en", f"code {n}") for n in sizes for _ in range(n)]
    rows += [(plain, "en", "news")] * 2000 + [(marked, "en", "news")]
    measured = quality.measure(spark.createDataFrame(rows, "text string, lang string, source string"))
    limits = quality.adaptive_limits(measured).checkpoint()
    kept = quality.judge(measured, limits).where("kept").groupBy("source").count().collect()
    assert dict(kept) == {"news": 2000} | {f"code {n}": n for n in sizes[1:]}
    high = {r["_source"]: r["symbol_share_high"] for r in limits.collect()}
    steps = [high[f"code {n + 1}"] - high[f"code {n}"] for n in sizes[1:-1]]
    assert all(0 < step < 0.001 for step in steps)


def test_every_second_line_equal_is_too_much(spark):
    def page(lines: list[str]) -> str:
        return "\n".join(lines)

    def prose(n: int) -> str:
        return " ".join(f"w{n}x{k}" for k in range(10))

    rows = [(i, page([prose(10 * i + k) for k in range(5)])) for i in range(50)]
    rows += [(100, page([x for k in range(20) for x in ("read more about this", prose(k))]))]
    rows += [(101, page(["A short title", prose(1), "A short title"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns({"lang": F.lit("en"), "source": F.lit("news")})
    good = {r["doc_id"] for r in quality.keep_good_documents(docs).collect()}
    assert good == {*range(50), 101}


def test_language_of_held_out_documents(spark, medium):
    found = language.document_languages(spark, medium).where("held_out")
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet")).select("doc_id", "lang")
    right = found.join(docs, "doc_id").where("lang IS NOT NULL")
    assert right.where("lang = lang_pred").count() >= 0.98 * right.count()


def _summed(word: str, chances: dict[str, float], rarest: float) -> float:
    """The probability of all segmentations, from every way to place cuts."""
    total = 0.0
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(word)]
        parts = [word[a:b] for a, b in zip([0, *ends], ends)]
        total += math.prod(chances.get(part, 0.0) for part in parts)
    return total or rarest * _summed(word[:-1], chances, rarest)


def test_words_score_by_all_their_segmentations(monkeypatch):
    pieces = language._pieces(None)
    model = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_path(language.VOCABULARY)
    )
    draw = np.random.default_rng(3)
    logs = np.log(draw.uniform(1e-6, 1e-3, (pieces.size, 2))).astype(np.float32)
    scorer = language._Scorer(language.LanguageModel(["a", "b"], logs, np.zeros(2)), pieces)
    words = ["the", "sprachen", "élan", "segmentation", "aaaaaaaaaaaa"]
    names = {
        model.id_to_piece(i): i
        for i in range(pieces.size)
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    }
    monkeypatch.setattr(language, "CACHED_WORDS", 3)  # forgets between portions
    for portion in (words[:3], words[2:], words):
        scorer.learn(set(portion))
        for word in portion:
            for at in range(2):
                chances = {name: math.exp(logs[i, at]) for name, i in names.items()}
                expected = _summed(language.WORD_START + word, chances, math.exp(logs[:, at].min()))
                assert scorer.scores[scorer.row[word]][at] == pytest.approx(math.log(expected), rel=1e-5)
    # A very long word keeps its logarithm, though its probability is below any double.
    long, longer = scorer.forward(["ab" * 4000, "ab" * 4000])[0], scorer.forward(["ab" * 8000])[0]
    assert np.isfinite(longer).all() and longer == pytest.approx(2 * long, rel=1e-3)


def test_texts_without_letters_have_no_language(documents):
    rows = language.identify(documents, language.LanguageModel.fit(documents)).collect()
    for row in rows:
        letters = any(unicodedata.category(c).startswith("L") for c in row["text"] or "")
        assert (row["lang_pred"] == "und") == (not letters)
        assert 0 <= row["score"] <= 1
    kept = language.keep_identified_documents(documents)
    assert kept.columns == documents.columns
    assert kept.where("score != 'own' OR lang IS NULL").count() == 0


def _classes(texts) -> dict[int, tuple[int, int]]:
    sets = []
    for i, text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
        sets.append((i, shingles if words else set()))
    low = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    low[i] = low[j] = min(low[i], low[j])
    return {i: (len(s), low[i]) for i, s in sets}


def test_repeated_passages(documents, texts):
    seen, want = set(), {}
    for i, text in texts:
        words, gone = WORD.findall(text or ""), set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        want[i] = len(words), len(gone), [w for k, w in enumerate(words) if k not in gone]
    rows = repeats.remove_repeats(documents).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], WORD.findall(r["text"] or "")) for r in rows}
    assert got == want
    clashing = documents.withColumnsRenamed({"lang": "seen", "source": "anchors"}).withColumn("rest", F.lit(1))
    assert repeats.remove_repeats(clashing).where("rest = 1").count() == len(texts)
    assert set(repeats.keep_first_passages(clashing).columns) == set(clashing.columns)
    kept = repeats.keep_first_passages(documents)
    assert kept.columns == documents.columns
    assert kept.where("n_chars != char_length(text)").count() == 0


def test_texts_are_shuffled_once_whatever_columns_are_read(spark, documents, tmp_path, capsys):
    documents.write.parquet(str(tmp_path / "documents"))
    stored = spark.read.parquet(str(tmp_path / "documents"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for result in (repeats.keep_first_passages(stored), repeats.remove_repeats(stored).select("text")):
            result.explain()
            assert capsys.readouterr().out.count("ReusedExchange") == 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_every_pair_of_places_shares_an_anchor():
    cover, period = set(repeats.COVER), repeats.PERIOD
    for a in range(period):
        for b in range(period):
            shifts = [s for s in range(period) if {(a + s) % period, (b + s) % period} <= cover]
            assert shifts and shifts[0] + repeats.ANCHOR_WORDS <= repeats.WINDOW_WORDS
