"""Language identification with piece probabilities, summed over all segmentations.

A language is a distribution over the pieces of a fixed public vocabulary.  A
word can be cut into pieces in many ways; the forward algorithm adds up the
probability of all of them.  A text's score is the product over its words.
"""

from __future__ import annotations

import uuid
from collections import Counter, deque
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.llm.hash_table import HashTable
from lakeprep.llm.portions import portions
from lakeprep.llm.worker import forget, kept, vocabulary_path

VOCABULARY = "piece_bpe_32k.model"
UNDETERMINED = "und"
WORD_START = "▁"
CACHED_WORDS = 150_000
# Characters of which a worker holds the words together.
CHARS_AT_ONCE = 1_000_000
WORDS_AT_ONCE = 20_000
SMOOTHING = 0.1
FOLDS = 5
RESCALED_EVERY = 8

# An odd 64-bit multiplier for hashes of character sequences.
_STEP = 0xD6E8FEB86659FD93
_LETTERS = regex.compile(r"\p{L}+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    return _LETTERS.findall(text.lower()) if text else []


def _prefix_hashes(words: list[str]) -> Iterator[np.ndarray]:
    """For words of one length: hashes of their first 0, 1, 2... characters."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    hashes = np.zeros(len(words), np.uint64)
    yield hashes
    for column in codes.T:
        hashes = hashes * np.uint64(_STEP) + column
        yield hashes


class Pieces:
    """Where the vocabulary's pieces occur in words."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.vocab_size())]
        ids = {
            name: i
            for i, name in enumerate(names)
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        self.size = len(names)
        self.longest = max(map(len, ids))
        hashes = np.zeros(len(ids), np.uint64)
        for i, name in enumerate(ids):
            *_, whole = _prefix_hashes([name])
            hashes[i] = whole[0]
        self.table = HashTable(hashes.view(np.int64), np.array(list(ids.values()), np.int32), -1)

    def within(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Where words of one length hold pieces, by end and then start.

        Yields start, end, the places in ``words`` of those with a piece there,
        and the pieces.  Pieces are told apart by 64-bit hashes.
        """
        before: deque[np.ndarray] = deque(maxlen=self.longest)
        powers = [np.uint64(pow(_STEP, n, 2**64)) for n in range(self.longest + 1)]
        for end, upto in enumerate(_prefix_hashes(words)):
            for start in range(end - len(before), end):
                hashes = upto - before[start - end] * powers[end - start]
                found = self.table.get(hashes.view(np.int64))
                (at,) = np.nonzero(found >= 0)
                yield start, end, at, found[at]
            before.append(upto)


def _pieces(vocabulary: str | None) -> Pieces:
    path = vocabulary or vocabulary_path(VOCABULARY)
    return kept(("pieces", path), lambda: Pieces(path))


def _by_length(words: list[str]) -> Iterator[list[str]]:
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    for group in groups.values():
        for start in range(0, len(group), WORDS_AT_ONCE):
            yield group[start : start + WORDS_AT_ONCE]


def piece_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``lang, piece, n``: how often each piece occurs in the texts of each language.

    Also a row per language with a null piece: its number of documents.  Rows
    without a language are left out.  At most one row per language and piece.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(vocabulary)
        totals: dict[str, np.ndarray] = {}
        documents: Counter = Counter()
        for batch in batches:
            words: dict[str, Counter] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                documents[lang] += 1
                words.setdefault(lang, Counter()).update(words_of(text.as_py()))
            for lang, counted in words.items():
                total = totals.setdefault(lang, np.zeros(pieces.size))
                for group in _by_length([WORD_START + w for w in counted]):
                    times = np.array([counted[w[1:]] for w in group], float)
                    for _, _, at, ids in pieces.within(group):
                        np.add.at(total, ids, times[at])
        for lang, total in totals.items():
            (seen,) = np.nonzero(total)
            rows = {"lang": [lang] * (len(seen) + 1), "piece": [None, *seen.tolist()]}
            rows["n"] = [float(documents[lang]), *total[seen].tolist()]
            yield pa.RecordBatch.from_pydict(
                rows,
                pa.schema([("lang", pa.string()), ("piece", pa.int32()), ("n", pa.float64())]),
            )

    labelled = docs.where(F.col("lang").isNotNull()).select("lang", "text")
    per_task = labelled.mapInArrow(count, "lang string, piece int, n double")
    return per_task.groupBy("lang", "piece").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log probabilities of pieces, and of a document, for each language."""

    def __init__(self, langs: list[str], pieces: np.ndarray, prior: np.ndarray):
        self.langs, self.pieces, self.prior = langs, pieces, prior

    @classmethod
    def fit(cls, docs: DataFrame, vocabulary: str | None = None) -> LanguageModel:
        """Learns from ``text`` and ``lang``; what reaches the driver is bounded by the
        number of languages times the size of the vocabulary."""
        size = _pieces(vocabulary).size
        found = piece_counts(docs, vocabulary).toPandas()
        langs = sorted(found["lang"].unique())
        if not langs:
            return cls([], np.zeros((size, 0), np.float32), np.zeros(0))
        counts, documents = np.full((size, len(langs)), SMOOTHING), np.zeros(len(langs))
        for i, lang in enumerate(langs):
            own = found[found["lang"] == lang]
            documents[i] = own["n"][own["piece"].isna()].sum()
            own = own[own["piece"].notna()]
            counts[own["piece"].astype(int), i] += own["n"]
        log_pieces = np.log(counts / counts.sum(0))
        return cls(langs, log_pieces.astype(np.float32), np.log(documents / documents.sum()))


class _Scorer:
    """Log probability of words under every language, remembered per worker."""

    def __init__(self, model: LanguageModel, pieces: Pieces):
        self.model, self.pieces = model, pieces
        self.chances = np.exp(model.pieces.T, dtype=np.float64, order="C")
        self.unknown = self.chances.min(1, initial=1, keepdims=True)
        self.row: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.langs)), np.float32)

    def forward(self, words: list[str]) -> np.ndarray:
        """For words of one length: the log of the summed probability of all segmentations.

        Only the ends that a piece can reach back to are held.  Now and then they are
        divided by the newest, so that no probability gets too small for a double.
        """
        shape = len(self.model.langs), len(words)
        reached = deque([np.ones(shape)], self.pieces.longest)
        divided = np.zeros(shape)
        for end, found in groupby(self.pieces.within(words), lambda piece: piece[1]):
            total = np.zeros(shape)
            for start, _, at, ids in found:
                so_far = reached[start - end].take(at, axis=1)
                total[:, at] += so_far * self.chances.take(ids, axis=1)
            # A letter that no piece holds counts as the rarest piece.
            stuck = total[0] == 0
            total[:, stuck] = reached[-1][:, stuck] * self.unknown
            reached.append(total)
            if end % RESCALED_EVERY == 0:
                divided += np.log(total)
                reached = deque([r / total for r in reached], self.pieces.longest)
        return (divided + np.log(reached[-1])).astype(np.float32).T

    def learn(self, words: set[str]) -> None:
        """Scores the new ones of ``words``; when full, forgets all others first.

        Frequent words are in nearly every portion of text, so they stay.
        """
        new = [w for w in words if w not in self.row]
        if len(self.row) + len(new) > CACHED_WORDS:
            again = [w for w in words if w in self.row]
            self.scores = self.scores[[self.row[w] for w in again]]
            self.row = dict(zip(again, range(len(again))))
        parts = [self.scores]
        for group in _by_length(new):
            self.row.update(zip(group, range(len(self.row), len(self.row) + len(group))))
            parts.append(self.forward([WORD_START + w for w in group]))
        self.scores = np.concatenate(parts)

    def score(self, words: list[str]) -> tuple[str, float]:
        """The most probable language and its posterior probability."""
        rows = np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))
        total = self.model.prior + self.scores[rows].sum(0, dtype=np.float64)
        best = int(total.argmax())
        return self.model.langs[best], float(1 / np.exp(total - total[best]).sum())


def identify(
    docs: DataFrame, model: LanguageModel, vocabulary: str | None = None, text: str = "text"
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the column ``text`` alone.

    A text that is null or has no letter, or a model without languages, gives
    ``und`` with score 0.  Rows stay as they are; columns with those names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    label = ("language scorer", uuid.uuid4().hex)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        forget(but=label)
        scorer = kept(label, lambda: _Scorer(shared.value, _pieces(vocabulary)))
        out = []
        for part in portions(texts, CHARS_AT_ONCE):
            words = [words_of(t) for t in part]
            if scorer.model.langs:
                scorer.learn({w for found in words for w in found})
            for found in words:
                known = found and scorer.model.langs
                out.append(scorer.score(found) if known else (UNDETERMINED, 0.0))
        langs, scores = zip(*out) if out else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
        )

    return (
        docs.withColumn("_found", predict(text))
        .withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")})
        .drop("_found")
    )


def in_held_out_fold(doc_id: F.Column) -> F.Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; one fold of five takes no part in training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", in_held_out_fold(F.col("doc_id")))
    model = LanguageModel.fit(docs.where(~F.col("held_out")))
    return identify(docs.drop("lang"), model).drop("text")


def keep_identified_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a letter, with ``lang`` filled in.

    A missing ``lang`` becomes the predicted one: of the languages that other
    rows name, the most probable, even if the text is in none of them.
    """
    own = docs.select(F.struct("*").alias("_row"))
    found = identify(own, LanguageModel.fit(docs), text="_row.text")
    found = found.where(F.col("lang_pred") != UNDETERMINED)
    lang = F.coalesce("_row.lang", "lang_pred")
    return found.select(F.col("_row").withField("lang", lang).alias("_row")).select("_row.*")
