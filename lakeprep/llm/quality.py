"""Quality rules whose limits come from the corpus itself.

Every document gets a few measures (repetition, symbols, word length).  Their
distribution is sketched per language and source with mergeable quantile
sketches, and a document is rejected when a measure lies far outside what is
usual for its group.  All of it is built-in column expressions.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.workspace import new_work_dir

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

# A limit lies this many interquartile ranges beyond the upper (or lower)
# quartile of its group, and never closer to the quartile than the margin.
FENCE_RANGES = 4.0
# The margin for lines keeps a text of three lines whose first and last are equal.
MARGINS = {"symbol_share": 0.05, "dup_line_share": 0.35, "word_length": 3.0}
# The language's limits weigh as much as this many documents of the group.  With
# 20 times as many, they move a limit on a share by less than the margin.
LANGUAGE_WEIGHT = 5
SKETCH_K = 400

MEASURES = list(MARGINS)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+")
    )


def _windows(words: Column, make) -> Column:
    """``make(word, word, ...)`` for every window of consecutive words."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    return F.transform(starts, lambda i: make(*[F.get(words, i + k) for k in range(WINDOW_WORDS)]))


def _covered_by_repeats(words: Column) -> Column:
    """Number of words in windows that occur at least twice, compared as text."""
    keyed = F.array_sort(
        _let(
            _windows(words, lambda *w: F.concat_ws(" ", *w)),
            lambda keys: F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))),
        )
    )
    repeated = _let(
        keyed,
        lambda s: F.array_sort(
            F.transform(
                F.filter(
                    s,
                    lambda x, j: (x["k"] == F.get(s, j + 1)["k"]).eqNullSafe(True)
                    | ((j > 0) & (x["k"] == F.get(s, F.greatest(j - 1, F.lit(0)))["k"])),
                ),
                lambda x: x["i"],
            )
        ),
    )
    return F.aggregate(
        repeated,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(WINDOW_WORDS), i - a["last"])).alias("n"), i.alias("last")
        ),
        lambda a: a["n"],
    )


def repeated_words(words: Column) -> Column:
    """Words inside five-word windows that the text holds at least twice.

    Most texts have no such window; differing hashes prove that cheaply.
    """
    distinct = _let(
        _windows(words, lambda *w: F.xxhash64(*w)),
        lambda h: F.size(F.array_distinct(h)) == F.size(h),
    )
    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(distinct, 0)
        .otherwise(_covered_by_repeats(words))
    )


def lines_of(text: Column) -> Column:
    """The lines of ``text`` that have a word."""
    return F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "",
    )


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with word, line, symbol and repetition counts and ``base_failed``.

    A null or wordless text counts 0 everywhere and fails, having too few
    words.  Rows stay as they are; columns with the same names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = {"_words": words_of(F.col("text")), "_lines": lines_of(F.col("text"))}
    counted = docs.withColumns(parts).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (
                F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))
            ).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
        }
    )
    return counted.drop(*parts).withColumn(
        "base_failed",
        (F.col("n_words") < LEAST_WORDS)
        | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
    )


def _shares() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "word_length": F.col("word_chars") / words,
    }


def _fences(sketch: Column, margin: float) -> tuple[Column, Column]:
    """The lowest and highest value that is usual in a sketched distribution."""
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    reach = F.greatest(FENCE_RANGES * (high - low), F.lit(margin))
    return low - reach, high + reach


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Lowest and highest usual value of each measure, per ``lang`` and ``source``.

    Only documents that pass the base rules shape the limits.  The groups'
    sketches merge into those of their language.  A group's limits are a mean of
    its own and its language's, in which its own weigh more with every document,
    so one document more or less moves them only a little.
    """
    shares = _shares()
    sketches = (
        measured.where(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.kll_sketch_agg_double(shares[m], SKETCH_K).alias(m) for m in MEASURES],
        )
    )
    by_language = sketches.groupBy("lang").agg(
        *[F.kll_merge_agg_double(m, SKETCH_K).alias(f"{m}_all") for m in MEASURES]
    )
    joined = sketches.withColumnRenamed("lang", "_lang").join(
        by_language, F.col("_lang").eqNullSafe(F.col("lang"))
    )
    own_weight = F.col("_n") / (F.col("_n") + LANGUAGE_WEIGHT)
    limits = []
    for m in MEASURES:
        own, usual = _fences(F.col(m), MARGINS[m]), _fences(F.col(f"{m}_all"), MARGINS[m])
        limits += [
            (b + own_weight * (a - b)).alias(f"{m}_{end}")
            for a, b, end in zip(own, usual, ("low", "high"))
        ]
    return joined.select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), *limits
    )


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with ``kept``: passes the base rules and lies within its group's limits."""
    shares = _shares()
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & shares[m].between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(
        F.col("_source")
    )
    return (
        measured.join(limits, same_group, "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))
        .drop(*limits.columns)
    )


def _stored(measured: DataFrame) -> DataFrame:
    """``measured`` as a table, since both the limits and the verdicts read it.

    It also keeps Spark from working out the measures again for every filter
    on them.
    """
    folder = new_work_dir(measured.sparkSession, "measures")
    measured.write.parquet(folder)
    return measured.sparkSession.read.parquet(folder)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    measured = _stored(measure(docs.select("doc_id", "text", "lang", "source")).drop("text"))
    return judge(measured, adaptive_limits(measured)).drop("lang", "source", "n_lines")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged."""
    own = docs.select(F.struct("*").alias("_row"), "text", "lang", "source")
    measured = _stored(measure(own).drop("text"))
    return judge(measured, adaptive_limits(measured)).where("kept").select("_row.*")
