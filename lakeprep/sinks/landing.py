"""Land delivered files in the raw zone as gzip-compressed text.

Each selected file is written under ``<raw>/delivery=<file name>/part=<k>/``
as gzip text holding its original bytes (ISO-8859-1 stays ISO-8859-1; field
values are never trimmed).  A file is cut into parts of at most
``part_lines`` lines and every part starts with the file's header line, so a
single huge file is written by many tasks and every part can be read on its
own with ``header=True``.

Beside the text the landing writes ``<raw>/_manifest``, one row per landed
file: its delivery id, header bytes, part count and non-blank line count.
Spark's file listing skips folders starting with ``_``, so readers of the raw
zone never see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.convert import is_blank
from lakeprep.operators.joins import join_small
from lakeprep.sinks.parquet import UNSORTED_PARTITIONS

# Most lines per landed part file; bounds the work of one writer or reader task, so
# that a few parts together are sorted and parsed in memory.
PART_LINES = 250_000
# Fewest lines per part when a small delivery is cut to use every core.
MIN_PART_LINES = 10_000
# Most lines that a writer task sorts, on average; more partitions are used beyond.
TASK_LINES = 500_000

MANIFEST = "_manifest"


def manifest_path(raw_dir: str) -> str:
    return f"{raw_dir.rstrip('/')}/{MANIFEST}"


def choose_part_lines(total_lines: int, parallelism: int) -> int:
    """Part size: about two parts per core overall, within [MIN_PART_LINES, PART_LINES]."""
    target = -(-total_lines // max(2 * parallelism, 1))
    return int(min(PART_LINES, max(MIN_PART_LINES, target)))


def choose_tasks(total_lines: int, n_parts: int) -> int:
    """How many tasks write the parts: as many as can be without sorting lines before the shuffle."""
    return min(n_parts, max(UNSORTED_PARTITIONS, -(-total_lines // TASK_LINES)))


def land_raw(
    files: DataFrame,
    lines: DataFrame,
    raw_dir: str,
    part_lines: int | None = None,
) -> DataFrame:
    """Write the lines of ``files`` (``file_id``, ``file_name``) into ``raw_dir``.

    ``lines`` has ``file_id``, ``line_no`` and ``line`` (binary, without the
    ``\\n``).  The whole raw folder is replaced.  Parts hold ``part_lines``
    lines, or a size chosen from the total line count and the cluster's
    parallelism.  Returns the manifest.
    """
    spark = files.sparkSession
    picked = join_small(
        lines.select("file_id", "line_no", "line"),
        files.select("file_id", F.col("file_name").alias("delivery")),
        "file_id",
    )
    # Blank means only bytes up to 0x20 (a trailing CR included): tested on the raw bytes.
    body_line = (F.col("line_no") > 0) & ~is_blank(F.col("line").cast("string"))
    # Numbers alone are aggregated by hashing; with the header among them, all lines
    # would be sorted.  One row per file, feeding the part plan and two writes, so the
    # result is kept in the checkpoint folder.
    sizes = picked.groupBy("file_id", "delivery").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count(F.when(body_line, 1)).alias("lines"),
    )
    sizes = sizes.checkpoint(eager=True)
    stats = _with_headers(sizes, lines).checkpoint(eager=True)
    total = stats.agg(F.sum("last_line")).first()[0] or 0
    if part_lines is None:
        part_lines = choose_part_lines(total, spark.sparkContext.defaultParallelism)
    parts = (F.floor((F.greatest(F.col("last_line"), F.lit(1)) - 1) / part_lines) + 1).cast("int")
    manifest = stats.withColumn("parts", parts).drop("last_line")
    n_parts = manifest.agg(F.sum("parts")).first()[0] or 1

    header_copies = manifest.select(
        "delivery",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.lit(0).alias("line_no"),
        F.col("header").alias("line"),
    )
    body = picked.filter(F.col("line_no") > 0).select(
        "delivery",
        F.floor((F.col("line_no") - 1) / part_lines).cast("int").alias("part"),
        "line_no",
        "line",
    )
    (
        header_copies.unionByName(body)
        .repartition(choose_tasks(total, n_parts), "delivery", "part")
        .sortWithinPartitions("delivery", "part", "line_no")
        .select("delivery", "part", F.col("line").cast("string").alias("value"))
        .write.mode("overwrite")
        .partitionBy("delivery", "part")
        .option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED")
        .text(raw_dir)
    )
    manifest.write.mode("overwrite").parquet(manifest_path(raw_dir))
    return read_manifest(spark, raw_dir)


def _with_headers(sizes: DataFrame, lines: DataFrame) -> DataFrame:
    """``sizes`` with ``header``, each file's first line, in place of the number of that line."""
    last = sizes.agg(F.max("first_line")).first()[0]
    first_lines = lines.where(F.col("line_no") <= F.lit(last)).select(
        "file_id", F.col("line_no").alias("first_line"), F.col("line").alias("header")
    )
    keys = ["file_id", "first_line"]
    headers = join_small(first_lines, sizes.select(*keys).distinct(), keys).dropDuplicates(keys)
    return sizes.join(headers, keys).select("file_id", "delivery", "header", "last_line", "lines")


def read_manifest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The manifest a landing wrote beside the raw zone."""
    return spark.read.parquet(manifest_path(raw_dir))


def landed_line_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per landed file: the records a CSV reader with ``header=True`` finds.

    Read back from the gzip parts themselves (each part's own header line is
    skipped, blank lines are ignored), so it verifies what was landed.
    """
    return (
        spark.read.schema("value string, delivery string, part int")
        .option("header", True)
        .option("sep", "\u0001")
        .option("quote", "\u0000")
        .option("encoding", "ISO-8859-1")
        .option("lineSep", "\n")
        .csv(raw_dir)
        .groupBy("delivery")
        .agg(F.count(F.lit(1)).alias("landed_lines"))
    )
