"""The delivery listing and its lines.

A publisher delivers text files; the listing (``source_files``) has one row
per delivery and may repeat a row verbatim, and ``source_lines`` holds each
file's lines as raw bytes.  A file name can be delivered again later
(``reenvio/``), so the *current* delivery of a name is its latest one.
Note files (``.md``, ``.log``) and odd suffixes (``.TXT``) are not data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Suffixes of delivered data files (case-sensitive).
DATA_SUFFIXES = (".txt", ".txt.gz")

LISTING_COLUMNS = ["file_id", "file_name", "source_path", "delivered_at", "exported_at", "is_gzip"]


@dataclass(frozen=True)
class Tables:
    """Reader for a folder holding one Parquet table per name (``<dir>/<name>.parquet``)."""

    spark: SparkSession
    root: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def source_files(self) -> DataFrame:
        return self.read("source_files")

    @property
    def source_lines(self) -> DataFrame:
        return self.read("source_lines")


def is_data_file(name: Column | str = "file_name") -> Column:
    """True when a file name ends with a data suffix (case-sensitive)."""
    c = F.col(name) if isinstance(name, str) else name
    cond = None
    for suffix in DATA_SUFFIXES:
        term = c.endswith(suffix)
        cond = term if cond is None else (cond | term)
    return cond


def distinct_deliveries(source_files: DataFrame) -> DataFrame:
    """One row per delivery: repeated listing rows (same file_id) count once."""
    return source_files.select(*LISTING_COLUMNS).dropDuplicates(["file_id"])


def data_deliveries(source_files: DataFrame) -> DataFrame:
    """Distinct deliveries of data files, current or superseded."""
    return distinct_deliveries(source_files.filter(is_data_file()))


def current_data_files(source_files: DataFrame) -> DataFrame:
    """The current delivery of every data file name.

    Per file name the latest ``delivered_at`` wins, ties going to the larger
    ``file_id``.  A max over a struct is a partial (map-side) aggregate, so
    only one candidate per name and task crosses the shuffle.
    """
    latest = F.max(
        F.struct("delivered_at", "file_id", "source_path", "exported_at", "is_gzip")
    ).alias("d")
    return (
        source_files.filter(is_data_file())
        .groupBy("file_name")
        .agg(latest)
        .select(
            F.col("d.file_id").alias("file_id"),
            "file_name",
            F.col("d.source_path").alias("source_path"),
            F.col("d.delivered_at").alias("delivered_at"),
            F.col("d.exported_at").alias("exported_at"),
            F.col("d.is_gzip").alias("is_gzip"),
        )
    )
