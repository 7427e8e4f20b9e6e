"""The staged employment table shared by the analytical jobs.

Analyses run on the staged zone, not on the delivered text: staging is done
once per session and input, and every analysis reads the reopened Parquet
folder (partition pruning, column pruning and vectorised reads apply).  The
input fingerprint includes file sizes and modification times of the delivery
tables, on whatever file system they are, so changed input is staged again.
"""

from __future__ import annotations

import threading

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.plans.ingest import StagedRun, ingest_normalized_job, reopen

_LOCK = threading.Lock()
_RUNS: dict[tuple, StagedRun] = {}


def input_fingerprint(spark: SparkSession, tables_dir: str) -> tuple:
    folder = tables_dir.rstrip("/")
    paths = [f"{folder}/{name}.parquet" for name in ("source_files", "source_lines")]
    # Lists the files; their content is not read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    state = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files.agg(F.count(F.lit(1)), F.sum(state)).first()
    return (spark.sparkContext.applicationId, folder, *found)


def staged_run(spark: SparkSession, tables_dir: str) -> StagedRun:
    """The staging run for ``tables_dir`` in this session, staging it if needed."""
    key = input_fingerprint(spark, tables_dir)
    with _LOCK:
        run = _RUNS.get(key)
        if run is None or not _exists(spark, run):
            run = ingest_normalized_job(spark, tables_dir)[1]
            _RUNS[key] = run
        return run


def _exists(spark: SparkSession, run: StagedRun) -> bool:
    try:
        reopen(spark, run)
    except AnalysisException:
        return False
    return True


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged employment table (as ``ingest_normalized`` writes it) for ``tables_dir``."""
    return reopen(spark, staged_run(spark, tables_dir))


def source_file_name(location: Column | str) -> Column:
    """The delivered file name behind a lineage location.

    Landed files are the folders ``delivery=<file name>``; the folder value
    is path-escaped by the writer, so it is unescaped here ('+' is kept).
    """
    c = F.col(location) if isinstance(location, str) else location
    raw = F.regexp_extract(c, r"/delivery=([^/]+)(/|$)", 1)
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def over_staged(fn, *dictionaries: str):
    """A ``(spark, tables_dir)`` job running ``fn(staged, *dictionary_frames)``.

    ``dictionaries`` name lookup tables read from the same folder (states,
    municipalities, industry classes, ...).
    """
    from lakeprep.sources.deliveries import Tables

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        tables = Tables(spark, tables_dir)
        return fn(staged(spark, tables_dir), *[tables.read(d) for d in dictionaries])

    job.__name__ = fn.__name__
    job.__qualname__ = fn.__qualname__
    job.__doc__ = fn.__doc__
    return job
