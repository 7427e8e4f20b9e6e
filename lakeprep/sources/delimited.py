"""Reading delimited text: dialect, raw records, type inference, pinned parse.

Two ways in:

* ``read_delimited`` is Spark's own CSV file source (header, separator,
  charset, optional schema or full inference).  Use it for files that follow
  one layout.
* ``raw_records`` + ``split_fields`` read the landed raw zone as text lines,
  drop blank lines and every line equal to its own file's header (repeated
  headers inside a file are common in deliveries), and split the rest with
  ``from_csv`` under a schema bound by position.  The line text stays
  available, which the data-quality jobs need.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprep.functions.convert import (
    DECIMAL_NUMBER,
    SIGNED_INTEGER,
    decode_latin1,
    drop_trailing_cr,
    is_blank,
)
from lakeprep.operators.joins import maybe_broadcast

# Charset aliases Spark's readers reject, mapped to the names they accept.
_CHARSET_ALIASES = {"latin1": "ISO-8859-1", "latin-1": "ISO-8859-1", "iso8859-1": "ISO-8859-1"}


@dataclass(frozen=True)
class Dialect:
    """How a delimited file is written."""

    sep: str = ";"
    quote: str = '"'
    encoding: str = "ISO-8859-1"
    header: bool = True

    @property
    def charset(self) -> str:
        return _CHARSET_ALIASES.get(self.encoding.lower(), self.encoding)

    def reader_options(self, trim: bool) -> dict[str, str]:
        """Options shared by the CSV file source and ``from_csv``."""
        return {
            "sep": self.sep,
            "quote": self.quote,
            "ignoreLeadingWhiteSpace": str(trim).lower(),
            "ignoreTrailingWhiteSpace": str(trim).lower(),
            "mode": "PERMISSIVE",
        }

    def split(self, line: str) -> list[str]:
        """Split one line (a header) into fields, honouring quotes, keeping spaces."""
        return next(csv.reader([line], delimiter=self.sep, quotechar=self.quote), [])


DEFAULT_DIALECT = Dialect()


# --------------------------------------------------------------------------
# Spark's CSV file source
# --------------------------------------------------------------------------


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    dialect: Dialect = DEFAULT_DIALECT,
    schema: T.StructType | str | None = None,
    trim: bool = False,
    **options: str,
) -> DataFrame:
    """Read delimited text with Spark's CSV source.

    Without ``schema`` types are inferred from all input (a full extra pass).
    With one, fields bind by position and the header line of each file is
    skipped, whatever it says.  Malformed rows are kept: missing or unparsable
    fields become NULL and extra fields are dropped.  ``.gz`` files are
    decompressed while scanning (one task per file: gzip cannot be split).
    """
    reader = spark.read.options(**dialect.reader_options(trim)).options(**options)
    reader = reader.option("header", dialect.header).option("encoding", dialect.charset)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def with_source_file(df: DataFrame, name: str = "file_name") -> DataFrame:
    """Tag each row of a file-source frame with the URI of the file it came from."""
    return df.withColumn(name, F.col("_metadata.file_path"))


# --------------------------------------------------------------------------
# Raw-zone records
# --------------------------------------------------------------------------


def read_raw_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every line of a landed raw zone, undecoded.

    Columns: ``file_name`` (URI of the landed file: the delivery's folder,
    whatever part the line sits in), ``delivery`` (the delivered file name,
    from the folder) and ``value`` (the line's bytes as a string column, with
    any ``\\r`` kept).  Lines are split on ``\\n`` only, so a carriage return
    inside a line is data.
    """
    landed_file = F.regexp_extract(F.col("_metadata.file_path"), r"^(.*)/part=[^/]*/[^/]*$", 1)
    return (
        spark.read.schema("value string, delivery string, part int")
        .option("lineSep", "\n")
        .text(raw_dir)
        .select(landed_file.alias("file_name"), "delivery", "value")
    )


def raw_records(
    spark: SparkSession,
    raw_dir: str,
    manifest: DataFrame,
    dialect: Dialect = DEFAULT_DIALECT,
) -> DataFrame:
    """Decoded data lines of a raw zone: ``file_name``, ``delivery``, ``value``.

    One trailing CR is dropped, blank lines are skipped, and so is every line
    equal to the header of its own file (the first line of each part and any
    repeat of it).  The per-file headers come from the landing manifest and
    are broadcast only when the file count allows it.
    """
    # Blank lines are found on the undecoded bytes (only bytes up to 0x20,
    # a trailing CR included), so only kept lines are decoded.
    lines = read_raw_lines(spark, raw_dir).filter(~is_blank("value"))
    if dialect.charset.upper() in ("ISO-8859-1", "LATIN1"):
        text = decode_latin1("value")
    else:
        text = F.decode(F.col("value").cast("binary"), dialect.charset)
    lines = lines.withColumn("value", drop_trailing_cr(text))
    headers = manifest.select(
        F.col("delivery").alias("h_delivery"),
        drop_trailing_cr(decode_latin1("header")).alias("h_value"),
    )
    headers = maybe_broadcast(headers)
    cond = (lines["delivery"] == headers["h_delivery"]) & (lines["value"] == headers["h_value"])
    return lines.join(headers, cond, "left_anti")


def header_fields(header: bytes | bytearray, dialect: Dialect = DEFAULT_DIALECT) -> list[str]:
    """Fields of a raw header line (one trailing CR dropped), decoded with the dialect."""
    text = bytes(header).decode(dialect.charset)
    if text.endswith("\r"):
        text = text[:-1]
    return dialect.split(text)


def field_struct(value: Column, n: int, dialect: Dialect, trim: bool, types: Sequence[str] | None = None) -> Column:
    """Parse a line column into a struct of fields ``c0..c<n-1>`` bound by position.

    Missing fields are NULL, extra fields are ignored, empty fields are NULL
    and values that do not fit their type become NULL.
    """
    types = list(types) if types is not None else ["string"] * n
    ddl = ", ".join(f"c{i} {t.upper()}" for i, t in enumerate(types))
    return F.from_csv(value, ddl, dialect.reader_options(trim))


def split_fields(
    records: DataFrame,
    names: Sequence[str],
    dialect: Dialect = DEFAULT_DIALECT,
    trim: bool = True,
    types: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Expand the ``value`` line column into named fields (and keep ``keep`` columns)."""
    s = field_struct(F.col("value"), len(names), dialect, trim, types)
    parsed = records.select(*keep, s.alias("_f"))
    return parsed.select(*keep, *[F.col(f"_f.c{i}").alias(n) for i, n in enumerate(names)])


# --------------------------------------------------------------------------
# Type inference
# --------------------------------------------------------------------------

# Narrowest type codes, ordered so that a wider code fits everything a
# narrower one does: the type of a column is the largest code of its values.
_TYPE_CODES = ("int", "bigint", "double", "string")


def type_code(v: Column) -> Column:
    """Code of the narrowest type fitting a (trimmed) text value: 0 NULL, 1 int ... 4 string.

    Patterns are tested before the wider casts, so text that is no number never
    reaches a failing one (whose error path is costly).  Most values are small
    whole numbers, which the cast to int tells faster than a pattern; it ignores
    space around a number, so the outer characters are checked.
    """
    bare = v.substr(1, 1).between("!", "~") & v.substr(-1, 1).between("!", "~")
    as_double = F.when(v.try_cast("double").isNotNull(), 3).otherwise(4)
    whole = (
        F.when(v.try_cast("int").isNotNull(), 1)
        .when(v.try_cast("bigint").isNotNull(), 2)
        .otherwise(as_double)
    )
    return (
        F.when(v.isNull(), 0)
        .when(v.try_cast("int").isNotNull() & bare, 1)
        .when(~v.rlike(DECIMAL_NUMBER), 4)
        .when(v.rlike(SIGNED_INTEGER), whole)
        .otherwise(as_double)
    )


def field_type_profile(
    records: DataFrame,
    n: int,
    dialect: Dialect = DEFAULT_DIALECT,
    by: Sequence[str] = (),
    skip: Sequence[int] = (),
) -> DataFrame:
    """Per position (and per ``by`` group): how many values are present and which types fit.

    Columns: ``*by``, ``position``, ``present`` and ``not_int``, ``not_long``,
    ``not_double`` (counts of present values that do not fit).  Fields are
    unpivoted to (position, value) pairs, each value gets its narrowest type
    code once, and the counts are aggregated with partial (map-side)
    aggregation, so only a few rows per position and task are shuffled.
    Positions to ``skip`` are left out.
    """
    s = field_struct(F.col("value"), n, dialect, trim=True)
    cells = F.array(
        *[F.struct(F.lit(i).alias("position"), F.col(f"_f.c{i}").alias("v")) for i in range(n) if i not in skip]
    )
    long = records.select(*by, s.alias("_f")).select(*by, F.inline(cells))
    code = long.select(*by, "position", type_code(F.col("v")).alias("t"))
    t = F.col("t")
    return code.groupBy(*by, "position").agg(
        F.count(F.when(t > 0, 1)).alias("present"),
        F.count(F.when(t > 1, 1)).alias("not_int"),
        F.count(F.when(t > 2, 1)).alias("not_long"),
        F.count(F.when(t > 3, 1)).alias("not_double"),
    )


def fitted_type() -> Column:
    """The narrowest type name fitting a :func:`field_type_profile` row."""
    return (
        F.when(F.col("present") == 0, "string")
        .when(F.col("not_int") == 0, "int")
        .when(F.col("not_long") == 0, "bigint")
        .when(F.col("not_double") == 0, "double")
        .otherwise("string")
    )


def infer_types(
    records: DataFrame, n: int, dialect: Dialect = DEFAULT_DIALECT, skip: Sequence[int] = ()
) -> list[str]:
    """Narrowest type fitting every non-empty value at each position.

    The candidates are ``int``, ``bigint``, ``double`` and ``string``, tried
    in that order; surrounding spaces are ignored and a position with no
    value at all is ``string``, and so are those to ``skip``.  Only ``n`` small
    rows reach the driver.
    """
    prof = field_type_profile(records, n, dialect, skip=skip).select("position", fitted_type().alias("t"))
    got = {r["position"]: r["t"] for r in prof.collect()}
    return [got.get(i, "string") for i in range(n)]


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


def schema_of(names: Sequence[str], types: Sequence[str]) -> T.StructType:
    """A nullable StructType from parallel name and type lists."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in zip(names, types)])


@dataclass(frozen=True)
class SampledSchema:
    """Names and types derived from one sample file."""

    headers: list[str]
    names: list[str]
    types: list[str]
    pinned: dict[str, str] = field(default_factory=dict)

    @property
    def struct(self) -> T.StructType:
        return schema_of(self.names, self.types)

    def ddl(self) -> str:
        """Text form, one ``name type`` pair per column, reusable by readers."""
        return self.struct.toDDL()
