"""Scalar conversions used by staging.

All are native Spark column expressions (they stay inside whole-stage
codegen) and give the same answer with ANSI mode on or off: every cast is a
``try_cast`` so unparsable text becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number with optional surrounding white space: "7", " +4 ",
# "1.5", "5.", ".5".  A lone "." does not match.
SIGNED_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"

# A signed whole number, as an integer reader accepts it: "007", "+4", "-12".
SIGNED_INTEGER = r"^[+-]?\d+$"

# A decimal number with an optional exponent: "1.5", "-.5", "5.", "1e3".
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_prefix(c: Column | str, width: int = 2) -> Column:
    """Parent code from the first ``width`` characters of a code.

    Textual, not arithmetic: 355030 gives 35, 7 gives 7, '012345' gives 1.
    Used to derive the state key from a municipality code.
    """
    return F.substring(_col(c).cast("string"), 1, width).try_cast("int")


def lenient_int(c: Column | str) -> Column:
    """Integer part of a signed decimal number, else NULL.

    ' 7 ' gives 7, '1.5' gives 1, '-0.75' gives 0, '.' and 'não' give NULL,
    and values outside the 32-bit range give NULL.
    """
    s = _col(c).cast("string")
    parsed = s.try_cast("decimal(38,18)").try_cast("int")
    return F.when(s.rlike(SIGNED_DECIMAL), parsed)


def decimal_comma(c: Column | str) -> Column:
    """Parse decimal-comma text ('0001234,56') as a double.

    Every comma becomes a dot, so a thousands separator ('1.234,56') makes the
    value unparsable and it becomes NULL.  Surrounding spaces are ignored.
    """
    return F.replace(_col(c).cast("string"), F.lit(","), F.lit(".")).try_cast("double")


def is_blank(c: Column | str) -> Column:
    """True for an empty line or one holding only white space or control characters."""
    return _col(c).rlike(r"^[\x00-\x20]*$")


def drop_trailing_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    return F.regexp_replace(_col(c), "\r$", "")


def decode_latin1(c: Column | str) -> Column:
    """Decode raw bytes (binary, or a string holding undecoded bytes) as ISO-8859-1."""
    return F.decode(_col(c).cast("binary"), "ISO-8859-1")
