"""Column-name cleaning.

Delimited deliveries come with human headers ("Vl Remun Média (SM)",
"CNAE 2.0 Classe", a header text repeated twice).  Staging turns them into
safe lower-case identifiers.  Renaming is metadata only: these helpers act on
the list of names held by the Spark driver and never touch cell values.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_NON_WORD = re.compile(r"[^\w]")


def dedupe_headers(headers: Sequence[str]) -> list[str]:
    """Append the 0-based position to every occurrence of a repeated header.

    The comparison is exact (case and accents count).  An empty header becomes
    ``_c<position>``, the name Spark's CSV reader gives it.
    """
    counts = Counter(headers)
    out = []
    for pos, name in enumerate(headers):
        if name == "":
            out.append(f"_c{pos}")
        elif counts[name] > 1:
            out.append(f"{name}{pos}")
        else:
            out.append(name)
    return out


def snake_case(name: str) -> str:
    """Lower-case a name; spaces and dots become underscores."""
    return name.lower().replace(" ", "_").replace(".", "_")


def sanitize(name: str) -> str:
    """Remove punctuation and accents from a name.

    Steps, in order: trim; every character outside Unicode word characters
    becomes ``_``; strip edge underscores; one left-to-right pass that turns
    ``__`` into ``_`` (so ``a - b`` ends as ``a__b``); compatibility
    decomposition with combining marks dropped (``º`` gives ``o``, ``ß``
    stays).
    """
    s = name.strip()
    s = _NON_WORD.sub("_", s)
    s = s.strip("_")
    s = s.replace("__", "_")
    s = unicodedata.normalize("NFKD", s)
    return "".join(ch for ch in s if not unicodedata.combining(ch))


def staged_name(header: str) -> str:
    """The staged column name for one (already de-duplicated) header."""
    return sanitize(snake_case(header))


def name_status(names: Sequence[str]) -> list[str]:
    """'ok', 'empty' or 'collision' for each cleaned name."""
    counts = Counter(names)
    return ["empty" if n == "" else "collision" if counts[n] > 1 else "ok" for n in names]


def check_names(originals: Sequence[str], cleaned: Sequence[str]) -> None:
    """Raise ``ValueError`` naming the headers that clean to empty or clashing names."""
    bad = [
        f"{o!r} -> {c!r} ({s})"
        for o, c, s in zip(originals, cleaned, name_status(cleaned))
        if s != "ok"
    ]
    if bad:
        raise ValueError("column names do not clean to unique identifiers: " + "; ".join(bad))


def _rename_all(df: DataFrame, fn) -> DataFrame:
    new = [fn(c) for c in df.columns]
    check_names(df.columns, new)
    return df.toDF(*new)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Lower-case all column names; spaces and dots become ``_``."""
    return _rename_all(df, snake_case)


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Strip punctuation and accents from all column names."""
    return _rename_all(df, sanitize)


@pandas_udf(T.StringType())
def staged_name_udf(headers: pd.Series) -> pd.Series:
    """Vectorised :func:`staged_name` for tables of header texts."""
    return headers.map(lambda h: None if h is None else staged_name(h))


def staged_name_col(header: Column) -> Column:
    """Column expression giving the staged name of a header column."""
    return staged_name_udf(header)


def dedupe_header_col(header: Column, position: Column, occurrences: Column) -> Column:
    """Column form of :func:`dedupe_headers` given each header's occurrence count."""
    return (
        F.when(header == "", F.concat(F.lit("_c"), position.cast("string")))
        .when(occurrences > 1, F.concat(header, position.cast("string")))
        .otherwise(header)
    )
