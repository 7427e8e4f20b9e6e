"""Plain-Python staging of the delivery tables, written straight from the rules.

No Spark: the listing and lines are read with pyarrow, every line is handled
in a loop, and the result is a pandas frame.  Tests compare the Spark jobs with
it on the small test folders.
"""

from __future__ import annotations

import csv
import re
import unicodedata
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq

SIGNED_DECIMAL = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$")
DECIMAL_NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
INTEGER = re.compile(r"^[+-]?\d+$")


def load(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{folder}/{name}.parquet").to_pandas()


def current_files(folder: str) -> pd.DataFrame:
    f = load(folder, "source_files").drop_duplicates("file_id")
    f = f[f.file_name.str.endswith(".txt") | f.file_name.str.endswith(".txt.gz")]
    f = f.sort_values(["delivered_at", "file_id"]).groupby("file_name").tail(1)
    return f.sort_values("file_id").reset_index(drop=True)


def file_lines(folder: str) -> dict[int, list[bytes]]:
    lines = load(folder, "source_lines").sort_values(["file_id", "line_no"])
    out: dict[int, list[bytes]] = {}
    for fid, b in zip(lines.file_id, lines.line):
        out.setdefault(int(fid), []).append(bytes(b))
    return out


def text(b: bytes) -> str:
    s = b.decode("latin-1")
    return s[:-1] if s.endswith("\r") else s


def split(s: str) -> list[str]:
    return next(csv.reader([s], delimiter=";", quotechar='"'))


def data_lines(lines: list[bytes]) -> list[str]:
    header = text(lines[0])
    return [
        text(b) for b in lines[1:]
        if text(b).strip() != "" and text(b) != header
    ]


def clean(name: str) -> str:
    s = name.lower().replace(" ", "_").replace(".", "_").strip()
    s = re.sub(r"[^\w]", "_", s).strip("_").replace("__", "_")
    s = unicodedata.normalize("NFKD", s)
    return "".join(c for c in s if not unicodedata.combining(c))


def headers_of(line: bytes) -> list[str]:
    h = split(text(line))
    counts = Counter(h)
    return [f"{x}{i}" if counts[x] > 1 else x for i, x in enumerate(h)]


def infer(values: list[str | None]) -> str:
    vals = [v.strip() for v in values if v is not None and v.strip() != ""]
    if not vals:
        return "string"

    def fits(v, lo, hi):
        return bool(INTEGER.match(v)) and lo <= int(v) <= hi

    if all(fits(v, -(2**31), 2**31 - 1) for v in vals):
        return "int"
    if all(fits(v, -(2**63), 2**63 - 1) for v in vals):
        return "bigint"
    if all(DECIMAL_NUMBER.match(v) for v in vals):
        return "double"
    return "string"


def field_values(line: str, n: int) -> list[str | None]:
    f = split(line)[:n]
    f += [None] * (n - len(f))
    return [None if v is None or v.strip() == "" else v for v in f]


def typed(v: str | None, t: str):
    if v is None:
        return None
    v = v.strip()
    if t in ("int", "bigint"):
        if not INTEGER.match(v):
            return None
        x = int(v)
        limit = 2**31 if t == "int" else 2**63
        return x if -limit <= x < limit else None
    if t == "double":
        try:
            return float(v)
        except ValueError:
            return None
    return v


def lenient_int(v: str | None):
    if v is None or not SIGNED_DECIMAL.match(v):
        return None
    s = v.strip()
    neg = s.startswith("-")
    s = s.lstrip("+-")
    whole = s.split(".")[0] or "0"
    x = -int(whole) if neg else int(whole)
    return x if -(2**31) <= x < 2**31 else None


def decimal_comma(v: str | None):
    if v is None:
        return None
    try:
        return float(v.strip().replace(",", "."))
    except ValueError:
        return None


def stage(folder: str) -> pd.DataFrame:
    """The staged rows (without the lineage column), plus ``source_name``."""
    names, records = stage_rows(folder)
    return pd.DataFrame.from_records(records, columns=names + ["ano", "uf", "source_name"])


def stage_rows(folder: str) -> tuple[list[str], list[dict]]:
    """Column names and staged rows as dicts (NULL is None), plus ``source_name``."""
    files = current_files(folder)
    lines = file_lines(folder)
    sample = lines[int(files.file_id.iloc[0])]
    names = [clean(h) for h in headers_of(sample[0])]
    n = len(names)
    sample_rows = [field_values(s, n) for s in data_lines(sample)]
    types = [infer([r[i] for r in sample_rows]) for i in range(n)]
    records = []
    for fid, fname in zip(files.file_id, files.file_name):
        for s in data_lines(lines.get(int(fid), [b""])):
            vals = field_values(s, n)
            row = {}
            for name, t, v in zip(names, types, vals):
                if name == "mes_desligamento":
                    row[name] = lenient_int(v)
                elif name.startswith("vl_"):
                    row[name] = decimal_comma(v)
                else:
                    row[name] = typed(v, t)
            muni = row.get("municipio")
            prefix = None if muni is None else str(muni)[:2]
            try:
                row["uf"] = int(prefix) if prefix is not None else None
            except ValueError:
                row["uf"] = None
            row["ano"] = 2020
            row["source_name"] = fname
            records.append(row)
    return names, records
