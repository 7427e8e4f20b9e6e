"""The table of every delivery day against staging that day's files anew."""

from __future__ import annotations

import os
from datetime import date

import pytest

from lakeprep.operators.explore import count_by
from lakeprep.plans.history import revision_history, revision_history_by_state
from lakeprep.plans.staging import staged

from tests import brute_force
from tests.compare import assert_df


def _by_state(folder: str) -> dict[int, dict]:
    """Per data delivery: rows and payroll by state."""
    lines = brute_force.file_lines(folder)
    first = int(brute_force.current_files(folder).file_id.iloc[0])
    names = [brute_force.clean(h) for h in brute_force.headers_of(lines[first][0])]
    at, pay_at = names.index("municipio"), names.index("vl_remun_dezembro_nom")
    out: dict[int, dict] = {}
    for file_id, own in lines.items():
        sums: dict = {}
        for line in brute_force.data_lines(own):
            v = brute_force.field_values(line, len(names))
            code = brute_force.typed(v[at], "int")
            state = sums.setdefault(None if code is None else int(str(code)[:2]), [0, 0.0])
            state[0] += 1
            state[1] += brute_force.decimal_comma(v[pay_at]) or 0.0
        out[file_id] = sums
    return out


def _plain(folder: str) -> list[dict]:
    files = brute_force.load(folder, "source_files").drop_duplicates("file_id")
    files = files[files.file_name.str.endswith((".txt", ".txt.gz"))].sort_values(["delivered_at", "file_id"])
    sums = _by_state(folder)
    states = {uf for i in files.file_id for uf in sums.get(i, {})}
    rows, before, known = [], {}, set()
    for day, own in files.groupby(files.delivered_at.dt.date):
        new = set(own.file_name) - known
        now = before | dict(zip(own.file_name, own.file_id))  # the day's last delivery of a name wins

        def count(files_then: dict, uf, names=None) -> int:
            kept = [i for name, i in files_then.items() if names is None or name in names]
            return sum(sums.get(i, {}).get(uf, [0])[0] for i in kept)

        for uf in states:
            payroll = sum(sums.get(i, {}).get(uf, [0, 0.0])[1] for i in now.values())
            revised = count(now, uf, known) - count(before, uf)
            rows.append(dict(day=day, uf=uf, n=count(now, uf), payroll=payroll,
                             new_files=count(now, uf, new), revised=revised))
        before, known = now, known | new
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_day_equals_staging_it_anew(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    found = revision_history_by_state(spark, tables)
    assert_df(found, _plain(tables))
    last = found.orderBy(found.day.desc()).first()["day"]
    now = {r["uf"]: r["n"] for r in found.collect() if r["day"] == last and r["n"]}
    assert now == {r["uf"]: r["n"] for r in count_by(staged(spark, tables), "uf").collect()}


def test_redeliveries_on_one_day_and_emptied_files(spark):
    # Made-up deliveries: "a" comes twice on the first day, and without rows on the third.
    deliveries = spark.sql("""
        SELECT * FROM VALUES (1, 'a', timestamp'2021-10-01 10:00:00Z'), (2, 'a', timestamp'2021-10-01 12:00:00Z'),
            (4, 'b', timestamp'2021-10-02 23:59:59Z'), (3, 'a', timestamp'2021-10-03 00:00:00Z')
        AS t(file_id, file_name, delivered_at)""")
    sums = spark.sql("""
        SELECT * FROM VALUES (1, 35, 5, 5, 9.0), (2, 35, 3, 1, 0.3), (2, NULL, 1, 0, 0.0), (4, 11, 2, 2, 7.5)
        AS t(file_id, uf, n, paid, payroll)""")
    days = [date(2021, 10, d) for d in (1, 2, 3)]
    expected = [(11, 0, 0, 0, 0), (35, 3, 0.3, 3, 0), (None, 1, 0, 1, 0)]
    expected = [(days[0], *r) for r in expected]
    expected += [(days[1], 11, 2, 7.5, 2, 0), (days[1], 35, 3, 0.3, 0, 0), (days[1], None, 1, 0, 0, 0)]
    expected += [(days[2], 11, 2, 7.5, 0, 0), (days[2], 35, 0, 0, 0, -3), (days[2], None, 0, 0, 0, -1)]
    found = revision_history(deliveries, sums)
    assert_df(found, [dict(zip(found.columns, r)) for r in expected])
