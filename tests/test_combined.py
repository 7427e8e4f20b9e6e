"""Files with different column sets, registered as one table, against a plain count."""

from __future__ import annotations

import os

import pytest

from lakeprep.plans.combined import catalog_combined_schema

from tests import brute_force
from tests.compare import assert_df


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_columns_of_all_files(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    names, rows = brute_force.stage_rows(tables)
    lines = brute_force.file_lines(tables)
    files = brute_force.current_files(tables)
    reach = {
        name: len(brute_force.split(brute_force.text(lines[int(i)][0])))
        for i, name in zip(files.file_id, files.file_name)
        if int(i) in lines
    }
    expected = [dict(column=c, missing_in=0, non_null=len(rows)) for c in ("file_name", "ano")]
    expected += [dict(column="uf", missing_in=0, non_null=sum(r["uf"] is not None for r in rows))]
    for at, name in enumerate(names):
        non_null = sum(r[name] is not None and reach[r["source_name"]] > at for r in rows)
        expected.append(dict(column=name, missing_in=sum(n <= at for n in reach.values()), non_null=non_null))
    assert_df(catalog_combined_schema(spark, tables), expected)
