"""Name cleaning and scalar conversions on hand-worked vectors, in both ANSI modes."""

from __future__ import annotations

import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeprep.functions.convert import code_prefix, decimal_comma, lenient_int
from lakeprep.functions.names import (
    check_names,
    dedupe_headers,
    sanitize,
    snake_case,
    staged_name,
)
from lakeprep.operators.columns import rename_columns, select_columns, with_constants, drop_columns

NAME_VECTORS = [
    ("Sobre Nome", "sobre_nome", "sobre_nome"),
    ("Sobre.Nome", "sobre_nome", "sobre_nome"),
    ("  sobre_nome  ", "__sobre_nome__", "sobre_nome"),
    ("sobre@nome", "sobre@nome", "sobre_nome"),
    ("_sobre_nome_", "_sobre_nome_", "sobre_nome"),
    ("média_mês", "média_mês", "media_mes"),
    ("CNAE 2.0 Classe", "cnae_2_0_classe", "cnae_2_0_classe"),
    ("Vl Remun Dezembro (SM)", "vl_remun_dezembro_(sm)", "vl_remun_dezembro_sm"),
    ("Vínculo Ativo 31/12", "vínculo_ativo_31/12", "vinculo_ativo_31_12"),
    ("a - b", "a_-_b", "a__b"),
    ("Nº", "nº", "no"),
    ("Straße", "straße", "straße"),
    ("Me\u0301dia", "me\u0301dia", "me_dia"),  # e followed by a combining acute accent
]


@pytest.mark.parametrize("raw,snake,clean", NAME_VECTORS)
def test_name_vectors(raw, snake, clean):
    assert snake_case(raw) == snake
    assert sanitize(snake_case(raw)) == clean
    assert staged_name(raw) == clean


def test_name_checks():
    with pytest.raises(ValueError):
        check_names(["%"], [staged_name("%")])
    with pytest.raises(ValueError):
        check_names(["Mês", "Mes"], [staged_name("Mês"), staged_name("Mes")])
    assert dedupe_headers(["A", "Tipo Estab", "Tipo Estab", ""]) == ["A", "Tipo Estab1", "Tipo Estab2", "_c3"]


@pytest.fixture(params=["true", "false"])
def ansi(request, spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


def _apply(spark, fn, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn("v")).collect()]


def test_code_prefix(ansi):
    assert _apply(ansi, code_prefix, [355030, 7], "v int") == [35, 7]
    assert _apply(ansi, code_prefix, [355030.0], "v double") == [35]
    assert _apply(ansi, code_prefix, ["012345", " 355030", "xx", None]) == [1, 3, None, None]


def test_lenient_int(ansi):
    vals = ["03", " 7 ", "+4", "1.5", "-0.75", ".5", "5.", "não", "", "-", "1e3", "1,5", "99999999999", None, "."]
    assert _apply(ansi, lenient_int, vals) == [3, 7, 4, 1, 0, 0, 5] + [None] * 8


def test_decimal_comma(ansi):
    vals = ["0001234,56", " 12,5 ", "-0,75", ",5", "5,", "1.5", "1e3", "1.234,56", "não", "", None]
    assert _apply(ansi, decimal_comma, vals) == [1234.56, 12.5, -0.75, 0.5, 5.0, 1.5, 1000.0] + [None] * 4


def test_column_operators(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, `b.c` int, d int")
    swapped = rename_columns(df, {"a": "d", "d": "a", 1: "bc", "absent": "x"})
    assert swapped.columns == ["d", "bc", "a"]
    assert select_columns(df, "b.c", 0).columns == ["b.c", "a"]
    out = with_constants(df, {"ano": 2020})
    assert dict(out.dtypes)["ano"] == "int" and out.first()["ano"] == 2020
    assert drop_columns(df, "d", "absent").columns == ["a", "b.c"]
    with pytest.raises(ValueError):
        rename_columns(df, {"a": "d"})


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=string.printable, max_size=30))
def test_cleaned_ascii_names_are_safe(name):
    clean = staged_name(name)
    assert " " not in clean and "." not in clean
    assert not clean.startswith("_") and not clean.endswith("_")
    assert not any("A" <= ch <= "Z" for ch in clean)


@settings(max_examples=300, deadline=None)
@given(st.from_regex(r"[a-z0-9]+(_[a-z0-9]+)*", fullmatch=True))
def test_clean_ascii_names_are_kept(name):
    assert staged_name(name) == name
