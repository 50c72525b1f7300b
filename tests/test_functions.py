"""Scalar column functions: id cleaning, dates, numbers and JSON bodies."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from canteiro.functions import (
    body_kind,
    canonical_company_id,
    digits_or_null,
    iso_date_prefix,
    number_or_zero,
    registration_date,
    strip_non_digits,
    text_fields,
)
from canteiro.functions.json import number_field_or_zero, object_key_count, parse_body


def one_column(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_strip_non_digits(spark):
    got = one_column(spark, ["12.345.678/0001-90", None, "abc", " 1 2 ", "١٢3"], strip_non_digits)
    # Only ASCII digits count; Arabic-Indic digits are dropped.
    assert got == ["12345678000190", None, "", "12", "3"]


def test_canonical_company_id_pads_and_never_truncates(spark):
    got = one_column(spark, ["1234567800019", None, "", "123456789012345", "12.345.678/0001-90"],
                     canonical_company_id)
    assert got == ["01234567800019", "0" * 14, "0" * 14, "123456789012345", "12345678000190"]


def test_digits_or_null(spark):
    got = one_column(spark, ["01310-100", "", "   ", None, "sem cep", "70.040-010"], digits_or_null)
    assert got == ["01310100", None, None, None, None, "70040010"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2021-03-04", dt.date(2021, 3, 4)),
        ("2021-03-04T10:00:00", dt.date(2021, 3, 4)),
        ("2021-03-04 00:00:00", dt.date(2021, 3, 4)),
        (" 2021-03-04", None),  # not trimmed
        ("04/03/2021", None),
        ("2021-02-30", None),
        ("2021", None),
        ("", None),
        (None, None),
    ],
)
def test_iso_date_prefix(spark, text, expected):
    assert one_column(spark, [text], iso_date_prefix) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2020-01-01", dt.date(2020, 1, 1)),
        ("2020/01/05", dt.date(2020, 1, 5)),
        ("2021-06-07 00:00:00", dt.date(2021, 6, 7)),
        ("2020-02-30", None),
        ("2020-13-01", None),
        ("05/01/2020", None),
        ("2020", None),
        ("2020-03", None),
        ("n/d", None),
        ("2020-01/05", None),
        ("", None),
        (None, None),
    ],
)
def test_registration_date(spark, text, expected):
    assert one_column(spark, [text], registration_date) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1500.50", 1500.5),
        (" 42 ", 42.0),
        ("-3e2", -300.0),
        ("1,5", 0.0),
        ("1.234,56", 0.0),
        ("NaN", 0.0),
        ("inf", 0.0),
        ("", 0.0),
        ("abc", 0.0),
        (None, 0.0),
        (".5", 0.5),
    ],
)
def test_number_or_zero(spark, text, expected):
    assert one_column(spark, [text], number_or_zero) == [expected]


def test_body_kind(spark):
    bodies = ['{"a": 1}', "[]", "null", "", "   ", None, "<html>", '{"a": ', '"x"', "7", "true", "{}"]
    got = one_column(spark, bodies, body_kind)
    assert got == ["objeto", "lista", "nulo", "vazio", "vazio", "vazio", "invalido", "invalido",
                   "texto", "numero", "booleano", "objeto"]


def test_text_and_number_fields(spark):
    df = spark.createDataFrame(
        [('{"n": "abc", "c": 12.5, "d": null, "o": {"k": 123.0, "a": [1]}}',),
         ('{"c": "1500.50"}',), ('{"c": "1,5"}',), ('{"c": true}',), ('{"c": "NaN"}',)],
        "b string",
    )
    v = parse_body("b")
    rows = df.select(
        text_fields("b", ["n", "d", "o", "missing"]).alias("t"), number_field_or_zero(v, "c").alias("c"),
    ).collect()
    assert tuple(rows[0].t) == ("abc", None, '{"k":123.0,"a":[1]}', None) and rows[0].c == 12.5
    assert [r.c for r in rows[1:]] == [1500.5, 0.0, 0.0, 0.0]


def test_repeated_key_last_wins_and_key_count(spark):
    df = spark.createDataFrame([('{"a": 1, "a": 2, "b": 3}',), ("[1]",)], "b string")
    v = parse_body("b")
    rows = df.select(text_fields("b", ["a"])["a"].alias("a"), object_key_count(v).alias("k")).collect()
    assert (rows[0].a, rows[0].k) == ("2", 2)
    assert rows[1].k is None


def test_registration_date_needs_a_real_clock_and_no_line_break(spark):
    texts = ["2021-03-04 23:59:59", "2021-03-04T07:00", "2021-03-04 99:99", "2021-03-04 24:00", "2021-03-04\n"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [str(r[0]) for r in rows.orderBy("i").select(registration_date("t")).collect()]
    assert got == ["2021-03-04"] * 2 + ["None"] * 3
