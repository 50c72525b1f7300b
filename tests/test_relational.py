"""Latest-row window, the base-table join, the date cutoff and key filters."""

import datetime as dt

from canteiro.operators.relational import (
    attach_latest_child,
    distinct_company_keys,
    keys_with_status,
    latest_per_key,
    registered_since,
    without_stored_row,
)
from conftest import values


def test_latest_per_key_takes_highest_order_whole_row(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, None), ("a", 2, "z"), ("b", 5, "y"), (None, 7, "n"), (None, 8, "m")],
        "k string, o long, v string",
    )
    assert values(latest_per_key(df, "k", "o")) == [("a", 3, None), ("b", 5, "y"), (None, 8, "m")]


def test_attach_latest_child_left_join_without_fanout(spark):
    parents = spark.createDataFrame(
        [("001", "p1"), ("001", "p1"), ("002", "p2"), (None, "p3"), ("1", "p4")],
        "id string, nome string",
    )
    children = spark.createDataFrame(
        [("001", 1, "old", "c"), ("001", 9, "new", "d"), ("002 ", 4, "space", "e"),
         (None, 5, "nullkey", "f"), ("1", 2, "short", "g")],
        "id string, linha long, categoria string, nome string",
    )
    got = attach_latest_child(parents, children, "id", "linha")
    assert got.columns == ["id", "nome", "categoria", "nome_1"]
    # Duplicate parents stay duplicated; keys compare as exact text; NULL never matches.
    assert values(got) == [
        ("001", "p1", "new", "d"), ("001", "p1", "new", "d"), ("002", "p2", None, None),
        ("1", "p4", "short", "g"), (None, "p3", None, None),
    ]


def test_registered_since_keeps_text_and_drops_unreadable(spark):
    df = spark.createDataFrame(
        [("2019-12-31",), ("2020-01-01",), ("2020/06/01",), ("01/02/2021",), ("2022-02-30",), (None,), ("2023",)],
        "d string",
    )
    got = registered_since(df, "d", dt.date(2020, 1, 1))
    assert got.columns == ["d"]
    assert values(got) == [("2020-01-01",), ("2020/06/01",)]


def test_distinct_company_keys_collapse_spellings(spark):
    df = spark.createDataFrame(
        [("12.345.678/0001-90",), ("12345678000190",), (" 12345678000190 ",), ("1234567800019",),
         ("123456789012345",), ("12345678901",), (None,), ("abc",), ("12345678 000191",)],
        "ni string",
    )
    got = distinct_company_keys(df, "ni")
    assert values(got) == [("12345678000190",), ("12345678000191",)]


def test_pending_and_status_keys(spark):
    keys = spark.createDataFrame([("1",), ("2",), ("3",)], "cnpj string")
    stored = spark.createDataFrame(
        [("1", "ok"), ("2", "erro"), ("4", "erro"), (None, "erro"), ("5", "nao_encontrado")],
        "cnpj string, status_consulta string",
    )
    assert values(without_stored_row(keys, stored)) == [("3",)]
    assert values(keys_with_status(stored, "erro")) == [("2",), ("4",)]
