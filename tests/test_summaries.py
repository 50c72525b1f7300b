"""Summaries over small tables with the rows worked out by hand, and groups against a plain search."""

import datetime as dt

import pytest

from canteiro.functions.numbers import area_value
from canteiro.operators.components import connected_components
from canteiro.plans.summaries import (
    built_area_by_state,
    ownership_groups,
    people_behind_works,
    profile_register,
    works_under_way,
)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_built_area_counts_a_repeated_work_once_per_state(spark, scratch):
    works = [("1", "SP", "2021-02-03"), ("1", "SP", "2021-05-05"), ("1", "RJ", "2021-02-03"), ("2", "SP", "2019-01-01"),
             (None, "SP", "2021-01-01")]
    write(spark, scratch, "obras", works, "obra_id string, uf string, data_registro string")
    areas = [("1", "casa", "1.234,5"), ("1", "casa", " 10.5 "), ("1", "casa", "x"), ("1", None, None), ("2", "casa", "7"), (None, "casa", "7")]
    write(spark, scratch, "obra_areas", areas, "obra_id string, destinacao string, metragem string")
    got = {tuple(r) for r in built_area_by_state(spark, scratch).collect()}
    assert got == {(uf, 2021, *rest) for uf in ("SP", "RJ") for rest in (("casa", 3, 1, 1245.0), (None, 1, 1, 0.0))}


@pytest.mark.parametrize("text, value", [
    ("1234,56", 1234.56), ("12.345.678,9", 12345678.9), ("1.234", 1.234), ("12.34,5", None), ("1,", None), ("", None), ("-1", None),
])
def test_area_value(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(area_value("t")).first()[0] == value


def test_components_of_chains_stars_and_loops(spark):
    import random

    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, None)]
    links += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    root = {n: n for link in links if None not in link and link[0] != link[1] for n in link}
    for _ in root:
        for a, b in links:
            if a in root and b in root:
                root[a] = root[b] = min(root[a], root[b])
    found = connected_components(spark.createDataFrame(links, "a int, b int"), "a", "b").collect()
    assert {r.node: r.root for r in found} == {n: r for n, r in root.items() if n != r} and len(found) == len({r.node for r in found})


def test_ownership_groups_add_up_their_works(spark, scratch):
    a, b, c, d = (str(n) * 14 for n in range(1, 5))  # made-up company ids
    works = [("1", a, "2021-01-01"), ("2", c, "2021-01-01"), ("3", c, "2021-01-01"), ("4", "123", "2021-01-01")]
    write(spark, scratch, "obras", works, "obra_id string, ni_responsavel string, data_registro string")
    write(spark, scratch, "empresas", [(d,)], "cnpj string")
    write(spark, scratch, "socios", [(b, a), (c, b), (c, b), (d, "***111111**"), (d, None)], "cnpj string, cnpj_cpf_do_socio string")
    got = {tuple(r) for r in ownership_groups(spark, scratch).collect()}
    assert got == {(a, a, 3, 3), (b, a, 3, 3), (c, a, 3, 3), (d, d, 1, 0)}


def test_works_under_way_count_each_work_once(spark, scratch):
    works = [
        ("1", "SP", "Ativa", "2021-01-10", None), ("1", "SP", "Ativa", "2021-01-10", None), ("1", "SP", "Paralisada", "2021-02-01", "2021-03-31"),
        ("2", "SP", None, "2021-01-31", "2021-03-31"), ("2", "SP", "Encerrada", "2021-03-01", "2021-05-02"),
        ("3", "SP", "Encerrada", "2021-02-01", "2021-02-28"), ("4", "SP", "Encerrada", "2021-02-02", "2021-02-01"),
        ("5", "SP", "ativa", "2021-02-02", None), (None, "SP", "Ativa", "2021-02-02", None), ("6", None, "Ativa", "2020-12-01", "x"),
    ]
    write(spark, scratch, "obras", works, "obra_id string, uf string, situacao string, data_inicio string, data_situacao string")
    got = {(r.uf, r.mes, r.iniciadas, r.paradas, r.em_andamento) for r in works_under_way(spark, scratch).collect()}
    assert got == {
        ("SP", dt.date(2021, 1, 1), 2, 0, 2), ("SP", dt.date(2021, 2, 1), 2, 1, 2), ("SP", dt.date(2021, 3, 1), 1, 2, 2),
        ("SP", dt.date(2021, 5, 1), 0, 1, 1), (None, dt.date(2020, 12, 1), 1, 0, 1),
    }


def test_people_are_found_through_companies_that_own_one_another(spark, scratch):
    a, b, c = (str(n) * 14 for n in range(1, 4))  # made-up company ids
    works = [("1", a, "2021-01-01"), ("2", c, "2021-01-01")]
    write(spark, scratch, "obras", works, "obra_id string, ni_responsavel string, data_registro string")
    partners = [(a, "B", b), (b, "A", a), (b, "C", c), (c, "C", c), (c, "Ana", None), (b, "Ana", None), (b, "Ana", "***1**"), (a, None, None), (c, None, "")]
    write(spark, scratch, "socios", partners, "cnpj string, nome_socio string, cnpj_cpf_do_socio string")
    got = [tuple(r) for r in people_behind_works(spark, scratch).collect()]
    assert set(got) == {(a, "Ana", None, 2), (a, "Ana", "***1**", 2), (a, None, "", 3), (c, "Ana", None, 1), (c, None, "", 1)}
    assert len(got) == 5


def test_profile_of_each_column(spark, scratch):
    write(spark, scratch, "obras", [("b", None), ("b", None), ("a", None), ("a", None), (" \n", None), ("2021-02-30", None), ("2021-02-28", None)], "x string, y string")
    write(spark, scratch, "obra_areas", [], "metragem string, linha long")
    got = {tuple(r) for r in profile_register(spark, scratch).collect()}
    assert got == {
        ("obras", "x", 7, 0, 1, 5, "a", 2, 1, 0, 1, 10), ("obras", "y", 7, 7, 0, 0, None, 0, 0, 0, None, None),
        ("obra_areas", "metragem", 0, 0, 0, 0, None, 0, 0, 0, None, None),
    }
