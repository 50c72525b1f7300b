"""Shaping response bodies into company and partner rows."""

import datetime as dt

from canteiro.operators.shaping import company_rows, company_table_rows, partner_rows, partner_table_rows
from canteiro.schemas import COMPANY_COLUMNS, PARTNER_COLUMNS
from conftest import values

# Bodies shaped like the service's answers; all names and ids are made up for the test.
FULL = (
    '{"cnpj": "99999999999999", "razao_social": "OBRAS LTDA", "nome_fantasia": null, '
    '"capital_social": "1500.50", "cep": "01.310-100", "ddd_telefone_1": "(11) 5555-0000", '
    '"descricao_situacao_cadastral": "ATIVA", "descricao_identificador_matriz_filial": "MATRIZ", '
    '"data_inicio_atividade": "2001-02-03T00:00:00", "uf": "SP", "extra": [1, 2], '
    '"qsa": [{"nome_socio": "ANA", "cnpj_cpf_do_socio": "***000000**", "data_entrada_sociedade": "2010-05-06"}, '
    '{"nome_socio": "ANA", "cnpj_cpf_do_socio": "***000000**", "data_entrada_sociedade": "2010-05-06"}, '
    'null, 7, {}, {"nome_socio": "BETO", "data_entrada_sociedade": "06/05/2010"}]}'
)


def answers(spark, rows):
    return spark.createDataFrame(rows, "cnpj string, corpo string")


def test_company_rows_from_object_bodies_only(spark):
    df = answers(spark, [("00000000000191", FULL), ("2", "[]"), ("3", "null"), ("4", "<html>"),
                         ("5", '{"capital_social": 12}'), ("6", "{}"), ("7", '{"capital_social": "1,5"}')])
    got = {r.cnpj: r for r in company_rows(df).collect()}
    assert set(got) == {"00000000000191", "5", "6", "7"}
    a = got["00000000000191"]
    assert a.razao_social == "OBRAS LTDA" and a.nome_fantasia is None
    assert a.capital_social == 1500.5 and a.cep == "01310100" and a.telefone_1 == "1155550000"
    assert a.situacao_cadastral == "ATIVA" and a.tipo_estabelecimento == "MATRIZ"
    assert a.data_abertura == dt.date(2001, 2, 3) and a.telefone_2 is None
    assert (got["5"].capital_social, got["6"].capital_social, got["7"].capital_social) == (12.0, 0.0, 0.0)


def test_partner_rows_skip_non_objects_and_repeats(spark):
    df = answers(spark, [("1", FULL), ("2", '{"qsa": null}'), ("3", '{"razao_social": "X"}'),
                         ("4", '{"qsa": 7}'), ("5", '{"qsa": []}'), ("6", "[]")])
    got = values(partner_rows(df), *PARTNER_COLUMNS)
    assert got == [
        ("1", "ANA", "***000000**", None, dt.date(2010, 5, 6), None),
        ("1", "BETO", None, None, None, None),
        ("1", None, None, None, None, None),
    ]


def test_values_that_are_not_texts_keep_their_json(spark):
    body = """{"numero": 123.0, "bairro": {"z": 1, "a": 2}, "uf": true, "email": "a", "email": null, "cep": 1310100,
        "qsa": ["{}", {"nome_socio": 7.0, "faixa_etaria": "1", "faixa_etaria": "2"}, [{}]]}"""
    company = company_rows(answers(spark, [("1", body)])).first()
    assert (company.numero, company.bairro, company.uf, company.email) == ("123.0", '{"z":1,"a":2}', "true", None)
    assert company.cep == "1310100"
    assert values(partner_rows(answers(spark, [("1", body)])), *PARTNER_COLUMNS) == [("1", "7.0", None, None, None, "2")]


def test_table_rows_of_results(spark):
    results = spark.createDataFrame(
        [("1", "ok", 1, 200, FULL, dt.datetime(2024, 1, 1)), ("2", "erro", 3, 500, None, dt.datetime(2024, 1, 2)),
         ("3", "nao_encontrado", 1, 404, None, dt.datetime(2024, 1, 3))],
        "cnpj string, status_consulta string, tentativas int, ultimo_http int, corpo string, data_consulta timestamp_ntz",
    )
    companies = {r.cnpj: r for r in company_table_rows(results).collect()}
    assert company_table_rows(results).columns == COMPANY_COLUMNS
    assert companies["1"].razao_social == "OBRAS LTDA" and companies["1"].status_consulta == "ok"
    failed = companies["2"]
    assert failed.capital_social == 0.0 and failed.razao_social is None and failed.status_consulta == "erro"
    assert failed.data_consulta == dt.datetime(2024, 1, 2)
    partners = partner_table_rows(results)
    assert partners.columns == PARTNER_COLUMNS
    assert {r.cnpj for r in partners.collect()} == {"1"}
