"""Lookup policy: outcomes per answer, settling ids, back-off and calling a service."""

import datetime as dt
import sys
import time

import pytest
from pyspark import cloudpickle
from canteiro.operators.lookup import RecordedService

# The scripted clients below run inside Spark tasks, which cannot import this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANSWERS = "cnpj string, tentativa int, http_status int, retry_after string, corpo string, recebido_em timestamp"
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def recorded(spark, rows):
    return RecordedService(spark.createDataFrame(rows, ANSWERS), clock=lambda: dt.datetime(2030, 1, 1))


def test_settle_cases(spark):
    rows = [
        # ok on the second attempt after a 503
        ("a", 1, 503, "2", None, at(0)), ("a", 2, 200, None, '{"razao_social": "A"}', at(1)),
        # 404 settles at once
        ("b", 1, 404, None, "not found", at(0)),
        # three timeouts-or-retries: attempt 2 has no row (a timeout)
        ("c", 1, 500, None, None, at(0)), ("c", 3, 429, None, None, at(2)),
        # success recorded only after the cap of 3
        ("d", 1, 500, None, None, at(0)), ("d", 2, 502, None, None, at(1)), ("d", 3, 504, None, None, at(2)),
        ("d", 4, 200, None, "{}", at(3)),
        # a permanent error stops; a later answer is ignored
        ("e", 1, 403, None, None, at(0)), ("e", 2, 200, None, "{}", at(1)),
    ]
    service = recorded(spark, rows)
    keys = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",), ("f",), ("a",)], "cnpj string")
    got = {r.cnpj: r for r in service.settle(keys, 3).collect()}
    assert set(got) == {"a", "b", "c", "d", "e", "f"}
    assert (got["a"].status_consulta, got["a"].tentativas, got["a"].ultimo_http) == ("ok", 2, 200)
    assert got["a"].corpo == '{"razao_social": "A"}' and got["a"].data_consulta == at(1)
    assert (got["b"].status_consulta, got["b"].tentativas, got["b"].corpo) == ("nao_encontrado", 1, None)
    assert (got["c"].status_consulta, got["c"].tentativas, got["c"].ultimo_http) == ("erro", 3, 429)
    assert (got["d"].status_consulta, got["d"].tentativas) == ("erro", 3)
    assert (got["e"].status_consulta, got["e"].tentativas, got["e"].ultimo_http) == ("erro", 1, 403)
    # No answer at all: three timeouts, stamped by the clock.
    assert (got["f"].status_consulta, got["f"].tentativas, got["f"].ultimo_http) == ("erro", 3, None)
    assert got["f"].data_consulta == dt.datetime(2030, 1, 1)
    more = {r.cnpj: r for r in service.settle(keys, 10).collect()}
    assert (more["d"].status_consulta, more["d"].tentativas) == ("ok", 4)


def test_settle_rejects_zero_attempts(spark):
    service = recorded(spark, [])
    with pytest.raises(ValueError):
        service.settle(spark.createDataFrame([], "cnpj string"), 0)


def test_waits_between_attempts(spark):
    rows = [("a", 1, 503, "5", None, at(0)), ("a", 2, 500, None, None, at(1)), ("a", 3, 200, None, "{}", at(2)),
            ("b", 1, 404, None, None, at(0))]
    service = recorded(spark, rows)
    keys = spark.createDataFrame([("a",), ("b",)], "cnpj string")
    got = {r.cnpj: r for r in service.waits(service.settle(keys, 3), seed=1).collect()}
    # a: 5 s (header) after attempt 1, then 2 s plus jitter after attempt 2.
    assert got["a"].espera_min == 7.0 and got["a"].aleatorias == 1
    assert 7.0 <= got["a"].espera_s <= 7.5
    assert (got["b"].espera_min, got["b"].aleatorias, got["b"].espera_s) == (0.0, 0, 0.0)
