"""Company lookups: settling each id under a retry policy, and back-off waits.

A lookup service answers attempt ``n`` for a company id with an HTTP status,
an optional ``Retry-After`` header and a body. The policy:

* 200 with a JSON object body (even ``{}``): ``ok``, stop;
* 404: ``nao_encontrado``, stop;
* 429, 500, 502, 503, 504, a timeout, or 200 without an object body: retry,
  and ``erro`` once the attempts run out;
* any other status: ``erro``, stop.

``RecordedService`` treats a table of recorded answers as the service and settles
every id with one join and one aggregation, with no per-id Python. A service that is
called (``canteiro.operators.calls``) follows the same policy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canteiro.functions.json import is_json_object, parse_body

RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
OK = "ok"
NOT_FOUND = "nao_encontrado"
ERROR = "erro"
RETRY = "retry"

# Attempts per id: new ids, and ids retried after an error.
NEW_ID_ATTEMPTS = 3
RETRY_ATTEMPTS = 10

# Back-off: Retry-After (digits only) capped at 60 s; otherwise the step of the
# attempt plus up to 0.5 s of jitter, and 30 s once the steps are used up.
BACKOFF_STEPS_S = (1.0, 2.0, 4.0, 8.0, 16.0)
RETRY_AFTER_CAP_S = 60.0
BACKOFF_CAP_S = 30.0
JITTER_S = 0.5

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("cnpj", T.StringType()),
        T.StructField("status_consulta", T.StringType()),
        T.StructField("tentativas", T.IntegerType()),
        T.StructField("ultimo_http", T.IntegerType()),
        T.StructField("corpo", T.StringType()),
        T.StructField("data_consulta", T.TimestampNTZType()),
    ]
)


def attempt_outcome(http_status: Column | str, body: Column | str) -> Column:
    """ok, nao_encontrado, erro (all settle the id) or retry."""
    status = F.col(http_status) if isinstance(http_status, str) else http_status
    text = F.col(body) if isinstance(body, str) else body
    return (
        F.when(status.isNull(), F.lit(RETRY))
        .when((status == 200) & is_json_object(parse_body(text)), F.lit(OK))
        .when(status == 200, F.lit(RETRY))
        .when(status == 404, F.lit(NOT_FOUND))
        .when(status.isin(*RETRYABLE_STATUSES), F.lit(RETRY))
        .otherwise(F.lit(ERROR))
    )


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class RecordedService:
    """A table of recorded answers used as the lookup service.

    Attempt ``n`` for an id is answered by the row with that id and
    ``tentativa`` n; an attempt without a row is a timeout. Rows equal in id and
    attempt are copies, so either one may answer.
    """

    answers: DataFrame
    key: str = "cnpj"
    attempt: str = "tentativa"
    clock: Callable[[], dt.datetime] = field(default=_now)

    def classified(self, max_attempts: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """Answers with their outcome, limited to the first ``max_attempts`` and to ``keys``."""
        rows = self.answers.select(
            F.col(self.key).alias("cnpj"),
            F.col(self.attempt).cast("int").alias("tentativa"),
            F.col("http_status").cast("int").alias("http_status"),
            "retry_after",
            "corpo",
            F.col("recebido_em").cast("timestamp_ntz").alias("recebido_em"),
        ).where(F.col("tentativa") >= 1)
        if max_attempts is not None:
            rows = rows.where(F.col("tentativa") <= max_attempts)
        if keys is not None:
            rows = rows.join(keys, "cnpj", "left_semi")
        return rows.withColumn("resultado", attempt_outcome("http_status", "corpo"))

    def settle(self, keys: DataFrame, max_attempts: int) -> DataFrame:
        """One result row per key (``RESULT_SCHEMA``).

        Only the answers of the requested keys are read, and each key has at
        most ``max_attempts`` of them, so the aggregation per key is bounded.
        """
        if max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")
        keys = keys.select(F.col(self.key).alias("cnpj")).distinct()
        answers = self.classified(max_attempts, keys)
        settles = F.col("resultado") != RETRY
        settling_attempt = F.when(settles, F.col("tentativa"))
        last = F.col("tentativa") == max_attempts
        per_key = answers.groupBy("cnpj").agg(
            F.min(settling_attempt).alias("n_settle"),
            F.min_by(
                F.struct("resultado", "http_status", "corpo", "recebido_em"), settling_attempt
            ).alias("settled"),
            F.max(F.when(last, F.col("http_status"))).alias("http_last"),
            F.max(F.when(last, F.col("recebido_em"))).alias("time_last"),
        )
        clock = F.lit(self.clock()).cast("timestamp_ntz")
        joined = keys.join(per_key, "cnpj", "left")
        settled = F.col("n_settle").isNotNull()
        return joined.select(
            "cnpj",
            F.when(settled, F.col("settled.resultado")).otherwise(F.lit(ERROR)).alias("status_consulta"),
            F.coalesce("n_settle", F.lit(max_attempts)).cast("int").alias("tentativas"),
            F.when(settled, F.col("settled.http_status")).otherwise(F.col("http_last")).cast("int").alias("ultimo_http"),
            F.when(settled & (F.col("settled.resultado") == OK), F.col("settled.corpo")).alias("corpo"),
            F.coalesce(
                F.when(settled, F.col("settled.recebido_em")).otherwise(F.col("time_last")), clock
            ).alias("data_consulta"),
        )

    def attempts_to_settle(self) -> DataFrame:
        """Per recorded id, the first settling attempt with no cap, and its outcome."""
        answers = self.classified(None)
        settling_attempt = F.when(F.col("resultado") != RETRY, F.col("tentativa"))
        return answers.groupBy("cnpj").agg(
            F.min(settling_attempt).cast("int").alias("tentativas"),
            F.min_by("resultado", settling_attempt).alias("resultado"),
        )

    def waits(self, results: DataFrame, seed: int | None = None) -> DataFrame:
        """Back-off each settled key waited between its attempts.

        Each key has ``tentativas - 1`` waits, at most the attempt cap, so the
        per-key expansion is bounded by the policy, not by the data.
        """
        attempts_before_last = F.when(
            F.col("tentativas") > 1, F.sequence(F.lit(1), F.col("tentativas") - 1)
        )
        waits = results.select("cnpj", F.explode(attempts_before_last).alias("tentativa"))
        headers = self.classified(None).select("cnpj", "tentativa", "retry_after")
        headers = headers.groupBy("cnpj", "tentativa").agg(F.max("retry_after").alias("retry_after"))
        joined = waits.join(headers, ["cnpj", "tentativa"], "left")
        fixed = F.coalesce(F.col("retry_after").rlike("^[0-9]+$"), F.lit(False))
        steps = F.array(*(F.lit(s) for s in BACKOFF_STEPS_S))
        backoff = F.coalesce(F.get(steps, F.col("tentativa") - 1), F.lit(BACKOFF_CAP_S))
        # Each wait draws its own jitter before the per-key sums.
        drawn = joined.select(
            "cnpj",
            fixed.alias("fixed"),
            F.when(fixed, F.least(F.col("retry_after").cast("double"), F.lit(RETRY_AFTER_CAP_S)))
            .otherwise(F.least(backoff, F.lit(BACKOFF_CAP_S))).alias("wait_min"),
            F.when(fixed, F.least(F.col("retry_after").cast("double"), F.lit(RETRY_AFTER_CAP_S)))
            .otherwise(F.least(backoff + F.rand(seed) * JITTER_S, F.lit(BACKOFF_CAP_S))).alias("waited"),
        )
        per_key = drawn.groupBy("cnpj").agg(
            F.sum("wait_min").alias("espera_min"),
            F.count(F.when(~F.col("fixed"), 1)).cast("int").alias("aleatorias"),
            F.sum("waited").alias("espera_s"),
        )
        keys = results.select("cnpj")
        out = keys.join(per_key, "cnpj", "left")
        return out.select(
            "cnpj",
            F.coalesce("espera_min", F.lit(0.0)).alias("espera_min"),
            F.coalesce("aleatorias", F.lit(0)).cast("int").alias("aleatorias"),
            F.coalesce("espera_s", F.lit(0.0)).alias("espera_s"),
        )
