"""Company keys of the base works, and reports built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.operators.relational import (
    DEFAULT_CUTOFF,
    distinct_company_keys,
    keys_with_status,
    registered_since,
    with_company_key,
    without_stored_row,
)
from canteiro.functions.text import strip_non_digits
from canteiro.plans.sql import BASE_ROWS_SQL, KEYED_BASE_ROWS_SQL
from canteiro.plans.store import TableStore, Write
from canteiro.session import fresh_folder
from canteiro.sources.tables import COMPANIES, PARTNERS, WORKS, read_table

# Size of the distinct-count sketches (HyperLogLog with 2^18 buckets): about
# 0.2% relative standard error, in a buffer of at most 256 KB per task.
SKETCH_LG_K = 18


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K) -> F.Column:
    """Estimated distinct count of ``col`` from a mergeable HyperLogLog sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def base_rows(works: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Works registered since ``cutoff``, with the date read as ``data_registro_dt``."""
    return registered_since(works, "data_registro", cutoff, keep_date_as="data_registro_dt")


def keyed_base_rows(works: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Base rows whose responsible id keeps 14 digits, with them as ``cnpj``."""
    return with_company_key(base_rows(works, cutoff), "ni_responsavel")


def responsible_keys(works: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Distinct 14-digit company ids of the base works."""
    return distinct_company_keys(base_rows(works, cutoff), "ni_responsavel")


def pending_company_keys(works: DataFrame, companies: DataFrame,
                         cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Company ids of base works with no stored row in any status."""
    return without_stored_row(responsible_keys(works, cutoff), companies)


def valid_responsible_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct 14-digit company ids of the parties responsible for base works."""
    return responsible_keys(read_table(spark, folder, WORKS))


def pending_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Company ids of base works that still need a lookup."""
    return pending_company_keys(read_table(spark, folder, WORKS), read_table(spark, folder, COMPANIES))


def retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Company ids whose stored lookup ended in ``erro``."""
    return keys_with_status(read_table(spark, folder, COMPANIES), "erro")


def estimate_pending_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of pending company ids, from a distinct-count sketch."""
    works = read_table(spark, folder, WORKS)
    companies = read_table(spark, folder, COMPANIES)
    keys = keyed_base_rows(works).select("cnpj")
    pending = keys.join(companies.select("cnpj"), "cnpj", "left_anti")
    return pending.agg(
        approx_distinct("cnpj").alias("pendentes_estimados")
    )


def approx_distinct_responsibles_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct valid responsible ids per state of the works."""
    keyed = keyed_base_rows(read_table(spark, folder, WORKS))
    return keyed.groupBy("uf").agg(
        approx_distinct("cnpj").alias("ids_estimados")
    )


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """One row: how many base-work company ids are looked up, per outcome."""
    keys = responsible_keys(read_table(spark, folder, WORKS))
    stored = read_table(spark, folder, COMPANIES).select("cnpj", "status_consulta")
    joined = keys.join(stored, "cnpj", "left")
    status = F.col("status_consulta")
    return joined.agg(
        F.count(F.lit(1)).alias("ids"),
        F.count(F.when(status == "ok", 1)).alias("ok"),
        F.count(F.when(status == "nao_encontrado", 1)).alias("nao_encontrado"),
        F.count(F.when(status == "erro", 1)).alias("erro"),
        F.count(F.when(status.isNull(), 1)).alias("pendentes"),
    )


def responsible_id_reason(id_column: str = "ni_responsavel") -> F.Column:
    """Why a responsible id cannot be looked up, or NULL when it can."""
    digits = strip_non_digits(id_column)
    n = F.length(digits)
    return (
        F.when(F.col(id_column).isNull(), F.lit("nulo"))
        .when(n == 0, F.lit("sem_digitos"))
        .when(n == 11, F.lit("cpf"))
        .when(n < 14, F.lit("curto"))
        .when(n > 14, F.lit("longo"))
    )


def quarantine_rejected_ids(store: TableStore, works: DataFrame) -> DataFrame:
    """Write the base rows whose responsible id cannot be looked up, with a reason."""
    rejected = (
        base_rows(works)
        .drop("data_registro_dt")
        .withColumn("motivo", responsible_id_reason())
        .where(F.col("motivo").isNotNull())
    )
    store.commit("quarantine_responsible_ids", [Write("quality", "responsaveis_rejeitados", rejected)])
    return store.read("quality", "responsaveis_rejeitados")


def rejected_responsible_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine report: base works whose responsible id cannot be looked up, by reason."""
    store = TableStore(spark, fresh_folder(spark, "quarantine"))
    rejected = quarantine_rejected_ids(store, read_table(spark, folder, WORKS))
    digits = strip_non_digits("ni_responsavel")
    return rejected.groupBy("motivo").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct(F.when(digits != "", digits)).alias("valores"),
    )


def works_per_responsible(spark: SparkSession, folder: str) -> DataFrame:
    """Base works per company id, with first and last registration dates."""
    keyed = keyed_base_rows(read_table(spark, folder, WORKS))
    return keyed.groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("obras"),
        F.count_distinct("obra_id").alias("obras_distintas"),
        F.min("data_registro_dt").alias("primeiro_registro"),
        F.max("data_registro_dt").alias("ultimo_registro"),
    )


def registrations_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Base works per month of registration."""
    rows = base_rows(read_table(spark, folder, WORKS))
    return rows.groupBy(F.date_format("data_registro_dt", "yyyy-MM").alias("mes")).agg(
        F.count(F.lit(1)).alias("obras"),
        F.count_distinct("obra_id").alias("obras_distintas"),
    )


def works_with_company(spark: SparkSession, folder: str) -> DataFrame:
    """Each keyed base work with the stored lookup result of its company."""
    keyed = keyed_base_rows(read_table(spark, folder, WORKS)).select("obra_id", "cnpj")
    stored = read_table(spark, folder, COMPANIES).select("cnpj", "status_consulta", "razao_social", "uf")
    return keyed.join(stored, "cnpj", "left").select(
        "obra_id", "cnpj", "status_consulta", "razao_social", "uf"
    )


def partners_of_works(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct partners behind the responsible company of each base work.

    Both sides are reduced to distinct rows before the join, so a company
    responsible for many works meets each of its partners once per work id.
    """
    keyed = (
        keyed_base_rows(read_table(spark, folder, WORKS))
        .where(F.col("obra_id").isNotNull())
        .select("obra_id", "cnpj")
        .distinct()
    )
    found = keys_with_status(read_table(spark, folder, COMPANIES), "ok")
    partners = (
        read_table(spark, folder, PARTNERS)
        .select("cnpj", "nome_socio", "qualificacao_socio", "cnpj_cpf_do_socio")
        .distinct()
        .join(found, "cnpj", "left_semi")
    )
    return keyed.join(partners, "cnpj").select(
        "obra_id", "cnpj", "nome_socio", "qualificacao_socio", "cnpj_cpf_do_socio"
    )


VALID_RESPONSIBLE_KEYS_SQL = f"SELECT DISTINCT cnpj FROM ({KEYED_BASE_ROWS_SQL})"

PENDING_KEYS_SQL = f"""
SELECT DISTINCT cnpj FROM ({KEYED_BASE_ROWS_SQL}) k
WHERE NOT EXISTS (SELECT 1 FROM empresas e WHERE e.cnpj = k.cnpj)
"""

RETRY_QUEUE_SQL = "SELECT DISTINCT cnpj FROM empresas WHERE status_consulta = 'erro' AND cnpj IS NOT NULL"

ENRICHMENT_COVERAGE_SQL = f"""
SELECT count(*) AS ids,
       count(*) FILTER (WHERE e.status_consulta = 'ok') AS ok,
       count(*) FILTER (WHERE e.status_consulta = 'nao_encontrado') AS nao_encontrado,
       count(*) FILTER (WHERE e.status_consulta = 'erro') AS erro,
       count(*) FILTER (WHERE e.status_consulta IS NULL) AS pendentes
FROM (SELECT DISTINCT cnpj FROM ({KEYED_BASE_ROWS_SQL})) k
LEFT JOIN empresas e ON e.cnpj = k.cnpj
"""

REJECTED_RESPONSIBLE_IDS_SQL = f"""
SELECT motivo, count(*) AS linhas, count(DISTINCT nullif(d, '')) AS valores FROM (
  SELECT regexp_replace(ni_responsavel, '[^0-9]', '', 'g') AS d,
         CASE WHEN ni_responsavel IS NULL THEN 'nulo'
              WHEN length(regexp_replace(ni_responsavel, '[^0-9]', '', 'g')) = 0 THEN 'sem_digitos'
              WHEN length(regexp_replace(ni_responsavel, '[^0-9]', '', 'g')) = 11 THEN 'cpf'
              WHEN length(regexp_replace(ni_responsavel, '[^0-9]', '', 'g')) < 14 THEN 'curto'
              WHEN length(regexp_replace(ni_responsavel, '[^0-9]', '', 'g')) > 14 THEN 'longo'
         END AS motivo
  FROM ({BASE_ROWS_SQL})) WHERE motivo IS NOT NULL
GROUP BY motivo
"""

WORKS_PER_RESPONSIBLE_SQL = f"""
SELECT cnpj, count(*) AS obras, count(DISTINCT obra_id) AS obras_distintas,
       min(data_registro_dt) AS primeiro_registro, max(data_registro_dt) AS ultimo_registro
FROM ({KEYED_BASE_ROWS_SQL}) GROUP BY cnpj
"""

REGISTRATIONS_PER_MONTH_SQL = f"""
SELECT strftime(data_registro_dt, '%Y-%m') AS mes, count(*) AS obras,
       count(DISTINCT obra_id) AS obras_distintas
FROM ({BASE_ROWS_SQL}) GROUP BY 1
"""

WORKS_WITH_COMPANY_SQL = f"""
SELECT k.obra_id, k.cnpj, e.status_consulta, e.razao_social, e.uf
FROM ({KEYED_BASE_ROWS_SQL}) k LEFT JOIN empresas e ON e.cnpj = k.cnpj
"""

PARTNERS_OF_WORKS_SQL = f"""
SELECT DISTINCT k.obra_id, k.cnpj, s.nome_socio, s.qualificacao_socio, s.cnpj_cpf_do_socio
FROM ({KEYED_BASE_ROWS_SQL}) k
JOIN empresas e ON e.cnpj = k.cnpj AND e.status_consulta = 'ok'
JOIN socios s ON s.cnpj = k.cnpj
WHERE k.obra_id IS NOT NULL
"""
