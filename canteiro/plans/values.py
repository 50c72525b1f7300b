"""Per-distinct-value views of the cleaning rules, over whole columns.

Each query reduces a column to its distinct values first (a partial
aggregation before the shuffle) and applies the rule once per value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.functions.dates import iso_date_prefix, registration_date
from canteiro.functions.numbers import number_or_zero
from canteiro.functions.text import canonical_company_id, digits_or_null, strip_non_digits
from canteiro.plans.sql import registration_date_sql
from canteiro.sources.tables import AREAS, WORKS, read_table


def _distinct(spark: SparkSession, folder: str, table: str, column: str) -> DataFrame:
    return read_table(spark, folder, table).select(column).distinct()


def strip_non_digits_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each responsible id with only its ASCII digits kept."""
    ids = _distinct(spark, folder, WORKS, "ni_responsavel")
    return ids.select("ni_responsavel", strip_non_digits("ni_responsavel").alias("digitos"))


def canonical_company_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each responsible id in the 14-digit canonical form, never truncated."""
    ids = _distinct(spark, folder, WORKS, "ni_responsavel")
    return ids.select("ni_responsavel", canonical_company_id("ni_responsavel").alias("cnpj"))


def postcode_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Each postcode reduced to its digits, or NULL when none are left."""
    ceps = _distinct(spark, folder, WORKS, "cep")
    return ceps.select("cep", digits_or_null("cep").alias("cep_digitos"))


def iso_prefix_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each registration date text read as a payload date (ISO prefix only)."""
    texts = _distinct(spark, folder, WORKS, "data_registro")
    return texts.select("data_registro", iso_date_prefix("data_registro").alias("data"))


def area_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each area text read as a number, 0.0 when it does not read."""
    texts = _distinct(spark, folder, AREAS, "metragem")
    return texts.select("metragem", number_or_zero("metragem").alias("valor"))


def registration_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each registration date text cast safely to a date."""
    texts = _distinct(spark, folder, WORKS, "data_registro")
    return texts.select("data_registro", registration_date("data_registro").alias("data"))


def unparsable_registration_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date texts that do not read as dates, with the number of works carrying each."""
    works = read_table(spark, folder, WORKS)
    counts = works.groupBy("data_registro").agg(F.count(F.lit(1)).alias("linhas"))
    return counts.where(registration_date("data_registro").isNull())


STRIP_NON_DIGITS_SQL = """
SELECT ni_responsavel, regexp_replace(ni_responsavel, '[^0-9]', '', 'g') AS digitos
FROM (SELECT DISTINCT ni_responsavel FROM obras)
"""

CANONICAL_COMPANY_ID_SQL = """
SELECT ni_responsavel,
       CASE WHEN length(d) >= 14 THEN d ELSE lpad(d, 14, '0') END AS cnpj
FROM (SELECT ni_responsavel,
             regexp_replace(coalesce(ni_responsavel, ''), '[^0-9]', '', 'g') AS d
      FROM (SELECT DISTINCT ni_responsavel FROM obras))
"""

DIGITS_OR_NULL_SQL = """
SELECT cep, nullif(regexp_replace(cep, '[^0-9]', '', 'g'), '') AS cep_digitos
FROM (SELECT DISTINCT cep FROM obras)
"""

ISO_DATE_PREFIX_SQL = """
SELECT data_registro,
       CASE WHEN regexp_full_match(substr(data_registro, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(substr(data_registro, 1, 10) AS DATE) END AS data
FROM (SELECT DISTINCT data_registro FROM obras)
"""

NUMBER_OR_ZERO_SQL = r"""
SELECT metragem,
       coalesce(CASE WHEN regexp_full_match(metragem,
                  '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*')
                THEN try_cast(trim(metragem) AS DOUBLE) END, 0.0) AS valor
FROM (SELECT DISTINCT metragem FROM obra_areas)
"""

SAFE_DATE_CAST_SQL = f"""
SELECT data_registro, {registration_date_sql('data_registro')} AS data
FROM (SELECT DISTINCT data_registro FROM obras)
"""

UNPARSABLE_REGISTRATION_DATES_SQL = f"""
SELECT data_registro, count(*) AS linhas FROM obras
WHERE ({registration_date_sql('data_registro')}) IS NULL
GROUP BY data_registro
"""
