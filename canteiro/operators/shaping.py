"""Shaping lookup bodies into company and partner rows of the stored schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canteiro.functions.dates import iso_date_prefix
from canteiro.functions.json import is_json_object, number_field_or_zero, object_elements, parse_body, text_fields
from canteiro.functions.text import digits_or_null
from canteiro.schemas import COMPANY_SCHEMA, PARTNER_COLUMNS, PARTNER_SCHEMA

# Company columns copied as text from body fields of the same name.
COMPANY_TEXT_FIELDS = [
    "razao_social", "nome_fantasia", "logradouro", "numero", "bairro", "municipio", "uf",
    "porte", "natureza_juridica", "email",
]
# Company columns taken from differently named body fields.
COMPANY_RENAMED_FIELDS = {
    "situacao_cadastral": "descricao_situacao_cadastral",
    "tipo_estabelecimento": "descricao_identificador_matriz_filial",
}
# Company columns reduced to their digits: column -> body field.
COMPANY_DIGIT_FIELDS = {"cep": "cep", "telefone_1": "ddd_telefone_1", "telefone_2": "ddd_telefone_2"}
OPENING_DATE_FIELD = "data_inicio_atividade"
BODY_TEXT_FIELDS = [
    *COMPANY_TEXT_FIELDS, *COMPANY_RENAMED_FIELDS.values(), *COMPANY_DIGIT_FIELDS.values(), OPENING_DATE_FIELD,
]
PARTNER_TEXT_FIELDS = ["nome_socio", "cnpj_cpf_do_socio", "qualificacao_socio", "data_entrada_sociedade", "faixa_etaria"]


def company_payload(v: Column, texts: Column) -> dict[str, Column]:
    """Company columns by name, read from a parsed body and its ``BODY_TEXT_FIELDS``."""
    cols = {name: texts[name] for name in COMPANY_TEXT_FIELDS}
    cols.update({name: texts[src] for name, src in COMPANY_RENAMED_FIELDS.items()})
    cols.update({name: digits_or_null(texts[src]) for name, src in COMPANY_DIGIT_FIELDS.items()})
    cols["capital_social"] = number_field_or_zero(v, "capital_social")
    cols["data_abertura"] = iso_date_prefix(texts[OPENING_DATE_FIELD])
    return cols


def company_rows(answers: DataFrame, body: str = "corpo", extra: tuple[str, ...] = ()) -> DataFrame:
    """Company columns of each answer whose body is a JSON object.

    The key and any ``extra`` columns come from the answer row, never from the
    body. Columns without a body field (the lookup time and status) are left
    to the caller.
    """
    parsed = answers.withColumn("__v", parse_body(body)).where(is_json_object(F.col("__v")))
    parsed = parsed.withColumn("__t", text_fields(body, BODY_TEXT_FIELDS))
    payload = company_payload(F.col("__v"), F.col("__t"))
    names = [f.name for f in COMPANY_SCHEMA.fields if f.name in payload]
    return parsed.select("cnpj", *extra, *[payload[n].alias(n) for n in names])


def company_table_rows(results: DataFrame) -> DataFrame:
    """One stored company row per lookup result (``RESULT_SCHEMA`` input).

    ``ok`` rows are shaped from the settling body; other outcomes keep only the
    key, lookup time and status, with capital 0.0.
    """
    # Parsed once per row; every column reads its field from this variant.
    parsed = results.withColumn("__v", F.when(F.col("status_consulta") == "ok", parse_body("corpo")))
    parsed = parsed.withColumn("__t", text_fields("corpo", BODY_TEXT_FIELDS))
    ok = F.col("status_consulta") == "ok"
    payload = company_payload(F.col("__v"), F.col("__t"))
    cols = []
    for f in COMPANY_SCHEMA.fields:
        if f.name in ("cnpj", "data_consulta", "status_consulta"):
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "capital_social":
            cols.append(F.when(ok, payload[f.name]).otherwise(F.lit(0.0)).alias(f.name))
        else:
            cols.append(F.when(ok, payload[f.name]).cast(f.dataType).alias(f.name))
    return parsed.select(*cols)


def partner_rows(answers: DataFrame, body: str = "corpo", extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per JSON object in the ``qsa`` array of each object body.

    A missing, NULL or non-array ``qsa`` gives no rows; elements that are not
    objects are skipped; ``{}`` gives a row with only the key columns. Rows of
    one answer equal in every column appear once.
    """
    parsed = answers.withColumn("__v", parse_body(body)).where(is_json_object(F.col("__v")))
    exploded = parsed.select("cnpj", *extra, F.explode(object_elements(body, F.col("__v"), "qsa")).alias("__p"))
    partners = exploded.withColumn("__p", text_fields("__p", PARTNER_TEXT_FIELDS))
    shaped = partners.select(
        "cnpj",
        *extra,
        "__p.nome_socio",
        "__p.cnpj_cpf_do_socio",
        "__p.qualificacao_socio",
        iso_date_prefix("__p.data_entrada_sociedade").alias("data_entrada_sociedade"),
        "__p.faixa_etaria",
    )
    return shaped.dropDuplicates()


def partner_table_rows(results: DataFrame) -> DataFrame:
    """Stored partner rows of the ``ok`` lookup results, repeats per id removed."""
    found = results.where(F.col("status_consulta") == "ok").select("cnpj", "corpo")
    rows = partner_rows(found)
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PARTNER_SCHEMA.fields])


__all__ = ["company_rows", "company_table_rows", "partner_rows", "partner_table_rows", "PARTNER_COLUMNS"]
