"""Column lists and typed schemas of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of the works register, in stored order.
WORK_COLUMNS = [
    "obra_id", "data_registro", "data_inicio", "ni_responsavel", "qualificacao_responsavel",
    "nome_empresarial", "municipio_codigo", "municipio", "uf", "cep", "logradouro", "numero",
    "bairro", "complemento", "situacao", "data_situacao", "area_total", "unidade_medida",
    "obra_vinculada",
]

# Columns of the areas table that the base table carries.
AREA_COLUMNS = ["categoria", "destinacao", "tipo_area", "tipo_area_complementar", "metragem"]

COMPANY_SCHEMA = T.StructType(
    [
        T.StructField("cnpj", T.StringType()),
        T.StructField("razao_social", T.StringType()),
        T.StructField("nome_fantasia", T.StringType()),
        T.StructField("capital_social", T.DoubleType()),
        T.StructField("logradouro", T.StringType()),
        T.StructField("numero", T.StringType()),
        T.StructField("bairro", T.StringType()),
        T.StructField("municipio", T.StringType()),
        T.StructField("uf", T.StringType()),
        T.StructField("cep", T.StringType()),
        T.StructField("situacao_cadastral", T.StringType()),
        T.StructField("tipo_estabelecimento", T.StringType()),
        T.StructField("porte", T.StringType()),
        T.StructField("natureza_juridica", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("telefone_1", T.StringType()),
        T.StructField("telefone_2", T.StringType()),
        T.StructField("data_abertura", T.DateType()),
        T.StructField("data_consulta", T.TimestampNTZType()),
        T.StructField("status_consulta", T.StringType()),
    ]
)
COMPANY_COLUMNS = COMPANY_SCHEMA.fieldNames()

PARTNER_SCHEMA = T.StructType(
    [
        T.StructField("cnpj", T.StringType()),
        T.StructField("nome_socio", T.StringType()),
        T.StructField("cnpj_cpf_do_socio", T.StringType()),
        T.StructField("qualificacao_socio", T.StringType()),
        T.StructField("data_entrada_sociedade", T.DateType()),
        T.StructField("faixa_etaria", T.StringType()),
    ]
)
PARTNER_COLUMNS = PARTNER_SCHEMA.fieldNames()


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
