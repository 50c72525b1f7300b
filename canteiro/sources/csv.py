"""Headers of landed CSV members, and the all-text scan of their numbered records."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canteiro.sources.records import header_fields

POSITION = "posicao"
# Columns of the scan. Values have numbered names, as a header may hold any text.
FOLDER, NUMBER, FAULTY, CORRUPT = "_folder", "_number", "_faulty", "_corrupt"


@F.pandas_udf(T.ArrayType(T.StringType()))
def _header_fields_column(headers: pd.Series, delimiters: pd.Series) -> pd.Series:
    """Header field names, split with ``"`` quoting; one call per Arrow batch."""
    return pd.Series([
        header_fields(h, d) if isinstance(h, str) else None for h, d in zip(headers, delimiters)
    ])


def dialects(members: DataFrame) -> DataFrame:
    """Field count and field names of each landed member's header.

    A member without a header, or with a column name twice, is marked as faulty.
    """
    parsed = members.withColumn("__campos", _header_fields_column("cabecalho_linha", "delimitador"))
    # Spark compares column names without case; unnamed fields are named by their place.
    names = F.filter(F.transform("__campos", F.lower), lambda n: n != "")
    fault = F.when(F.coalesce(F.size("__campos"), F.lit(0)) <= 0, "csv: no header").when(
        F.size(F.array_distinct(names)) < F.size(names), "csv: a column name is repeated"
    )
    parsed = parsed.withColumn("erro", F.coalesce("erro", fault))
    return parsed.withColumn("arquivo", F.when(F.col("erro").isNull(), F.col("arquivo"))).select(
        "*",
        F.size("__campos").cast("int").alias("colunas"),
        F.array_join("__campos", ",").alias("cabecalho"),
    ).drop("__campos")


def unused(name: str, taken: Sequence[str]) -> str:
    """``name``, or ``name_1``, ``name_2`` and so on where the name is taken, ignoring case."""
    lower = {t.lower() for t in taken}
    numbered = (f"{name}_{i}" if i else name for i in range(len(lower) + 1))
    return next(n for n in numbered if n.lower() not in lower)


def table_columns(header: Sequence[str]) -> list[str]:
    """Column names of the raw table with this header: its fields, then the load position.

    An unnamed field is named by its place. The position gets a number where the header
    has its name already, so it is always the last column.
    """
    names: list[str] = []
    for place, field in enumerate(header, 1):
        names.append(field or unused(f"coluna_{place}", [*header, *names]))
    return [*names, unused(POSITION, names)]


def position_column(table: DataFrame) -> str:
    """The column of a raw table that holds the load position."""
    return table.columns[-1]


def value_column(place: int) -> str:
    """Name in the scan of the value at ``place`` (from 0) of each record."""
    return f"_value{place}"


def read_records(spark: SparkSession, folders: Sequence[str], delimiter: str, fields: int) -> DataFrame:
    """Records of landed members that share a delimiter and number of fields.

    Every value is text and kept as written; empty fields are NULL. Each member is a
    folder of pieces, and each piece is read by one task, as quoted values may hold line
    breaks. Gives the member's folder name, the record's number in the member,
    whether its field count is wrong, and its values under numbered names.
    """
    values = [value_column(i) for i in range(fields)]
    schema = T.StructType([T.StructField(NUMBER, T.LongType()), *(T.StructField(v, T.StringType()) for v in values),
                           T.StructField(CORRUPT, T.StringType())])
    rows = (
        spark.read.schema(schema)
        .option("sep", delimiter)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(list(folders))
    )
    folder = F.regexp_extract(F.col("_metadata.file_path"), "([^/]+)/[^/]+$", 1)
    return rows.select(folder.alias(FOLDER), NUMBER, F.col(CORRUPT).isNotNull().alias(FAULTY), *values)
