"""Reading the stored tables of a folder, one Parquet file or folder each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canteiro.session import fresh_folder

# Tables of the works register and of the company lookups.
WORKS = "obras"
AREAS = "obra_areas"
ARCHIVES = "arquivos"
COMPANIES = "empresas"
PARTNERS = "socios"
ANSWERS = "consultas"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON bodies repeat a key; the last one counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    accept_repeated_keys(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The written copy cuts the lineage: later steps neither repeat the work nor
    depend on the executors that did it.
    """
    path = f"{fresh_folder(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
