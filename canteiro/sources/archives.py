"""Landed ZIP archives: member listing, table naming and pre-load checks.

Archives arrive as rows of (path, bytes, announced size, arrival time). Only
each archive's central directory is read here, in parallel tasks; one row per
member comes back, never member contents.
"""

from __future__ import annotations

import io
import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Prefix for table names that would start with a digit.
DIGIT_PREFIX = "cno_"

# Tasks get archives in batches of about this size. By number of rows, one batch would hold them all.
BATCH_BYTES = "8m"

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("caminho", T.StringType()),
        T.StructField("abre", T.BooleanType()),
        T.StructField("membro", T.StringType()),
        T.StructField("diretorio", T.BooleanType()),
        T.StructField("csv", T.BooleanType()),
        T.StructField("tamanho", T.LongType()),
        T.StructField("cifrado", T.BooleanType()),
        T.StructField("tabela", T.StringType()),
    ]
)

VIOLATIONS = (
    "vazio", "truncado", "nao_zip", "sem_csv", "cifrado", "tabela_repetida",
    "tabela_invalida", "acima_do_limite",
)


@F.pandas_udf(T.StringType())
def without_accents(names: pd.Series) -> pd.Series:
    """Letters without their accents; characters with no ASCII form are dropped."""
    return names.str.normalize("NFKD").str.encode("ascii", "ignore").str.decode("ascii")


def member_table(member: Column, prefix: str = DIGIT_PREFIX) -> Column:
    """The raw table that a CSV member loads into; NULL when its name leaves nothing.

    The name is that of the file in lower case, with one ``_`` for each run of other
    characters than ASCII letters and digits. A leading digit gets ``prefix``.
    """
    file = F.regexp_replace(member, r"(?s)^.*[/\\]|(?i:[.]csv)\z", "")
    words = F.btrim(F.regexp_replace(without_accents(file), "[^A-Za-z0-9_]+", "_"), F.lit("_"))
    name = F.lower(F.nullif(words, F.lit("")))
    return F.when(name.rlike("^[0-9]"), F.concat(F.lit(prefix), name)).otherwise(name)


def open_archive(caminho: str, data) -> zipfile.ZipFile:
    """The ZIP directory of an archive given as bytes, or, when the bytes are
    NULL, of the landed file at ``caminho`` on any file system pyarrow reaches.

    A landed file is opened for random access: only its directory and the
    members read later are fetched, never the whole file.
    """
    if data is not None:
        return zipfile.ZipFile(io.BytesIO(bytes(data)))
    from pyarrow import fs as pafs

    if "://" in caminho:
        filesystem, where = pafs.FileSystem.from_uri(caminho)
    else:
        filesystem, where = pafs.LocalFileSystem(), caminho.removeprefix("file:")
    return zipfile.ZipFile(filesystem.open_input_file(where))


def landed_archives(spark, pattern: str) -> DataFrame:
    """Archives landed as files matching ``pattern`` (a path or glob), as rows of
    caminho, conteudo (NULL: tasks open the file), tamanho and recebido_em.

    Only file metadata is read here. The size announced is the size found, so
    a cut-short download shows up as a ZIP that does not open. Empty files are
    not listed by Spark's file source.
    """
    files = spark.read.format("binaryFile").load(pattern).select("path", "length", "modificationTime")
    return files.select(
        F.col("path").alias("caminho"),
        F.lit(None).cast("binary").alias("conteudo"),
        F.col("length").alias("tamanho"),
        F.col("length").alias("recebido_bytes"),
        F.col("modificationTime").alias("recebido_em"),
    )


def send_few_archives(spark: SparkSession) -> None:
    """Hand archives to Python in batches bounded by bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def list_members(archives: DataFrame, path: str = "caminho", content: str = "conteudo",
                 prefix: str = DIGIT_PREFIX) -> DataFrame:
    """One row per archive member (``LISTING_SCHEMA``).

    An archive that does not open as a ZIP gives one row with ``abre`` false
    and no member.
    """

    def listing(batches):
        for pdf in batches:
            out = []
            for caminho, data in zip(pdf[path], pdf[content]):
                try:
                    infos = open_archive(caminho, data).infolist()
                except (zipfile.BadZipFile, ValueError, OSError):
                    out.append((caminho, False, None, None, None, None, None, None))
                    continue
                for info in infos:
                    is_csv = (not info.is_dir()) and info.filename.lower().endswith(".csv")
                    out.append((
                        caminho, True, info.filename, info.is_dir(), is_csv, int(info.file_size),
                        bool(info.flag_bits & 0x1),
                        None,
                    ))
            yield pd.DataFrame(out, columns=LISTING_SCHEMA.fieldNames())

    send_few_archives(archives.sparkSession)
    members = archives.select(path, content).mapInPandas(listing, LISTING_SCHEMA)
    return members.withColumn("tabela", F.when(F.col("csv"), member_table(F.col("membro"), prefix)))


def manifest(listing: DataFrame) -> DataFrame:
    """CSV members of the archives that open: caminho, membro, tamanho, cifrado, tabela."""
    return listing.where(F.col("csv")).select("caminho", "membro", "tamanho", "cifrado", "tabela")


def violations(archives: DataFrame, listing: DataFrame, budget: int = 0,
               path: str = "caminho", content: str = "conteudo", size: str = "tamanho") -> DataFrame:
    """The first rule each archive breaks, or NULL: caminho, valido, motivo.

    Rules in order: empty, shorter than announced, not a ZIP, no CSV, an
    encrypted CSV, two CSVs naming one table, a CSV with no table name, CSV
    sizes above ``budget`` bytes (0 means no limit).
    """
    per_archive = listing.groupBy("caminho").agg(
        F.bool_or("abre").alias("abre"),
        F.count(F.when(F.col("csv"), 1)).alias("csvs"),
        F.bool_or(F.col("csv") & F.col("cifrado")).alias("algum_cifrado"),
        F.count(F.when(F.col("csv"), F.col("tabela"))).alias("nomes"),
        F.count_distinct(F.when(F.col("csv"), F.col("tabela"))).alias("nomes_distintos"),
        F.bool_or(F.col("csv") & F.col("tabela").isNull()).alias("sem_nome"),
        F.sum(F.when(F.col("csv"), F.col("tamanho"))).alias("total"),
    )
    received = F.length(content)
    if "recebido_bytes" in archives.columns:
        received = F.coalesce(received, F.col("recebido_bytes"))
    sized = archives.select(
        F.col(path).alias("caminho"),
        received.alias("__bytes"),
        F.col(size).alias("__anunciado"),
    )
    joined = sized.join(per_archive, "caminho", "left")
    over_budget = F.lit(budget > 0) & (F.coalesce("total", F.lit(0)) > F.lit(budget))
    motivo = (
        F.when(F.col("__bytes") == 0, F.lit("vazio"))
        .when(F.col("__bytes") < F.col("__anunciado"), F.lit("truncado"))
        .when(~F.coalesce("abre", F.lit(False)), F.lit("nao_zip"))
        .when(F.col("csvs") == 0, F.lit("sem_csv"))
        .when(F.col("algum_cifrado"), F.lit("cifrado"))
        .when(F.col("nomes") > F.col("nomes_distintos"), F.lit("tabela_repetida"))
        .when(F.col("sem_nome"), F.lit("tabela_invalida"))
        .when(over_budget, F.lit("acima_do_limite"))
    )
    return joined.select("caminho", motivo.isNull().alias("valido"), motivo.alias("motivo"))


# Violations that mean the input itself is unavailable (no usable ZIP).
UNAVAILABLE = ("vazio", "truncado", "nao_zip")
