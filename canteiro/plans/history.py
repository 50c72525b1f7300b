"""What changed from one archive load to the next: works of the register, and base tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.plans.base import BASE_NAMESPACE, BASE_TABLE, WORK_KEY
from canteiro.plans.ingest import LOADED, RAW, REQUIRED_TABLES, base_from_raw, ingest_archives
from canteiro.plans.store import APPEND, REPLACE, TableStore, Write
from canteiro.session import fresh_folder
from canteiro.sources.csv import position_column
from canteiro.sources.tables import ARCHIVES, read_table

HISTORY_TABLE = "historico"
HISTORY_SCHEMA = "caminho string, versao bigint, linhas bigint, substituida string, linhas_substituidas bigint"


def changes_between_versions(versions: list[DataFrame], key: str = WORK_KEY) -> DataFrame:
    """Keys whose records differ between a table and the version before it.

    Gives ``versao`` (the place of the newer version in the list), the key and ``mudanca``:
    nova, retirada or alterada. Records compare over all columns by name, a missing column
    counts as NULL, and neither order nor repeats matter. NULL keys are left out.

    All versions are compared in one aggregation: a record counts as new in its own
    version and as old in the next.
    """
    spark = versions[0].sparkSession
    records = spark.createDataFrame([], f"__versao int, `{key}` string")
    for number, version in enumerate(versions):
        records = records.unionByName(version.withColumn("__versao", F.lit(number)), allowMissingColumns=True)
    content = [f"`{c}`" for c in records.columns if c != "__versao"]
    sides = F.explode(F.array(*(
        F.struct((F.col("__versao") + later).alias("versao"), F.lit(later == 0).alias("novo")) for later in (0, 1)
    )))
    sided = records.where(F.col(f"`{key}`").isNotNull()).select("*", sides.alias("__lado"))
    sided = sided.where(F.col("__lado.versao").between(1, len(versions) - 1))
    distinct = sided.groupBy(F.col("__lado.versao").alias("__par"), *content).agg(
        F.bool_or("__lado.novo").alias("__novo"), F.bool_or(~F.col("__lado.novo")).alias("__antigo")
    )
    works = distinct.groupBy(F.col("__par").alias("versao"), f"`{key}`").agg(
        F.bool_or("__novo").alias("__novo"), F.bool_or("__antigo").alias("__antigo"),
        F.bool_or(F.col("__novo") != F.col("__antigo")).alias("__difere"),
    )
    change = F.when(~F.col("__antigo"), "nova").when(~F.col("__novo"), "retirada").otherwise("alterada")
    return works.where("__difere").select("versao", f"`{key}`", change.alias("mudanca"))


def load_changes(store: TableStore, table: str = "obras") -> DataFrame:
    """Works that each load of ``table`` added, dropped or altered: caminho, obra_id, mudanca."""
    of_table = (F.col("namespace") == RAW) & (F.col("table_name") == table) & (F.col("mode") == REPLACE)
    # One row per load: the log of the store, not data.
    loads = store.log().where(of_table).orderBy("seq").collect()
    if not loads:
        return store.spark.createDataFrame([], f"caminho string, {WORK_KEY} string, mudanca string")
    versions = [store.spark.read.parquet(r.path) for r in loads]
    changes = changes_between_versions([v.drop(position_column(v)) for v in versions])
    names = [(number, json.loads(r.note)["caminho"]) for number, r in enumerate(loads)]
    names = store.spark.createDataFrame(names, "versao int, caminho string")
    return changes.join(F.broadcast(names), "versao").select("caminho", WORK_KEY, "mudanca")


def refresh_base(store: TableStore, caminho: str) -> None:
    """Build the base table from the current raw tables, replace the stored one and note which it replaced."""
    path = store.stage(base_from_raw(store))
    last = store.read(BASE_NAMESPACE, HISTORY_TABLE, HISTORY_SCHEMA).orderBy(F.desc("versao")).first()
    rows = store.spark.read.parquet(path).count()
    entry = (caminho, last.versao + 1, rows, last.caminho, last.linhas) if last else (caminho, 1, rows, None, None)
    store.commit("build_base", [
        Write(BASE_NAMESPACE, BASE_TABLE, None, REPLACE, path=path),
        Write(BASE_NAMESPACE, HISTORY_TABLE, store.spark.createDataFrame([entry], HISTORY_SCHEMA), APPEND),
    ])


def refresh_after_each_load(store: TableStore, archives: DataFrame) -> DataFrame:
    """Load the archives in arrival order, refresh the base table after each, and return its history.

    An archive that fails leaves the base table as it is, and so does one that comes
    before both works and areas were loaded.
    """

    def refresh(settled: dict) -> None:
        if settled["resultado"] == LOADED and all(store.has_table(RAW, table) for table in REQUIRED_TABLES):
            refresh_base(store, settled["caminho"])

    ingest_archives(store, archives, allow_stale=False, after_each=refresh)
    return store.read(BASE_NAMESPACE, HISTORY_TABLE, HISTORY_SCHEMA)


def register_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The works that each landed archive added to the register, dropped from it or altered."""
    store = TableStore(spark, fresh_folder(spark, "changes"))
    ingest_archives(store, read_table(spark, folder, ARCHIVES))
    return load_changes(store)


def base_table_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each base table published while the landed archives load one by one, and the one it replaced."""
    store = TableStore(spark, fresh_folder(spark, "history"))
    return refresh_after_each_load(store, read_table(spark, folder, ARCHIVES))
