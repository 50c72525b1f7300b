"""Keeping the base table current by writing only the works that a load changed.

The table is a set of rows with the number of the refresh that wrote them. Each refresh
adds the new rows of the changed works, and their ids, which hide the older rows. So a
refresh writes as much as has changed, and a reader needs one join with the changed ids.

Joins are by sorting. Spark judges a table by its compressed files, so it would send works
and ids many times larger than its limit through the driver at every refresh.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canteiro.operators.relational import DEFAULT_CUTOFF, latest_per_key, registered_since
from canteiro.plans.base import BASE_NAMESPACE, WORK_KEY
from canteiro.plans.ingest import LOADED, RAW, REQUIRED_TABLES, ingest_archives
from canteiro.plans.store import APPEND, MARK, TableStore, Write
from canteiro.schemas import AREA_COLUMNS, WORK_COLUMNS
from canteiro.session import fresh_folder
from canteiro.sources.csv import position_column
from canteiro.sources.tables import ARCHIVES, read_table, stored

JOB = "refresh_base"
ROWS, CHANGED, REFRESHES = "linhas_vigentes", "obras_trocadas", "atualizacoes"
VERSION = "atualizacao"
TEXTS = [T.StructField(c, T.StringType()) for c in [*WORK_COLUMNS, *AREA_COLUMNS]]
ROWS_SCHEMA = T.StructType([*TEXTS, T.StructField(VERSION, T.LongType())])
CHANGED_SCHEMA = T.StructType([T.StructField(WORK_KEY, T.StringType()), T.StructField(VERSION, T.LongType())])
REFRESH_SCHEMA = T.StructType(
    [T.StructField("caminho", T.StringType())] + [T.StructField(c, T.LongType()) for c in ("linhas", "incluidas", "removidas", "obras")]
)


def current_base(store: TableStore) -> DataFrame:
    """The base table as the last refresh left it."""
    rows = store.read(BASE_NAMESPACE, ROWS, ROWS_SCHEMA)
    changed = store.read(BASE_NAMESPACE, CHANGED, CHANGED_SCHEMA)
    latest = changed.groupBy(F.col(WORK_KEY).alias("_key")).agg(F.max(VERSION).alias("_latest"))
    kept = rows.join(latest.hint("merge"), F.col(WORK_KEY).eqNullSafe(F.col("_key")), "left")
    return kept.where(F.col("_latest").isNull() | (F.col(VERSION) == F.col("_latest"))).select(*WORK_COLUMNS, *AREA_COLUMNS)


def _texts(table: DataFrame, columns: Sequence[str]) -> list:
    return [F.col(c) if c in table.columns else F.lit(None).cast("string").alias(c) for c in columns]


def _works(spark: SparkSession, paths: list[str], cutoff: dt.date) -> DataFrame:
    works = spark.read.parquet(*paths)
    return registered_since(works.select(*_texts(works, WORK_COLUMNS)), "data_registro", cutoff)


def _last_areas(spark: SparkSession, paths: list[str]) -> DataFrame:
    areas = spark.read.parquet(*paths)
    last = latest_per_key(areas.where(F.col(WORK_KEY).isNotNull()), WORK_KEY, position_column(areas))
    return last.select(*_texts(last, [WORK_KEY, *AREA_COLUMNS]))


def differing_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that the two tables hold a different number of times, with ``_more``: how many more ``new`` holds."""
    columns = [F.col(f"`{c}`") for c in old.columns]
    both = new.withColumn("_side", F.lit(1)).unionByName(old.withColumn("_side", F.lit(-1)))
    return both.groupBy(*columns).agg(F.sum("_side").alias("_more")).where("_more <> 0")


def _of_works(table: DataFrame, keys: DataFrame) -> DataFrame:
    keys = keys.select(F.col(WORK_KEY).alias("_key")).hint("merge")
    return table.join(keys, F.col(WORK_KEY).eqNullSafe(F.col("_key")), "left_semi")


def refresh_base(store: TableStore, caminho: str, cutoff: dt.date = DEFAULT_CUTOFF) -> None:
    """Bring the base table up to date with the current raw tables, and record what changed.

    Without an earlier refresh the whole table is built. Otherwise the raw tables are
    compared with those that the last refresh used. Only works with other records, or
    with another latest area, are joined and written. All of it is published in one commit.
    """
    spark = store.spark
    paths = {table: sorted(store.current_paths(RAW)[RAW, table].values()) for table in REQUIRED_TABLES}
    # One mark per refresh: the log of the store, not data.
    marks = store.marks(JOB).orderBy("seq").collect()
    version = len(marks) + 1
    works, areas = _works(spark, paths["obras"], cutoff), _last_areas(spark, paths["areas"])
    if marks:
        last = json.loads(marks[-1].note)
        keys = []
        if last["obras"] != paths["obras"]:
            keys.append(differing_rows(_works(spark, last["obras"], cutoff), works).select(WORK_KEY))
        if last["areas"] != paths["areas"]:
            keys.append(differing_rows(_last_areas(spark, last["areas"]), areas).select(WORK_KEY))
        changed = spark.createDataFrame([], T.StructType([CHANGED_SCHEMA[0]]))
        for some in keys:
            changed = changed.unionByName(some)
        changed = stored(changed.distinct(), "changed-works")
        works, areas, old = _of_works(works, changed), _of_works(areas, changed), _of_works(current_base(store), changed)
        rows_before = last["linhas"]
    else:
        changed = spark.createDataFrame([], T.StructType([CHANGED_SCHEMA[0]]))
        old, rows_before = spark.createDataFrame([], T.StructType(TEXTS)), 0

    path = store.stage(works.join(areas.hint("merge"), WORK_KEY, "left").select(*WORK_COLUMNS, *AREA_COLUMNS, F.lit(version).cast("long").alias(VERSION)))
    more = F.col("_more")
    gained, lost, ids = differing_rows(old, spark.read.schema(ROWS_SCHEMA).parquet(path).drop(VERSION)).agg(
        F.coalesce(F.sum(F.when(more > 0, more)), F.lit(0)), F.coalesce(F.sum(F.when(more < 0, -more)), F.lit(0)), F.count_distinct(WORK_KEY)
    ).first()
    rows = rows_before + gained - lost
    entry = spark.createDataFrame([(caminho, rows, gained, lost, ids)], REFRESH_SCHEMA)
    store.commit(JOB, [
        Write(BASE_NAMESPACE, ROWS, None, APPEND, path=path),
        Write(BASE_NAMESPACE, CHANGED, changed.withColumn(VERSION, F.lit(version).cast("long")), APPEND),
        Write(BASE_NAMESPACE, REFRESHES, entry, APPEND),
        Write("", "refresh", None, MARK, note=json.dumps({**paths, "linhas": rows})),
    ])


def refresh_after_each_load(store: TableStore, archives: DataFrame) -> DataFrame:
    """Load the archives in arrival order, refresh the base table after each that brings works or areas, and list the refreshes."""
    seen = store.current_paths(RAW)

    def refresh(settled: dict) -> None:
        nonlocal seen
        current = store.current_paths(RAW)
        brought = any(current.get((RAW, t)) != seen.get((RAW, t)) for t in REQUIRED_TABLES)
        seen = current
        if settled["resultado"] == LOADED and brought and all((RAW, t) in current for t in REQUIRED_TABLES):
            refresh_base(store, settled["caminho"])

    ingest_archives(store, archives, allow_stale=False, after_each=refresh)
    return store.read(BASE_NAMESPACE, REFRESHES, REFRESH_SCHEMA)


def base_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    """What each landed archive changed in the base table, which is kept current work by work."""
    return refresh_after_each_load(TableStore(spark, fresh_folder(spark, "refreshes")), read_table(spark, folder, ARCHIVES))
