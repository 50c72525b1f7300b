"""Loading archives as they land, read as a stream.

The archive table is read with Structured Streaming; each micro-batch is
settled with the same per-archive commit as the batch load, in arrival order
(``recebido_em``, ties by ``caminho``). Two records make a restart exact:

* the stream checkpoint, which remembers the micro-batches fully handled, and
* the table store's per-archive marks, committed together with each archive's
  tables, which tell a re-run micro-batch which archives it already settled.

A stop in the middle of a micro-batch therefore re-runs that batch after the
restart and skips the archives whose marks were committed: none is loaded
twice and none is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from canteiro.plans.ingest import REQUIRED_TABLES, current_tables, handled_archives, ingest_archives
from canteiro.plans.store import TableStore
from canteiro.session import fresh_folder
from canteiro.sources import archives as arch
from canteiro.sources.tables import ARCHIVES


class StopRequested(RuntimeError):
    """Raised inside a micro-batch to stop the stream after a set number of archives."""


def archive_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Archive rows landing as Parquet files in ``folder``, read as a stream.

    ``pattern`` keeps only the file names that match it (a glob), for a folder
    shared with other tables.
    """
    reader = spark.read
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    schema = reader.parquet(folder).schema
    stream = spark.readStream.schema(schema)
    if pattern:
        stream = stream.option("pathGlobFilter", pattern)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(folder)


def landed_archive_stream(spark: SparkSession, folder: str, pattern: str = "*.zip",
                          files_per_trigger: int | None = None) -> DataFrame:
    """ZIP archives landing as files in ``folder``, read as a stream of file
    metadata only (as ``landed_archives``): tasks open each archive themselves."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    stream = spark.readStream.format("binaryFile").schema(schema).option("pathGlobFilter", pattern)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    files = stream.load(folder).select("path", "length", "modificationTime")
    return files.select(
        F.col("path").alias("caminho"),
        F.lit(None).cast("binary").alias("conteudo"),
        F.col("length").alias("tamanho"),
        F.col("length").alias("recebido_bytes"),
        F.col("modificationTime").alias("recebido_em"),
    )


def start_ingest(
    store: TableStore,
    stream: DataFrame,
    checkpoint: str,
    budget: int = 0,
    required: Sequence[str] = REQUIRED_TABLES,
    prefix: str = arch.DIGIT_PREFIX,
    stop_after: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start settling each micro-batch of archives into ``store``.

    ``stop_after`` stops the stream once that many archives have been settled
    by this start, as an operator stopping the job would; the stop lands
    between two archive commits.
    """
    settled = {"count": 0}

    def settle(batch: DataFrame, batch_id: int) -> None:
        limit = None if stop_after is None else stop_after - settled["count"]
        if limit is not None and limit <= 0:
            raise StopRequested(f"stopped before micro-batch {batch_id}")
        results = ingest_archives(store, batch, budget, required, prefix, stop_after=limit)
        settled["count"] += len(results)
        if stop_after is not None and settled["count"] >= stop_after:
            # One path per archive: metadata, not data.
            paths = {r.caminho for r in batch.select("caminho").collect()}
            if paths - set(handled_archives(store)):
                raise StopRequested(f"stopped inside micro-batch {batch_id}")

    writer = stream.writeStream.foreachBatch(settle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_until_done(query: StreamingQuery) -> bool:
    """Wait for an available-now run; False when it was stopped on request."""
    try:
        query.awaitTermination()
    except Exception as exc:
        if StopRequested.__name__ in str(exc):
            return False
        raise
    return True


def ingest_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Current raw tables after streaming every landed archive in arrival order."""
    store = TableStore(spark, fresh_folder(spark, "raw-stream"))
    checkpoint = fresh_folder(spark, "raw-stream-checkpoint")
    # The table may be one file or a folder of files; only a glob lets a stream read both.
    stream = archive_stream(spark, f"{folder.rstrip('/')}/{{{ARCHIVES}.parquet}}")
    run_until_done(start_ingest(store, stream, checkpoint))
    return current_tables(store)
