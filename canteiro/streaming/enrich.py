"""Enriching company ids as a stream of pending-id files.

The pending ids of a run are written once as files, one file per batch. A
Structured Streaming query reads them one file per micro-batch and settles
each micro-batch with the same commit as the batch job: lookups, company and
partner rows and a progress mark, all published together. Two records make a
restart exact:

* the stream checkpoint, which remembers the micro-batches fully handled, and
* the progress marks in the table store, which tell a replayed micro-batch
  that its results were already committed, so it commits nothing twice.

With ``availableNow`` the query handles every pending file and stops, which
suits a scheduled job; a restart after any stop resumes where it ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from canteiro.operators.lookup import NEW_ID_ATTEMPTS, RETRY_ATTEMPTS
from canteiro.operators.relational import keys_with_status, with_company_key, without_stored_row
from canteiro.plans.enrich import (
    DEFAULT_BATCH_SIZE,
    INSERT,
    REPLACE_ROWS,
    WORK_NAMESPACE,
    commit_batch,
    committed_batches,
    companies,
    ensure_targets,
    finish_run,
    start_run,
    still_open,
    store_in_parts,
)
from canteiro.plans.store import TableStore

QUEUE_SCHEMA = T.StructType([T.StructField("cnpj", T.StringType()), T.StructField("lote", T.IntegerType())])


def _queue_folder(store: TableStore, job: str, run: str) -> str:
    """The run's pending ids as one file per batch, written on first use."""
    path = f"{store.root}/_queue/{job}-{run}"
    if not store.exists(f"{path}/_SUCCESS"):
        work = store.read(WORK_NAMESPACE, f"{job}-{run}")
        batches = work.select("lote").distinct().count()
        # Hash partitioning sends each batch number to one task, so each
        # batch folder gets exactly one file.
        work.select("cnpj", "lote").repartition(max(1, batches), "lote").write.mode("overwrite").partitionBy("lote").parquet(path)
    return path


def _stream_job(
    store: TableStore,
    job: str,
    queue: Callable[[], DataFrame],
    service,
    max_attempts: int,
    mode: str,
    batch_size: int,
    interrupt: Callable[[str, int], None] | None = None,
    batches: int | None = None,
) -> None:
    run = start_run(store, job, queue, batch_size, batches)
    if run is None:
        return
    if mode == REPLACE_ROWS:
        store_in_parts(store, job, run)
    spark = store.spark
    folder = _queue_folder(store, job, run)
    pending = spark.readStream.schema(QUEUE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)

    def settle(batch: DataFrame, batch_id: int) -> None:
        label = f"stream-{batch_id}"
        if label in committed_batches(store, job, run):
            return  # replayed after a stop: its results are already committed
        lote = batch.first()["lote"]  # One file, and so one batch of the work list.
        batch_keys = still_open(store, job, run, batch.select("cnpj"), mode, lote)
        commit_batch(store, job, run, label, lote, batch_keys, service, max_attempts, mode, interrupt)
        if interrupt:
            interrupt("after_commit", label)

    query = (
        pending.writeStream.foreachBatch(settle)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{job}-{run}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    finish_run(store, job, run)


def enrich_new_stream(
    store: TableStore,
    base: DataFrame,
    service,
    max_attempts: int = NEW_ID_ATTEMPTS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    interrupt: Callable[[str, int], None] | None = None,
    batches: int | None = None,
) -> None:
    """Look up the base works' company ids without a stored row, as a stream."""
    ensure_targets(store)

    def queue() -> DataFrame:
        keyed = with_company_key(base.select("ni_responsavel"), "ni_responsavel")
        return without_stored_row(keyed.select("cnpj").distinct(), companies(store))

    _stream_job(store, "enrich_new", queue, service, max_attempts, INSERT, batch_size, interrupt, batches)


def retry_errors_stream(
    store: TableStore,
    service,
    max_attempts: int = RETRY_ATTEMPTS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    interrupt: Callable[[str, int], None] | None = None,
    batches: int | None = None,
) -> None:
    """Look up again the ids stored as ``erro``, as a stream, replacing their rows."""
    ensure_targets(store)

    def queue() -> DataFrame:
        return keys_with_status(companies(store), "erro")

    _stream_job(store, "retry_errors", queue, service, max_attempts, REPLACE_ROWS, batch_size, interrupt, batches)


def enrich_new_companies_stream(spark, folder: str) -> DataFrame:
    """Company table after streaming the lookups of every pending id of the base
    works, starting from the stored tables, with the recorded answers as the service."""
    from canteiro.operators.lookup import RecordedService
    from canteiro.plans.enrich import RESUMABLE_BATCHES, seeded_store
    from canteiro.plans.keys import base_rows
    from canteiro.sources.tables import ANSWERS, WORKS, read_table

    store = seeded_store(spark, folder, "enrich-stream")
    service = RecordedService(read_table(spark, folder, ANSWERS))
    enrich_new_stream(store, base_rows(read_table(spark, folder, WORKS)), service, batches=RESUMABLE_BATCHES)
    return companies(store)
