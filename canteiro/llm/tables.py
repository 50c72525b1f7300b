"""Clash-free column names, values that tasks share, and the batches that Python workers get."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = "8m"
# Blocks from this size on go back to the system once freed, also in a worker that waits for its next task.
KEPT_BYTES = "1000000"


def unused_name(df: DataFrame, wish: str) -> str:
    """``wish``, or the first variant of it that no column of ``df`` uses."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def with_column(batch: pa.RecordBatch, name: str, values: list) -> pa.RecordBatch:
    """The batch with new ``values`` in its column ``name``, which keeps its type."""
    field = batch.schema.field(name)
    return batch.set_column(batch.schema.get_field_index(name), field, pa.array(values, field.type))


def sent_once(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Send ``value`` to each executor once; the result gives it to a task.

    It is pickled with its classes, so tasks need not be able to import this package.
    """
    shared = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(shared.value)


def send_small_batches(spark: SparkSession) -> None:
    """Bound the bytes that a Python worker is sent at once and the memory it keeps, for this session.

    A batch is held several times, in the JVM and in the worker, in memory beside the heap.
    """
    spark.sparkContext.environment |= {
        "MALLOC_MMAP_THRESHOLD_": KEPT_BYTES,
        "MALLOC_TRIM_THRESHOLD_": KEPT_BYTES,
        "ARROW_DEFAULT_MEMORY_POOL": "system",
    }
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
