"""Session settings and the shared work folder that jobs write to."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Settings the jobs are written for: adaptive execution re-plans joins from
# runtime sizes (broadcast only what turns out small), splits skewed join
# partitions, and coalesces small shuffle partitions. Duplicate keys in lookup
# bodies must parse, with the last occurrence winning.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.speculation": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.speculation":
            continue
        spark.conf.set(key, value)
    return spark


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("canteiro")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Spark jobs that one caller starts at the same time.
JOBS_AT_ONCE = 8


def at_once(spark: SparkSession, calls: Iterable[Callable[[], T]]) -> list[T]:
    """Results of ``calls``, whose Spark jobs run side by side, so that small ones do not wait for one another.

    All calls have ended when this returns, or raises the first error among them.
    """
    in_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        running = [pool.submit(in_session(call)) for call in calls]
    return [call.result() for call in running]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage that every executor can
    reach. Only a local-mode session without the setting gets a fresh folder of
    its own, which is then registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        # The context reports a local folder as file:/folder, which only Hadoop accepts.
        return re.sub("^file:/+", "file:///", root.rstrip("/"))
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for this job's state"
        )
    root = tempfile.mkdtemp(prefix="canteiro-")
    sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
