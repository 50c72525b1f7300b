"""Mixing sources to target weights with Sainte-Laguë apportionment of token blocks."""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canteiro.llm.ranks import LEAST_BUCKETS, bucket_starts, running_total
from canteiro.llm.tables import send_small_batches, unused_name, with_column
from canteiro.sources.tables import read_table, stored

MOST_EPOCHS = 3
LARGEST_BLOCK = 1024
BLOCKS_OF_SMALLEST_SOURCE = 100
WORD = r"[^\x20\x09-\x0D]+"


def cyclic_weights(sources: Sequence[str | None]) -> dict[str | None, float]:
    """Weights 5, 2, 1, repeating, over the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(ordered)}


def capped_targets(
    sizes: Mapping[Any, int], weights: Mapping[Any, float], most_epochs: int = MOST_EPOCHS
) -> dict[Any, float]:
    """Share the total size by weight; what a source cannot give in ``most_epochs`` passes goes to the others."""
    targets: dict[Any, float] = {}
    left, open_sources = float(sum(sizes.values())), list(sizes)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if weights[s] * unit > most_epochs * sizes[s]]
        if not full:
            return targets | {s: weights[s] * unit for s in open_sources}
        targets |= {s: float(most_epochs * sizes[s]) for s in full}
        left -= sum(most_epochs * sizes[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def apportion(targets: Mapping[Any, float], seats: int) -> dict[Any, int]:
    """Sainte-Laguë: ``seats`` go one by one to the highest ``target / (2 * held + 1)``.

    The shares rounded to integers are at most a few seats away from that result,
    so only the difference is dealt by quotient. Ties go to the earlier source.
    """
    total = sum(targets.values())
    if not total:
        return {s: 0 for s in targets}
    held = {s: int(seats * t / total + 0.5) for s, t in targets.items()}
    place = {s: i for i, s in enumerate(targets)}
    missing = seats - sum(held.values())
    if missing > 0:
        heap = [(-t / (2 * held[s] + 1), place[s], s) for s, t in targets.items()]
        heapq.heapify(heap)
        for _ in range(missing):
            _, i, s = heap[0]
            held[s] += 1
            heapq.heapreplace(heap, (-targets[s] / (2 * held[s] + 1), i, s))
    else:
        heap = [(t / (2 * held[s] - 1), -place[s], s) for s, t in targets.items() if held[s]]
        heapq.heapify(heap)
        for _ in range(-missing):
            _, i, s = heapq.heappop(heap)
            held[s] -= 1
            if held[s]:
                heapq.heappush(heap, (targets[s] / (2 * held[s] - 1), i, s))
    return held


def mix_sources(
    df: DataFrame,
    size: str,
    source: str = "source",
    key: str = "doc_id",
    weights: Callable[[Sequence[str | None]], Mapping[str | None, float]] = cyclic_weights,
    shards: int = 1,
    seed: int = 29,
) -> DataFrame:
    """Choose how many words of each row a corpus mixed to target weights takes.

    Each source's rows are shuffled by a seeded hash of ``key`` and laid end to end;
    the line repeats up to three times and is cut into blocks of equal word count.
    All shards hold the same number of blocks, and Sainte-Laguë apportionment says
    how many of them come from each source. Cumulative quotas mark which stretch of a
    source's line goes to which shard.

    Adds ``source_size``, ``target`` and ``spans``: an array of (shard, first word,
    end word) with one entry for each stretch of the row that is taken, empty where
    none is. Columns of these names are replaced. A null source is a source; a null
    size counts as 0; rows with equal keys are laid next to each other. Only one
    total per source passes through the driver.
    """
    spark = df.sparkSession
    kept = [c for c in df.columns if c.lower() not in ("source_size", "target", "spans")]
    words = F.coalesce(F.col(f"_row.`{size}`").cast("long"), F.lit(0))
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("_row")).select(
        "_row",
        F.coalesce(F.concat(F.lit("="), F.col(f"_row.`{source}`")), F.lit("")).alias("_source"),
        F.xxhash64(F.lit(seed), F.col(f"_row.`{key}`")).alias("_shuffled"),
        words.alias("_words"),
    )
    rows = rows.withColumn("_bucket", F.pmod(F.shiftrightunsigned("_shuffled", 20), F.lit(LEAST_BUCKETS)))
    starts = bucket_starts(rows, ["_source"], "_bucket", F.col("_words"))

    sizes = {r[0][1:] if r[0] else None: int(r[1]) for r in starts.groupBy("_source").agg(F.max("_total")).collect()}
    targets = capped_targets(sizes, weights(list(sizes)))
    targets = {s: targets[s] for s in sorted(targets, key=lambda s: (s is None, s or ""))}
    smallest = min((t for t in targets.values() if t), default=0)
    block = int(max(1, min(LARGEST_BLOCK, smallest // BLOCKS_OF_SMALLEST_SOURCE)))
    blocks = round(sum(targets.values()) / block)
    ends: dict[Any, list[int]] = {s: [] for s in targets}
    for shard in range(shards):
        for s, quota in apportion(targets, blocks * (shard + 1) // shards).items():
            ends[s].append(min(quota * block, MOST_EPOCHS * sizes[s]))
    # As an Arrow table, which Spark reads without Python workers.
    plan = pa.table(
        {
            "_source": pa.array(["" if s is None else f"={s}" for s in targets], pa.string()),
            "target": pa.array(targets.values(), pa.float64()),
            "_ends": pa.array([ends[s] for s in targets], pa.list_(pa.int64())),
        }
    )

    laid = running_total(rows, ["_source"], "_bucket", ["_shuffled"], F.col("_words"), starts, "_before", "source_size")
    stretch = """filter(flatten(transform(sequence(0, {epochs}), epoch -> transform(_ends, (stop, shard) -> struct(
        shard AS shard,
        greatest(0L, if(shard = 0, 0L, _ends[shard - 1]) - (_before + epoch * source_size)) AS first_word,
        least(_words, stop - (_before + epoch * source_size)) AS end_word)))), s -> s.first_word < s.end_word)"""
    return laid.join(F.broadcast(spark.createDataFrame(plan)), "_source").select(
        "_row.*", "source_size", "target", F.expr(stretch.format(epochs=MOST_EPOCHS - 1)).alias("spans")
    )


def words_between(value: str, first: int, end: int) -> str:
    """The part of a text from word ``first`` up to word ``end``."""
    places = [m.span() for m in re.finditer(WORD, value)][first:end]
    return value[places[0][0] : places[-1][1]]


def mixed_documents(df: DataFrame, seed: int = 29) -> DataFrame:
    """The mixed corpus itself: each row as often as the mix takes it, cut where a block ends in it.

    Columns stay as they are; ``n_chars`` follows a cut text. Rows without words are
    in no block, so they are left out.
    """
    send_small_batches(df.sparkSession)
    size = unused_name(df, "mix_words")
    mixed = mix_sources(df.withColumn(size, F.regexp_count("text", F.lit(WORD))), size, seed=seed)
    span, first, end = (unused_name(mixed, name) for name in ("span", "first_word", "end_word"))
    taken = mixed.withColumn(span, F.explode("spans")).select(
        *df.columns, size, F.col(f"{span}.first_word").alias(first), F.col(f"{span}.end_word").alias(end)
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, starts, ends = (batch.column(c).to_numpy() for c in (size, first, end))
            parts = np.flatnonzero(ends - starts < sizes)
            if len(parts):
                texts = batch.column("text").to_pylist()
                for i in parts:
                    texts[i] = words_between(texts[i], starts[i], ends[i])
                batch = with_column(batch, "text", texts)
            yield batch

    taken = taken.mapInArrow(cut, T.StructType([T.StructField(f.name, f.dataType) for f in taken.schema]))
    if "n_chars" in df.columns:
        length = F.length("text").cast(df.schema["n_chars"].dataType)
        taken = taken.withColumn("n_chars", F.when(F.col(end) - F.col(first) < F.col(size), length).otherwise(F.col("n_chars")))
    return taken.select(*df.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the words that a corpus mixed to weights 5, 2, 1 takes of it."""
    docs = stored(
        read_table(spark, folder, "documents").select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
        ),
        "mix-sizes",
    )
    taken = F.expr("aggregate(spans, 0L, (sum, s) -> sum + s.end_word - s.first_word)")
    return mix_sources(docs, "size", shards=8).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "spans"
    )
