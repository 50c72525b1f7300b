"""Shards that all carry the corpus mixture, by proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.llm.ranks import bucket_count, bucket_starts, running_total
from canteiro.sources.tables import read_table, stored


def interleaved_shards(df: DataFrame, key: str, stratum: str, shards: int, seed: int = 17) -> DataFrame:
    """Deal all rows into ``shards`` shards of equal row counts and equal mixture.

    Rows of each stratum are shuffled by a seeded hash of ``key`` and ranked; rank
    over stratum size places a row between 0 and 1. Sorting all rows by that
    fraction interleaves the strata in proportion, and equal cuts give the shards.

    Adds ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard); they replace
    columns of these names. Row counts of shards differ by one at most. Null strata
    form a stratum of their own, null keys are shuffled like one key, repeated rows
    are dealt separately, and an empty table gives no rows. Pass narrow rows: they
    are written once to the shared folder and shuffled twice.
    """
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    rows = stored(
        df.select(
            F.struct(*(F.col(f"`{c}`") for c in kept)).alias("_row"),
            F.coalesce(F.concat(F.lit("="), F.col(f"`{stratum}`").cast("string")), F.lit("")).alias("_stratum"),
            F.xxhash64(F.lit(seed), F.col(f"`{key}`")).alias("_shuffled"),
        ),
        "shard-rows",
    )
    buckets = bucket_count(rows.count())
    one = F.lit(1).cast("long")

    rows = rows.withColumn("_bucket", F.pmod(F.shiftrightunsigned("_shuffled", 20), F.lit(buckets)))
    starts = bucket_starts(rows, ["_stratum"], "_bucket", one)
    ranked = running_total(rows, ["_stratum"], "_bucket", ["_shuffled"], one, starts, "_rank", "_size")

    spread = stored(
        ranked.withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_size"))
        .withColumn("_bucket", F.floor(F.col("_fraction") * buckets))
        .select("_row", "_stratum", "_fraction", "_bucket"),
        "shard-ranks",
    )
    starts = bucket_starts(spread, [], "_bucket", one)
    placed = running_total(spread, [], "_bucket", ["_fraction", "_stratum"], one, starts, "_place", "_all")

    shard = F.expr(f"_place * {shards} div _all")
    first = F.expr(f"(_shard * _all + {shards - 1}) div {shards}")
    return placed.withColumn("_shard", shard).select(
        "_row.*", F.col("_shard").cast("int").alias("shard"), (F.col("_place") - first).alias("slot")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of eight, each shard with the source mixture of the whole.

    The law is ``rows``: shard row counts are at most one apart.
    """
    payload = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"),
        F.crc32(payload).alias("text_crc32"),
    )
    return interleaved_shards(docs, "doc_id", "source", 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
