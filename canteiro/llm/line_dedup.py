"""Removal of lines that many documents share, such as menus and licence notes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.llm.tables import unused_name
from canteiro.sources.tables import read_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"


def without_ends(line: Column) -> Column:
    """The line without blanks at its ends."""
    return F.btrim(line, F.lit(BLANKS))


def folded(bare: Column) -> Column:
    """``bare`` with A-Z in lower case; ``lower`` is the fast way for ASCII, and would change other letters too."""
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def drop_shared_lines(
    df: DataFrame, key: str = "doc_id", text: str = "text", least_docs: int = 3, least_chars: int = 20
) -> DataFrame:
    """Drop lines held by ``least_docs`` or more documents, except in the one with the largest key.

    Lines are compared without blanks at their ends and without case of A-Z, and hashed to 128 bits; keys shorter than
    ``least_chars`` code points always stay. The document that keeps a shared line
    keeps all its copies of it. Adds ``n_lines`` (before dropping), ``n_dropped``
    and ``kept_text``; columns of these names are replaced.

    Null and empty texts are one empty line. Each row counts as a document; rows with
    equal keys keep or lose a line together, and a null key sorts below all others.
    """
    kept = [c for c in df.columns if c.lower() not in ("n_lines", "n_dropped", "kept_text")]
    lines = F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), "\n", -1)
    split = df.select(F.col(f"`{key}`").alias("_doc"), lines.alias("_lines"))
    hashes = [F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit("line"), "_key").alias("_h2")]
    long_enough = F.length("_key") >= least_chars

    keys = F.transform(F.transform("_lines", without_ends), folded)
    once_per_doc = split.select("_doc", F.explode(F.array_distinct(keys)).alias("_key")).where(long_enough)
    shared = (
        once_per_doc.select("_doc", *hashes)
        .groupBy("_h1", "_h2")
        .agg(F.count(F.lit(1)).alias("_docs"), F.max("_doc").alias("_keeper"))
        .where(F.col("_docs") >= least_docs)
        .drop("_docs")
    )
    # Written first, so that the join below can split a line that very many documents hold.
    shared = stored(shared, "shared-lines")
    placed = split.select("_doc", F.posexplode("_lines").alias("_at", "_line"))
    placed = placed.withColumn("_bare", without_ends(F.col("_line"))).where(F.length("_bare") >= least_chars)
    placed = placed.withColumn("_key", folded(F.col("_bare")))
    dropped = (
        placed.select("_doc", "_at", *hashes)
        .join(shared, ["_h1", "_h2"])
        .where(~F.col("_doc").eqNullSafe(F.col("_keeper")))
        .groupBy("_doc")
        .agg(F.collect_set("_at").alias("_places"))
    )
    all_lines, doc, places_gone = (unused_name(df, wish) for wish in ("lines", "doc", "places"))
    dropped = dropped.select(F.col("_doc").alias(doc), F.col("_places").alias(places_gone))
    gone = F.coalesce(places_gone, F.array().cast("array<int>"))
    # Positions in rows that share a key may lie beyond the end of the shorter text.
    places = F.sequence(F.lit(0), F.size(all_lines) - 1)
    stay = F.array_except(places, gone)
    return (
        df.select(*(F.col(f"`{c}`") for c in kept))
        .join(dropped, F.col(f"`{key}`").eqNullSafe(F.col(doc)), "left")
        .withColumn(all_lines, lines)
        .select(
            *(F.col(f"`{c}`") for c in kept),
            F.size(all_lines).cast("long").alias("n_lines"),
            (F.size(all_lines) - F.size(stay)).cast("long").alias("n_dropped"),
            F.when(F.col(places_gone).isNull(), F.coalesce(F.col(f"`{text}`"), F.lit("")))
            .otherwise(F.array_join(F.transform(stay, lambda i: F.get(F.col(all_lines), i)), "\n"))
            .alias("kept_text"),
        )
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many of them others share, and a digest of the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
