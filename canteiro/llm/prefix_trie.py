"""Shared beginnings of conversations as a trie, with subtree totals rolled up in bands of depths.

A node is named by the smallest conversation that runs through it, and its depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canteiro.sources.tables import stored

# Depths in one band: bounds what a node explodes to. Bands of bands keep the rounds few.
BAND = 16
IDS_PER_PIECE = 10_000


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and depth: the hash of its turns so far, and the bytes of the last.

    The 128-bit hash joins the hashes of all turns up to here, each made with its own
    depth, so equal beginnings have equal hashes and no turn needs the ones before it.
    """
    # Both windows share one order, so that a conversation is sorted once.
    in_order = Window.partitionBy("conv").orderBy("turn", "role", "text")
    numbered = turns.withColumn("depth", F.row_number().over(in_order).cast("long"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    own = [F.bit_xor(F.xxhash64(F.lit(seed), "depth", "role", "text")).over(so_far).alias(f"hash{seed}") for seed in (1, 2)]
    none = F.lit(0).cast("long")
    top = conversations.select("conv", none.alias("depth"), none.alias("hash1"), none.alias("hash2"), none.alias("bytes"))
    return top.unionByName(numbered.select("conv", "depth", *own, F.octet_length("text").cast("long").alias("bytes")))


def to_ancestors(nodes: DataFrame, places: DataFrame, top: str, amounts: Sequence[str]) -> DataFrame:
    """Sum ``amounts`` of each node into its ancestors from depth ``top`` to ``bottom``, at most a band of them."""
    exploded = nodes.select("conv", F.explode(F.sequence(F.expr(top), F.col("bottom"))).alias("depth"), *amounts)
    # Nodes of one conversation are summed first, so each of its places is looked up once.
    own = exploded.groupBy("conv", "depth").agg(*(F.sum(a).alias(a) for a in amounts))
    found = own.join(places, ["conv", "depth"]).groupBy(F.col("owner").alias("conv"), "depth")
    return found.agg(*(F.sum(a).alias(a) for a in amounts))


def subtree_totals(nodes: DataFrame, places: DataFrame, deepest: int, amounts: Sequence[str], band: int = BAND) -> DataFrame:
    """For each node the totals of ``amounts`` over its subtree, the node included.

    First each node adds to its ancestors within its band of ``band`` depths. The nodes at
    the top of a band then hold the sum of their part of the band. They form a trie of
    their own, ``band`` times less deep, which is totalled the same way. Their complete
    totals go to the ancestors in the band above. So a node explodes to ``band`` rows at
    most, and the number of steps grows with the logarithm of the depth.

    ``places`` names the node (by its ``owner``) at each ``depth`` of a conversation.
    """
    if band < 2:
        raise ValueError("a band has at least 2 depths")
    within = nodes.withColumn("bottom", F.col("depth"))
    partial = stored(to_ancestors(within, places, f"depth - depth % {band}", amounts), "band-totals")
    if deepest < band:
        return partial
    tops = partial.where(F.col("depth") % band == 0).withColumn("depth", (F.col("depth") / band).cast("long"))
    top_places = places.where(F.col("depth") % band == 0).withColumn("depth", (F.col("depth") / band).cast("long"))
    complete = subtree_totals(tops, top_places, deepest // band, amounts, band).withColumn("depth", F.col("depth") * band)
    above = complete.where("depth > 0").withColumn("bottom", F.col("depth") - 1)
    # The top of the band above already has its complete total.
    passed_on = to_ancestors(above, places, f"depth - {band - 1}", amounts)
    inner = partial.where(F.col("depth") % band > 0).unionByName(passed_on)
    totals = inner.groupBy("conv", "depth").agg(*(F.sum(a).alias(a) for a in amounts))
    return stored(complete.unionByName(totals), "subtree-totals")


def id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the pieces of each node, joined by commas; the pieces of a node follow one another."""
    node, digest = None, None

    def finished() -> pa.RecordBatch:
        values = [[node[0]], [node[1]], [digest.hexdigest()]]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["conv", "depth", "ends"])

    for batch in batches:
        for row in batch.to_pylist():
            if (row["conv"], row["depth"]) != node:
                if node:
                    yield finished()
                node, digest = (row["conv"], row["depth"]), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(row["ids"].encode())
    if node:
        yield finished()


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node the digest of the conversations that end there, ascending.

    Ids are joined in pieces of bounded length first; a node's pieces then pass one task one by one.
    """
    piece = F.expr(f"id div {IDS_PER_PIECE}").alias("piece")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("id")), lambda i: i.cast("string")), ",")
    pieces = ends.groupBy("conv", "depth", piece).agg(ids.alias("ids"))
    in_order = pieces.repartition("conv", "depth").sortWithinPartitions("conv", "depth", "piece")
    return in_order.mapInArrow(id_digests, "conv bigint, depth bigint, ends string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``;
    ``conversations`` may name further ids that have no turns. Turns are ordered by
    ``turn``, null first; ties by role and text. Null roles and texts count as empty.
    Repeated rows are turns of their own; rows without a conversation id are left out, as
    no conversation can be named for them. Other columns are ignored. Without any
    conversation there are no nodes.

    Returns ``conv_id`` (the smallest member) and ``depth``, ``parent_conv_id`` (null for
    the root), ``n_convs``, ``n_children``, ``n_leaves`` of the subtree,
    ``saved_tokens`` (over the subtree, the bytes of each node's last text times its
    members but one) and ``ends_sha256`` of the members that end there.
    """
    given = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ids = given.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv")))
    paths = stored(prefixes(given, ids.distinct()), "prefixes")
    node = ["depth", "hash1", "hash2"]
    members = paths.groupBy(*node).agg(
        F.min("conv").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.first("bytes").alias("bytes")
    )
    members = stored(members, "nodes")
    # Written first, so that the join can split a beginning that very many conversations share.
    places = stored(paths.join(members.select(*node, "owner"), node).select("conv", "depth", "owner"), "places")

    nodes = members.select(F.col("owner").alias("conv"), "depth", "n_convs", "bytes")
    above = places.select("conv", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent"))
    nodes = nodes.join(above, ["conv", "depth"], "left")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth"))
    nodes = nodes.join(children.agg(F.count(F.lit(1)).alias("n_children")), ["conv", "depth"], "left")
    leaf = F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long")
    nodes = stored(nodes.withColumn("n_leaves", leaf).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("bytes")), "nodes")

    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(nodes, places, deepest, ["n_leaves", "saved_tokens"], band)
    last = places.groupBy("conv").agg(F.max(F.struct("depth", "owner")).alias("last"))
    ends = end_digests(last.select(F.col("last.owner").alias("conv"), F.col("last.depth").alias("depth"), F.col("conv").alias("id")))
    whole = nodes.drop("n_leaves", "saved_tokens").join(totals, ["conv", "depth"]).join(ends, ["conv", "depth"], "left")
    return whole.select(
        F.col("conv").alias("conv_id"),
        "depth",
        F.col("parent").alias("parent_conv_id"),
        "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
