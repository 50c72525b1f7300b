"""Classes of copies and near copies, found by BagMinHash bands and verified by bag overlap."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.llm.bag_minhash import bags, signatures
from canteiro.llm.tables import send_small_batches, unused_name
from canteiro.llm.words import mixed_bits, shingle_hashes, word_hashes
from canteiro.operators.components import connected_components
from canteiro.sources.tables import read_table, stored

SIMILARITY = 0.8
# Two texts of similarity 0.8 share one of 20 bands of 5 places with a chance of 99.96 %.
BANDS, PLACES = 20, 5
# New hubs are chosen while at least this share of the comparisons link; the rest is searched by rare shingles.
LEAST_YIELD = 0.01
# Size of the table that tells common shingles from rare ones, one byte each.
SLOTS = 1 << 20
CHARS_AT_ONCE = 1_000_000


def groups_of(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Parts of the batches with a bounded amount of text each."""
    for batch in batches:
        first, size, texts = 0, 0, []
        for at, value in enumerate(batch.column(text), 1):
            texts.append(value.as_py())
            size += len(texts[-1] or "")
            if size >= CHARS_AT_ONCE or at == batch.num_rows:
                yield batch.slice(first, at - first), texts
                first, size, texts = at, 0, []


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: a 128-bit hash of its word sequence (null without words) and the keys of its bands."""
    for batch, texts in groups_of(batches, "text"):
        nodes = sequence_hashes(texts)
        places = signatures(*bags(texts), len(texts), BANDS * PLACES).view(np.uint64)
        keys = np.zeros((len(texts), BANDS), np.uint64)
        for band in range(BANDS):
            for place in places[:, band * PLACES : (band + 1) * PLACES].T:
                keys[:, band] = mixed_bits(keys[:, band] + place + np.uint64(band + 1))
        lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.view(np.int64).ravel())
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(nodes, pa.binary()), lists], names=["key", "node", "bands"])


def sequence_hashes(texts: list[str | None]) -> list[bytes | None]:
    words, first = word_hashes(texts)
    sizes = np.diff(first)
    place = (np.arange(len(words)) - np.repeat(first[:-1], sizes)).astype(np.uint64)
    halves = []
    for seed in (1, 2):
        mixed = mixed_bits(words + mixed_bits(place * np.uint64(2) + np.uint64(seed)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
        halves.append(mixed_bits(sums[first[1:]] - sums[first[:-1]] + sizes.astype(np.uint64)))
    both = np.stack(halves, axis=1)
    return [row.tobytes() if size else None for row, size in zip(both, sizes, strict=True)]


def pack_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in groups_of(batches, "text"):
        owners, hashes, counts = bags(texts)
        cuts = np.searchsorted(owners, np.arange(1, len(texts)))
        packed = [pa.array([x.tobytes() for x in np.split(a, cuts)], pa.binary()) for a in (hashes, counts.astype(np.uint32))]
        nodes = pa.array(sequence_hashes(texts), pa.binary())
        yield pa.RecordBatch.from_arrays([nodes, *packed], names=["node", "shingles", "counts"])


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weighted Jaccard similarity of each pair of bags."""
    for batch in batches:
        found = []
        columns = [batch.column(c) for c in ("shingles", "counts", "hub_shingles", "hub_counts")]
        for a, n, b, m in zip(*columns, strict=True):
            a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            n, m = np.frombuffer(n.as_py(), np.uint32).astype(np.int64), np.frombuffer(m.as_py(), np.uint32).astype(np.int64)
            _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            common = int(np.minimum(n[i], m[j]).sum())
            found.append(common / (int(n.sum()) + int(m.sum()) - common))
        pair = [batch.column("node"), batch.column("hub"), pa.array(found, pa.float64())]
        yield pa.RecordBatch.from_arrays(pair, names=["node", "hub", "similarity"])


def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many bags of the task have a shingle in each slot."""
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for packed in batch.column("shingles"):
            np.add.at(total, np.frombuffer(packed.as_py(), np.uint64) % SLOTS, 1)
    slots = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "bags"])


def rarest(batches: Iterator[pa.RecordBatch], commonness: np.ndarray, least: float) -> Iterator[pa.RecordBatch]:
    """The rarest members of each bag, as many as cannot all be missing from a similar bag."""
    for batch in batches:
        for node, shingles, counts in zip(*(batch.column(c) for c in ("node", "shingles", "counts")), strict=True):
            shingles, counts = np.frombuffer(shingles.as_py(), np.uint64), np.frombuffer(counts.as_py(), np.uint32)
            size = int(counts.sum())
            # The second, third ... copy of a shingle is a member of its own.
            copy = np.arange(size) - np.repeat(np.cumsum(counts, dtype=np.int64) - counts, counts)
            owner = np.repeat(shingles, counts)
            members = mixed_bits(owner + mixed_bits(copy.astype(np.uint64)))
            kept = size - math.ceil(least * size - 1e-9) + 1
            first = np.lexsort((members, commonness[owner % SLOTS]))[:kept]
            # A similar bag of the same size or larger shares one of fewer members still.
            indexed = size - math.ceil(2 * least / (1 + least) * size - 1e-9) + 1
            columns = [
                pa.array([node.as_py()] * len(first), pa.binary()),
                pa.array(members[first].view(np.int64)),
                pa.array(np.arange(len(first))),
                pa.array(np.full(len(first), size)),
                pa.array(np.arange(len(first)) < indexed),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "member", "place", "size", "indexed"])


def rare_shingle_pairs(bags_left: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """All pairs of bags from different classes that may reach similarity ``least``: ``node``, ``hub``.

    With the members of all bags in one order, rare ones first, two similar bags share a
    member near the front of both: at ``least`` 0.8 within the first ninth of the smaller
    bag and the first fifth of the larger. So a passage that very many texts have in common
    brings pairs only where it fills eight ninths of a text. ``roots`` names the class that
    a bag already belongs to.
    """
    slots = bags_left.mapInArrow(tally, "slot bigint, bags bigint").groupBy("slot").agg(F.sum("bags").alias("bags")).toArrow()
    commonness = np.zeros(SLOTS, np.uint8)
    commonness[slots["slot"].to_numpy()] = np.log2(slots["bags"].to_numpy()) + 1
    shared = bags_left.sparkSession.sparkContext.broadcast(commonness)
    rare = bags_left.mapInArrow(
        lambda batches: rarest(batches, shared.value, least), "node binary, member bigint, place bigint, size bigint, indexed boolean"
    )
    rare = stored(rare.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "rare")
    # Texts of the largest class around a member meet only those of other classes.
    held = rare.groupBy("member", "root").agg(F.count(F.lit(1)).alias("texts"), F.max("indexed").alias("indexed"))
    held = held.groupBy("member").agg(
        F.max(F.struct("texts", "root"))["root"].alias("main"), F.count(F.lit(1)).alias("classes"), F.max("indexed").alias("met")
    )
    mixed = stored(rare.join(held.where("classes > 1 AND met").select("member", "main"), "member"), "rare")
    # The members up to the shared one are in one bag only, which bounds the overlap.
    may_be_alike = f"""a.member = b.member AND a.root <> b.root AND (a.size, a.node) < (b.size, b.node)
        AND least(a.size - a.place, b.size - b.place) * (1 + {least}) >= {least} * (a.size + b.size) - 1e-6"""
    smaller, others = mixed.where("indexed"), mixed.where("root <> main")

    def met(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.alias("a").join(right.alias("b"), F.expr(may_be_alike)).select("a.node", F.col("b.node").alias("hub"))

    return met(smaller.where("root <> main"), mixed).unionByName(met(smaller.where("root = main"), others)).distinct()


def similar_texts(nodes: DataFrame, rows: DataFrame, least: float) -> DataFrame:
    """Links between different texts of similarity ``least`` or more: ``node``, ``hub``.

    Texts with a band in common form a bucket. Its hub is the text with the most
    partners over all buckets, such as the original of many edited copies; the others
    are compared with it alone, so work grows with the members and not with their pairs.
    Texts unlike their hub choose a new one among themselves, as long as this links many.
    Buckets that still hold several classes are then searched for every link between
    these, by the rare shingles that similar texts must share.
    """
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = stored(banded.join(shared, "band"), "buckets")
    partners = members.groupBy("node").agg(F.sum("members").alias("partners"))
    wanted = rows.join(nodes.join(partners, "node").select("key").distinct(), "key", "left_semi").select("text")
    packed = wanted.mapInArrow(pack_bags, "node binary, shingles binary, counts binary").dropDuplicates(["node"])
    packed = stored(packed, "bags")
    hubs = packed.select(*(F.col(c).alias(f"hub_{c}") for c in ("node", "shingles", "counts")))
    hubs = hubs.withColumnRenamed("hub_node", "hub")
    alike = F.col("similarity") >= least

    def compared(pairs: DataFrame) -> DataFrame:
        both = pairs.join(packed, "node").join(hubs, "hub")
        return stored(both.mapInArrow(compare, "node binary, hub binary, similarity double"), "compared")

    left = stored(members.select("node", "band").join(partners, "node"), "buckets")
    links = None
    while True:
        hub = left.groupBy("band").agg(F.max(F.struct("partners", "node"))["node"].alias("hub"))
        asked = left.join(hub, "band").where("node <> hub")
        judged = compared(asked.select("node", "hub").distinct())
        found = judged.where(alike).select("node", "hub")
        links = found if links is None else links.unionByName(found)
        pairs_made, pairs_linked = judged.agg(F.count(F.lit(1)), F.count_if(alike)).first()
        if pairs_linked <= LEAST_YIELD * pairs_made:
            break
        left = stored(asked.join(judged.where(~alike), ["node", "hub"]).select("node", "band", "partners"), "buckets")

    roots = connected_components(links, "node", "hub")
    classed = members.select("node", "band").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = classed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    unsettled = members.join(several, "band", "left_semi").select("node").distinct()
    rest = compared(rare_shingle_pairs(packed.join(unsettled, "node", "left_semi"), roots, least))
    return links.unionByName(rest.where(alike).select("node", "hub"))


def near_copy_classes(df: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """The ``key`` of each row with its ``class_id``: the smallest key among its copies and near copies.

    Texts are bags of 5-word shingles, compared without case of A-Z, marks and spacing;
    a text of fewer words is one shingle. Two texts are linked from a weighted Jaccard
    similarity of ``least`` on, and linked texts share a class. Equal word sequences are
    joined first, so copies cost no comparisons. Rows without words (null and empty
    texts) are classes of their own, and rows without a key have a null class. Rows with
    equal keys are judged by their own texts.
    """
    key_type = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    send_small_batches(df.sparkSession)
    signed = stored(rows.mapInArrow(sign, f"key {key_type}, node binary, bands array<bigint>"), "signatures")
    worded = signed.where("node IS NOT NULL").groupBy("node")
    nodes = stored(worded.agg(F.min("key").alias("key"), F.first("bands").alias("bands")), "texts")
    links = stored(similar_texts(nodes, rows, least), "links")

    roots = connected_components(links, "node", "hub")
    rooted = nodes.select("node", "key").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = rooted.groupBy("root").agg(F.min("key").alias("class_id"))
    # Written first, so that the join below can split a node that very many copies share.
    by_node = stored(rooted.join(classes, "root").select("node", "class_id"), "classes")
    own = F.when(F.col("key").isNotNull(), F.coalesce("class_id", "key"))
    return signed.select("key", "node").join(by_node, "node", "left").select(F.col("key").alias(key), own.alias("class_id"))


def one_of_each_class(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the row with the smallest key of each class of copies and near copies.

    Of rows that agree in key and text one stays. Rows without a key all stay.
    """
    kept = unused_name(df, "kept")
    firsts = near_copy_classes(df, key, text).where(F.col(key) == F.col("class_id")).select(F.col(key).alias(kept)).distinct()
    first = df.join(firsts, F.col(f"`{key}`") == F.col(kept), "left_semi").dropDuplicates([key, text])
    return first.unionByName(df.where(F.col(f"`{key}`").isNull()))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of copies and near copies of every document, named after its smallest id."""
    return near_copy_classes(read_table(spark, folder, "documents"))
