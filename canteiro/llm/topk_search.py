"""Exact top-k inner product search with two cover trees, one over queries and one over data."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canteiro.llm.tables import sent_once
from canteiro.sources.tables import read_table, stored

LEAF = 64
ROWS_PER_TREE = 4096
QUERIES_PER_PASS = 50_000
#: Rounding of distances and bounds, relative to the lengths of the vectors.
SLACK = 1e-9


@dataclass
class Node:
    """A ball that covers the vectors ``rows``; a leaf has no children."""

    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None, center: int = 0, leaf: int = LEAF) -> Node:
    """Cover tree: each level's balls have half the radius, and their centres lie further apart than that.

    Balls with only a few vectors share one leaf, and so do vectors that are all equal.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    away = np.linalg.norm(vectors[rows] - vectors[center], axis=1)
    node = Node(vectors[center], float(away.max(initial=0.0)), rows)
    if len(rows) <= leaf or node.radius == 0:
        return node
    few, left = [], rows
    while len(left):
        near = away <= node.radius / 2
        near[np.argmin(away)] = True
        if near.sum() > leaf // 4:
            node.children.append(cover_tree(vectors, left[near], center, leaf))
        else:
            few.append(left[near])
        left = left[~near]
        if len(left):
            center = left[0]
            away = np.linalg.norm(vectors[left] - vectors[center], axis=1)
    loose = np.concatenate(few) if few else rows[:0]
    for part in np.array_split(loose, -(-len(loose) // leaf)) if len(loose) else ():
        middle = vectors[part].mean(axis=0)
        node.children.append(Node(middle, float(np.linalg.norm(vectors[part] - middle, axis=1).max()), part))
    return node


class Best:
    """The ``k`` best (score, id) of each query so far; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int) -> None:
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        k = self.scores.shape[1]
        better = np.flatnonzero((scores >= self.scores[rows, -1:]).any(axis=1))
        rows = rows[better]
        scores = np.hstack([self.scores[rows], scores[better]])
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        order = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(ids, order, axis=1)


def dual_search(
    query_tree: Node, queries: np.ndarray, query_ids: np.ndarray, tree: Node, data: np.ndarray, ids: np.ndarray, best: Best
) -> None:
    """Compare all queries with all data, except where two balls cannot hold a match.

    No inner product between two balls exceeds that of their centres plus what the
    radii allow. A pair is left out when this bound is below the worst kth score among
    the queries of its ball.
    """

    def bound(a: Node, b: Node) -> float:
        long_a, long_b = np.linalg.norm(a.center), np.linalg.norm(b.center)
        reach = a.radius * long_b + b.radius * long_a + a.radius * b.radius
        return float(a.center @ b.center) + reach + SLACK * (long_a + a.radius) * (long_b + b.radius)

    open_pairs = [(bound(query_tree, tree), query_tree, tree)]
    while open_pairs:
        most, a, b = open_pairs.pop()
        if most < best.scores[a.rows, -1].min():
            continue
        if not a.children and not b.children:
            scores = queries[a.rows] @ data[b.rows].T
            scores[query_ids[a.rows][:, None] == ids[b.rows]] = -np.inf
            best.add(a.rows, scores, ids[b.rows])
            continue
        split_query = a.children and (not b.children or a.radius >= b.radius)
        pairs = [(c, b) for c in a.children] if split_query else [(a, c) for c in b.children]
        # The most promising pair is taken next, so that kth scores rise early.
        open_pairs += sorted(((bound(*p), *p) for p in pairs), key=lambda p: p[0])


def nearest(
    df: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "vector", queries_per_pass: int = QUERIES_PER_PASS
) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``df`` with the highest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to
    the smaller id. A row never matches a query with its own id. Vectors hold whole
    numbers and products stay below 2**53, so that every score is exact. Rows with a
    null id or vector take no part, nor do vectors of another length than the query's.
    The product of two empty vectors is 0.
    A query that is repeated is answered once for each row.

    Queries pass the data in blocks of bounded size. Each task indexes its rows in
    trees of bounded size and returns its ``k`` best for each query; these are merged
    per query. ``df`` is read once for each block.
    """
    spark = df.sparkSession
    given = stored(
        queries.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("v"))
        .where("id IS NOT NULL AND v IS NOT NULL"),
        "queries",
    )
    rows = df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("v"))
    rows = rows.where("id IS NOT NULL AND v IS NOT NULL")
    schema = "query bigint, query_id bigint, vec_id bigint, score bigint"
    found = spark.createDataFrame([], schema)
    for number, block in enumerate(blocks(given, queries_per_pass)):
        trees, first = {}, number * queries_per_pass
        for size, (ids, vectors) in by_length(block).items():
            trees[size] = (first, ids, vectors, cover_tree(vectors))
            first += len(ids)
        received = sent_once(spark, trees)

        def search(batches: Iterator[pa.RecordBatch], received=received) -> Iterator[pa.RecordBatch]:
            trees = received()
            best = {size: Best(len(ids), k) for size, (_, ids, _, _) in trees.items()}
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_PER_TREE):
                    part = by_length(batch.slice(at, ROWS_PER_TREE).to_pylist())
                    for size in part.keys() & trees.keys():
                        ids, data = part[size]
                        _, query_ids, vectors, tree = trees[size]
                        dual_search(tree, vectors, query_ids, cover_tree(data), data, ids, best[size])
            for size, top in best.items():
                query, place = np.nonzero(top.scores > -np.inf)
                first, query_ids, _, _ = trees[size]
                columns = (first + query, query_ids[query], top.ids[query, place], top.scores[query, place].astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], names=["query", "query_id", "vec_id", "score"]
                )

        found = found.unionByName(rows.mapInArrow(search, schema))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def blocks(queries: DataFrame, size: int) -> Iterator[list[dict]]:
    block = []
    for row in queries.toLocalIterator():
        block.append(row.asDict())
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def by_length(rows: list[dict]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the rows, for each length of vector."""
    groups: dict[int, list[dict]] = {}
    for row in rows:
        groups.setdefault(len(row["v"]), []).append(row)
    return {
        size: (np.array([r["id"] for r in group], np.int64), np.array([r["v"] for r in group], np.float64).reshape(len(group), size))
        for size, group in groups.items()
    }


def whole_numbers(df: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Add ``vector``: each component times ``scale``, rounded down; null where a component is null or not finite."""
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return df.withColumn("vector", F.when(fit, scaled))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches, among all embeddings, of each embedding whose id is divisible by 50."""
    rows = whole_numbers(read_table(spark, folder, "embeddings")).select("vec_id", "vector")
    return nearest(rows, rows.where("vec_id % 50 = 0"), 5)
