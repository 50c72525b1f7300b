"""Stupid-backoff language model scores from n-gram counts of the whole corpus."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.llm.words import shingle_hashes, word_hashes
from canteiro.sources.tables import read_table, stored

ORDER = 3
BACKOFF = 0.4
WORDS_PER_BLOCK = 1_000_000
NGRAMS_PER_PARTITION = 4_000_000
LEAST_PARTITIONS = 256


def score_documents(df: DataFrame, key: str = "doc_id", text: str = "text", order: int = ORDER) -> DataFrame:
    """Score each text by a model of all the other texts: ``key``, ``n_words``, ``log_score``, ``score``.

    A word after its n - 1 predecessors scores count(n-gram) / count(predecessors), from
    the longest n-gram that another document holds; each step to a shorter one costs the
    factor 0.4. Unseen words score as if seen half a time. ``log_score`` sums the natural
    logarithms and ``score`` is their mean, null for texts without words (null, empty).
    A document's own n-grams are taken off the counts, so it never vouches for itself;
    repeated rows count as different documents.

    Documents are gathered in blocks of bounded size. Each block sends every n-gram it
    holds once, with its count, to the partition of the n-gram's hash, where the counts
    of all blocks are summed; the sums go back to the blocks that asked. So a word found
    in every document costs one entry for each block, not for each document. The sums
    are stored before they go back, so that the n-grams sent need no disk from then on.
    """
    spark = df.sparkSession
    key_type = df.schema[key].dataType.simpleString()
    blocks = stored(
        df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).mapInArrow(
            word_blocks, f"block string, n_words bigint, keys array<{key_type}>, sizes binary, vocabulary binary, words binary"
        ),
        "word-blocks",
    )
    total = blocks.agg(F.sum("n_words")).first()[0] or 0
    partitions = max(LEAST_PARTITIONS, total * order // NGRAMS_PER_PARTITION)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, sizes, words in rows_of(batches):
            for n in range(1, order + 1):
                distinct, counts, _, _ = distinct_ngrams(words, sizes, n)
                cuts = partition_cuts(distinct, partitions)
                parts = np.flatnonzero(np.diff(cuts))
                ranges = [slice(cuts[part], cuts[part + 1]) for part in parts]
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array(parts, pa.int32()),
                        "block": pa.array([block] * len(parts), pa.string()),
                        "length": pa.array([n] * len(parts), pa.int32()),
                        "ngrams": pa.array([packed(steps(distinct[r])) for r in ranges], pa.binary()),
                        "counts": pa.array([packed(counts[r]) for r in ranges], pa.binary()),
                    }
                )

    def answer(table: pa.Table) -> pa.Table:
        asked = [unpacked(x.as_py(), np.uint64).cumsum() for x in table.column("ngrams")]
        counts = np.concatenate([unpacked(x.as_py(), np.int64) for x in table.column("counts")])
        distinct, place = np.unique(np.concatenate(asked), return_inverse=True)
        sums = np.bincount(place, counts, len(distinct)).astype(np.int64)[place]
        ends = np.cumsum([len(a) for a in asked])
        answers = [packed(s) for s in np.split(sums, ends[:-1])]
        return table.select(["block", "length", "part"]).append_column("sums", pa.array(answers, pa.binary()))

    requests = blocks.mapInArrow(ask, "part int, block string, length int, ngrams binary, counts binary")
    with shuffles_dropped(spark):
        answers = stored(
            requests.groupBy("part").applyInArrow(answer, "block string, length int, part int, sums binary"), "ngram-sums"
        )
    known = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("length", "part", "sums"))).alias("answers"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replies = batch.column("answers")
            for i, (_, keys, sizes, words) in enumerate(rows_of([batch])):
                sums = [[np.zeros(0, np.int64)] for _ in range(order)]
                for reply in replies[i].as_py() or []:
                    sums[reply["length"] - 1].append(unpacked(reply["sums"], np.int64))
                logs = word_scores(words, sizes, [np.concatenate(s) for s in sums], total)
                ends = np.cumsum(sizes)
                summed = np.concatenate([[0.0], np.cumsum(logs)])
                log_score = summed[ends] - summed[ends - sizes]
                mean = pa.array(log_score / np.maximum(sizes, 1), pa.float64(), mask=sizes == 0)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(sizes, pa.int64()), pa.array(log_score, pa.float64()), mean],
                    names=[key, "n_words", "log_score", "score"],
                )

    schema = f"`{key}` {key_type}, n_words bigint, log_score double, score double"
    return blocks.join(known, "block", "left").mapInArrow(score, schema)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query that ends meanwhile."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def packed(values: np.ndarray) -> bytes:
    """Numbers of 8 bytes compressed, all first bytes first: small numbers then need little space."""
    return pa.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def steps(hashes: np.ndarray) -> np.ndarray:
    """Sorted hashes as the differences from one to the next, which are smaller; their running sum restores them."""
    return np.diff(hashes, prepend=np.uint64(0))


def unpacked(data: bytes, kind: type) -> np.ndarray:
    plain = pa.input_stream(pa.py_buffer(data), compression="zstd").read()
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(8, -1).T).view(kind).ravel()


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather texts into blocks: the block's distinct word hashes, and each text as places among them."""
    for batch in batches:
        texts, first, size = batch.column("text"), 0, 0
        for at in range(batch.num_rows):
            size += len(texts[at].as_py() or "") // 5 + 1
            if size < WORDS_PER_BLOCK and at + 1 < batch.num_rows:
                continue
            hashes, starts = word_hashes(texts[first : at + 1].to_pylist())
            vocabulary, words = np.unique(hashes, return_inverse=True)
            keys = batch.column("key")[first : at + 1]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([uuid.uuid4().hex]),
                    pa.array([len(words)], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                    pa.array([np.diff(starts).tobytes()], pa.binary()),
                    pa.array([packed(steps(vocabulary))], pa.binary()),
                    pa.array([packed(words)], pa.binary()),
                ],
                names=["block", "n_words", "keys", "sizes", "vocabulary", "words"],
            )
            first, size = at + 1, 0


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Each block's id, keys, document sizes and word hashes."""
    for batch in batches:
        columns = [batch.column(c) for c in ("block", "keys", "sizes", "vocabulary", "words")]
        for block, keys, sizes, vocabulary, words in zip(*columns, strict=True):
            hashes = unpacked(vocabulary.as_py(), np.uint64).cumsum()[unpacked(words.as_py(), np.int64)]
            yield block.as_py(), keys.values, np.frombuffer(sizes.as_py(), np.int64), hashes


def distinct_ngrams(words: np.ndarray, sizes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's n-grams of one length in order of hash, and their counts; the words that end one, and which one.

    An n-gram lies in one document, so it ends at the document's nth word or later.
    """
    ends = np.flatnonzero(places(sizes) >= n - 1)
    hashes = shingle_hashes(words, n)[ends - (n - 1)] + np.uint64(n)
    distinct, found, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return distinct, counts, ends, found


def places(sizes: np.ndarray) -> np.ndarray:
    """Each word's place in its document, from 0."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def partition_cuts(distinct: np.ndarray, partitions: int) -> np.ndarray:
    """Where the equal ranges of hash values begin in a sorted array."""
    width = 2**64 // partitions + 1
    edges = np.array([i * width for i in range(1, partitions)], np.uint64)
    return np.concatenate([[0], np.searchsorted(distinct, edges), [len(distinct)]])


def word_scores(words: np.ndarray, sizes: np.ndarray, sums: Sequence[np.ndarray], total: int) -> np.ndarray:
    """Natural logarithm of each word's score; ``sums`` has the corpus counts of the block's distinct n-grams by length."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    longest = np.minimum(places(sizes), len(sums) - 1)
    scores, context = np.zeros(len(words)), np.zeros(0, np.int64)
    for n, known in enumerate(sums):
        _, _, ends, found = distinct_ngrams(words, sizes, n + 1)
        _, at, own = np.unique(found * len(sizes) + owner[ends], return_inverse=True, return_counts=True)
        others = np.zeros(len(words), np.int64)
        others[ends] = known[found] - own[at]
        if n:
            seen = np.flatnonzero(others > 0)
            scores[seen] = np.log(others[seen] / context[seen - 1]) + (longest[seen] - n) * np.log(BACKOFF)
        else:
            rest = np.maximum(total - sizes[owner], 1)
            scores = np.log(np.maximum(others, 0.5) / rest) + longest * np.log(BACKOFF)
        context = others
    return scores


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well a trigram model of all other documents predicts each document."""
    return score_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
