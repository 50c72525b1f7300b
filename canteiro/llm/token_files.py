"""Token-id shards: raw ids in key order, with a minimal perfect hash index for access by key.

A folder holds ``manifest.json`` and two files for each shard. ``*.ids`` is nothing but
the token ids of its documents, end to end. ``*.index`` says where each document lies.
"""

from __future__ import annotations

import io
import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.llm.tables import send_small_batches
from canteiro.llm.words import encoded, mixed_bits
from canteiro.session import fresh_folder
from canteiro.sources.tables import read_table

END_ID = 1
REMEMBERED_WORDS = 500_000


class WordEncoder(dict):
    """Token ids of words, as bytes, kept once they are known.

    The tokenizer treats each piece between blanks on its own. Plain words go straight
    to its vocabulary model; any other piece goes through the whole tokenizer.
    """

    PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        setup = json.loads(self.tokenizer.to_str())
        steps = [n["type"] for n in (setup["normalizer"] or {}).get("normalizers", [])]
        self.lower_case_words = steps == ["NFC", "Replace", "Lowercase"] and setup["model"]["type"] == "BPE"
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def __missing__(self, piece: bytes) -> bytes:
        text = piece.decode("utf-8", "replace")
        plain = self.PLAIN.fullmatch(text) if self.lower_case_words else None
        if plain and plain[2]:
            found = self[piece[:-1]] + self[piece[-1:]]
        elif plain:
            word = text.lower().translate(self.letters)
            found = array(self.code, [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes()
        else:
            found = array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[piece] = found
        return found

    def ids(self, text: str | None) -> bytes:
        if not self.lower_case_words:
            return self[encoded(text or "")]
        data = encoded(text or "")
        # Case never matters to this tokenizer, except in the names of its special tokens.
        return b"".join(map(self.__getitem__, (data if b"<|" in data else data.lower()).split()))


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys.

    Each level hashes the keys left over into a bit table; a key that has a place to
    itself is settled there, and its number is the count of settled places before it.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        before, self.ranks = 0, []
        for bits in levels:
            self.ranks.append(before + np.cumsum(bits) - bits)
            before += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            places = cls.places(keys, len(levels), 2 * len(keys))
            bits = np.bincount(places, minlength=2 * len(keys)) == 1
            levels.append(bits)
            keys = keys[~bits[places]]
        return cls(levels)

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        return (mixed_bits(keys + seed) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, from 0; any number or -1 for a key that was not built in."""
        out = np.full(len(keys), -1, np.int64)
        for level, bits in enumerate(self.levels):
            open_keys = np.flatnonzero(out < 0)
            places = self.places(keys[open_keys], level, len(bits))
            settled = bits[places]
            out[open_keys[settled]] = self.ranks[level][places[settled]]
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mixed_bits(keys ^ np.uint64(0xA0761D6478BD642F)) >> np.uint64(32)).astype(np.uint32)


class ShardIndex:
    """Where the documents of a shard lie: ``ends`` in ids, and for each key its first document and their number."""

    def __init__(self, arrays: dict[str, np.ndarray]) -> None:
        self.keys, self.ends = arrays["keys"], arrays["ends"]
        self.first, self.copies, self.prints = arrays["first"], arrays["copies"], arrays["prints"]
        bits, sizes = np.unpackbits(arrays["bits"]).astype(bool), arrays["sizes"]
        self.hash = PerfectHash(np.split(bits[: sizes.sum()], np.cumsum(sizes)[:-1]) if len(sizes) else [])

    @staticmethod
    def build(keys: np.ndarray, ends: np.ndarray, without_key: int) -> dict[str, np.ndarray]:
        """``keys`` are sorted; the first ``without_key`` documents have none."""
        distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
        unsigned = distinct.view(np.uint64)
        table = PerfectHash.build(unsigned)
        order = np.argsort(table.numbers(unsigned))
        return {
            "keys": keys,
            "ends": ends,
            "first": first[order] + without_key,
            "copies": copies[order],
            "prints": fingerprints(unsigned)[order],
            "bits": np.packbits(np.concatenate([np.zeros(0, bool), *table.levels])),
            "sizes": np.array([len(b) for b in table.levels], np.int64),
        }

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First document and number of documents of each key; number 0 for a key that is not here."""
        unsigned = keys.astype(np.int64).view(np.uint64)
        numbers = self.hash.numbers(unsigned)
        known = numbers >= 0
        known[known] = self.prints[numbers[known]] == fingerprints(unsigned[known])
        slots = np.where(known, numbers, 0)
        if not len(self.first):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        return self.first[slots], np.where(known, self.copies[slots], 0)

    def span(self, document: int) -> tuple[int, int]:
        return int(self.ends[document - 1]) if document else 0, int(self.ends[document])


def located(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or an address, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def read_manifest(folder: str) -> dict:
    store, path = located(folder)
    with store.open_input_stream(f"{path}/manifest.json") as file:
        return json.loads(file.read())


def load_index(folder: str, name: str) -> ShardIndex:
    store, path = located(folder)
    with store.open_input_stream(f"{path}/{name}.index") as file:
        with np.load(io.BytesIO(file.read())) as arrays:
            return ShardIndex(dict(arrays))


def write_token_shards(
    df: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID
) -> None:
    """Encode ``text`` and write the ids, each document closed by ``end_id``, in ascending order of ``key``.

    ``folder`` is shared storage that every executor reaches; ``tokenizer`` is the path
    of a tokenizer file on every machine. Keys are whole numbers. Null and empty texts
    are the end id alone. Rows with equal keys lie next to each other; rows without a
    key come first and are found by reading, not by key. A task that runs again writes
    new files, and the manifest names only those of the tasks that ended well.
    """
    send_small_batches(df.sparkSession)
    rows = df.select(F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{text}`").alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = WordEncoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        store, path = located(folder)
        number = TaskContext.get().partitionId()
        name = f"shard-{number:06}-{uuid.uuid4().hex[:12]}"
        keys, sizes, without_key = [], [], 0
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                column = batch.column("key")
                without_key += column.null_count
                keys.append(column.drop_null().to_numpy(zero_copy_only=False))
                for value in batch.column("text"):
                    ids = encoder.ids(value.as_py()) + end
                    sizes.append(len(ids) // encoder.dtype.itemsize)
                    out.write(ids)
        if not sizes:
            store.delete_file(f"{path}/{name}.ids")
            return
        sorted_keys = np.concatenate(keys).astype(np.int64)
        index = io.BytesIO()
        np.savez(index, **ShardIndex.build(sorted_keys, np.cumsum(sizes), without_key))
        with store.open_output_stream(f"{path}/{name}.index") as out:
            out.write(index.getvalue())
        ends = [int(k) for k in sorted_keys[[0, -1]]] if len(sorted_keys) else [None, None]
        made = {"number": number, "name": name, "ids": sum(sizes), "first_key": ends[0], "last_key": ends[1]}
        yield pa.RecordBatch.from_pylist([made | {"dtype": encoder.dtype.str}], schema=shard_schema)

    shard_schema = pa.schema(
        [("number", pa.int32()), ("name", pa.string()), ("ids", pa.int64())]
        + [("first_key", pa.int64()), ("last_key", pa.int64()), ("dtype", pa.string())]
    )
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    written = ordered.mapInArrow(
        write, "number int, name string, ids bigint, first_key bigint, last_key bigint, dtype string"
    )
    shards, start = [], 0
    for row in sorted(written.collect()):
        shards.append(row.asDict() | {"start": start})
        start += row["ids"]
    store, path = located(folder)
    with store.open_output_stream(f"{path}/manifest.json") as out:
        out.write(json.dumps({"shards": shards, "ids": start}).encode())


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder of shards: ``key``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. Documents with a key are found
    through the index.
    """
    shards = read_manifest(folder)["shards"]
    schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = located(folder)
        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            shard = shards[number]
            index = load_index(folder, shard["name"])
            with store.open_input_stream(f"{path}/{shard['name']}.ids") as file:
                ids = np.frombuffer(file.read(), shard["dtype"])
            found, copies = index.find(np.unique(index.keys))
            keyed = np.repeat(found, copies) + np.concatenate([np.arange(n) for n in copies] or [np.arange(0)])
            loose = len(index.ends) - len(index.keys)
            rows = [(None, d) for d in range(loose)] + list(zip(index.keys.tolist(), keyed.tolist(), strict=True))
            for at in range(0, len(rows), 1000):
                part = [(key, index.span(document)) for key, document in rows[at : at + 1000]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([key for key, _ in part], pa.int64()),
                        pa.array([shard["start"] + a for _, (a, _) in part], pa.int64()),
                        pa.array([ids[a:b].astype("<u4").tobytes() for _, (a, b) in part], pa.binary()),
                    ],
                    schema=schema,
                )

    numbers = spark.range(0, len(shards), 1, max(1, len(shards)))
    return numbers.mapInArrow(read, "key bigint, start bigint, ids binary")


def tokens_of(folder: str, key: int) -> list[np.ndarray]:
    """The ids of each document stored under ``key``, read without scanning a shard."""
    found = []
    for shard in read_manifest(folder)["shards"]:
        if shard["first_key"] is None or not shard["first_key"] <= key <= shard["last_key"]:
            continue
        index, dtype = load_index(folder, shard["name"]), np.dtype(shard["dtype"])
        (first,), (copies,) = index.find(np.array([key]))
        store, path = located(folder)
        with store.open_input_file(f"{path}/{shard['name']}.ids") as file:
            for a, b in (index.span(d) for d in range(first, first + copies)):
                found.append(np.frombuffer(file.read_at((b - a) * dtype.itemsize, a * dtype.itemsize), dtype))
    return found


def tokenized(df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the rows of a documents table as token shards and describe each document as read back from them."""
    spark = df.sparkSession
    folder = fresh_folder(spark, "tokens")
    write_token_shards(df, folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, folder).select(
        F.col("key").alias("doc_id"),
        "start",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of all documents, read back from the shards written for them."""
    return tokenized(read_table(spark, folder, "documents"))
