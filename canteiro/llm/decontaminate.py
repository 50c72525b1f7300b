"""Benchmark decontamination: passages of test items found and cut with a generalised suffix automaton."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canteiro.llm.tables import send_small_batches, sent_once, unused_name, with_column
from canteiro.llm.words import WORD, words
from canteiro.sources.tables import read_table, stored

WINDOW = 10
WORDS_PER_AUTOMATON = 500_000
MOST_COVERAGE = 0.5


class ItemAutomaton:
    """Suffix automaton of the word sequences of several test items.

    State 0 is the start. ``step`` follows a document word by word and keeps the
    longest run of words, ending at that word, that occurs in some item.
    """

    def __init__(self, items: Iterable[tuple[object, list[bytes]]], window: int) -> None:
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = array("q", [-1]), array("q", [0])
        self.word_ids: dict[bytes, int] = {}
        coded = [(item, [self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in ws]) for item, ws in items if ws]
        for _, ids in coded:
            last = 0
            for word in ids:
                last = self._extend(last, word)
        # Items by the state that stands for one of their windows, with the window's length.
        self.ends: dict[int, dict[int, set]] = {}
        for item, ids in coded:
            size = min(window, len(ids))
            state = length = 0
            for i, word in enumerate(ids):
                state, length = self.step(state, length, word)
                if i + 1 >= size:
                    self.ends.setdefault(self._holder(state, size), {}).setdefault(size, set()).add(item)
        self.shortest = min((min(window, len(ids)) for _, ids in coded), default=window)
        # The nearest state on the suffix path, itself included, at which windows end.
        self.nearest = array("q", [-1]) * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.ends else self.nearest[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            exact = self.length[target] == self.length[last] + 1
            self.link[new] = target if exact else self._split(last, word, target)
        return new

    def _split(self, before: int, word: int, target: int) -> int:
        """Give the shorter sequences of ``target`` a state of their own."""
        short = self._state(dict(self.next[target]), self.length[before] + 1, self.link[target])
        self.link[target] = short
        while before >= 0 and self.next[before].get(word) == target:
            self.next[before][word] = short
            before = self.link[before]
        return short

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _holder(self, state: int, length: int) -> int:
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        while word not in self.next[state]:
            state = self.link[state]
            if state < 0:
                return 0, 0
            length = self.length[state]
        return self.next[state][word], length + 1

    def windows(self, text_words: list[bytes]) -> tuple[list[tuple[int, int, int]], set]:
        """Occurring windows as (first word, end word, longest match there), and their items.

        A word of no item ends every match, so only stretches of known words are followed.
        """
        get = self.word_ids.get
        known = np.fromiter((get(w, 0) for w in text_words), np.int64, len(text_words))
        edges = np.flatnonzero(np.diff(known != 0, prepend=False, append=False))
        found, items = [], set()
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            if end - start < self.shortest:
                continue
            state = length = 0
            for at, word in enumerate(known[start:end].tolist(), start + 1):
                state, length = self.step(state, length, word)
                holder = self.nearest[state]
                while holder > 0:
                    for size, owners in self.ends[holder].items():
                        if size <= length:
                            found.append((at - size, at, length))
                            items |= owners
                    holder = self.nearest[self.link[holder]]
        return found, items


def joined_spans(found: Iterable[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Merge overlapping windows; a merged span keeps its longest match."""
    spans: list[tuple[int, int, int]] = []
    for start, end, longest in sorted(found):
        if spans and start < spans[-1][1]:
            start, before, most = spans.pop()
            end, longest = max(end, before), max(longest, most)
        spans.append((start, end, longest))
    return spans


def automata(benchmark: DataFrame, item: str, text: str, window: int, most_words: int) -> Iterator[ItemAutomaton]:
    """Automata over the items, each of about ``most_words`` words; a longer item has one of its own."""
    block, size = [], 0
    for key, value in benchmark.select(item, text).toLocalIterator():
        item_words = words(value)
        if block and size + len(item_words) > most_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        block.append((key, item_words))
        size += len(item_words)
    if size:
        yield ItemAutomaton(block, window)


ADDED = ("n_words", "passages", "items")
SPANS = "array<struct<first_word:int,end_word:int,longest_match:int>>"


def find_benchmark_passages(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    words_per_automaton: int = WORDS_PER_AUTOMATON,
) -> DataFrame:
    """Mark where texts repeat ``window`` consecutive words of a test item, or all of a shorter item.

    Adds ``n_words``, ``passages`` (merged spans of words with the longest match in
    each) and ``items`` (ids of the items found, as sorted strings); columns of these
    names are replaced. Words are compared without case of A-Z. Null texts have no
    words; items without words are never found, and an item without an id marks
    passages but is not listed. Rows stay where they are: a large benchmark is cut
    into automata of bounded size, and the rows stream past each of them in turn.
    """
    df = df.drop(*ADDED)
    send_small_batches(df.sparkSession)
    out = df.select(
        "*", F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("passages"), F.array().cast("array<string>").alias("items")
    )
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in out.schema])
    blocks = automata(benchmark, item, item_text, window, words_per_automaton)
    for automaton in [next(blocks, ItemAutomaton([], window)), *blocks]:
        received = sent_once(df.sparkSession, automaton)

        def search(batches: Iterator[pa.RecordBatch], received=received) -> Iterator[pa.RecordBatch]:
            automaton = received()
            for batch in batches:
                sizes, passages, items = [], [], []
                earlier = zip(batch.column("passages").to_pylist(), batch.column("items").to_pylist(), strict=True)
                for value, (spans, known) in zip(batch.column(text), earlier, strict=True):
                    text_words = words(value.as_py())
                    found, owners = automaton.windows(text_words)
                    sizes.append(len(text_words))
                    before = [(s["first_word"], s["end_word"], s["longest_match"]) for s in spans]
                    merged = joined_spans([*before, *found]) if found else before
                    passages.append([dict(zip(("first_word", "end_word", "longest_match"), s, strict=True)) for s in merged])
                    items.append(sorted({*known, *(str(o) for o in owners if o is not None)}))
                for name, column in zip(ADDED, (sizes, passages, items), strict=True):
                    batch = with_column(batch, name, column)
                yield batch

        out = out.mapInArrow(search, schema)
    return out


def without_spans(value: str, spans: list[tuple[int, int]]) -> str:
    """``value`` without the words of each span and what stands between them."""
    places = [m.span() for m in re.finditer(WORD, value)]
    kept, at = [], 0
    for first, end in spans:
        kept.append(value[at : places[first][0]])
        at = places[end - 1][1]
    return "".join([*kept, value[at:]])


def remove_benchmark_passages(
    df: DataFrame, benchmark: DataFrame, window: int = WINDOW, most_coverage: float = MOST_COVERAGE
) -> DataFrame:
    """Cut the passages of test items out of ``text``; drop rows of which they cover more than ``most_coverage``.

    The columns stay as they are; ``n_chars`` follows a cut text. Rows without such a
    passage, null texts among them, are returned unchanged.
    """
    own = {name: unused_name(df, f"{name}_of_row") for name in ADDED if name in df.columns}
    found = find_benchmark_passages(df.withColumnsRenamed(own), benchmark, window=window)
    covered = F.aggregate("passages", F.lit(0), lambda n, p: n + p["end_word"] - p["first_word"])
    # Written first: steps chained in one task would each hold a Python worker, and its memory, on every core.
    kept = stored(found.where(covered <= most_coverage * F.col("n_words")), "passages")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = {i: spans for i, spans in enumerate(batch.column("passages").to_pylist()) if spans}
            if hits:
                texts = batch.column("text").to_pylist()
                for i, spans in hits.items():
                    texts[i] = without_spans(texts[i], [(s["first_word"], s["end_word"]) for s in spans])
                batch = with_column(batch, "text", texts)
                if "n_chars" in batch.schema.names:
                    lengths = batch.column("n_chars").to_pylist()
                    batch = with_column(batch, "n_chars", [len(texts[i]) if i in hits else n for i, n in enumerate(lengths)])
            yield batch

    schema = T.StructType([T.StructField(f.name, f.dataType) for f in kept.schema])
    return kept.mapInArrow(cut, schema).drop(*ADDED).withColumnsRenamed({v: k for k, v in own.items()}).select(*df.columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words repeat test items, and which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end_word"] - p["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "passages",
    )
