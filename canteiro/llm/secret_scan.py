"""Secrets in text: known key forms, and random-looking strings by sliding-window entropy."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.sources.tables import read_table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
LEAST_VALUE = 8
# Bounds how many characters of a long run are held one by one.
WINDOWS_PER_PIECE = 4096
# The character that stands for a count of 0.
ZERO = 48


class CharacterClass(NamedTuple):
    """Runs of these characters are judged by the entropy of each window in them."""

    kind: str
    alphabet: str
    window: int
    least_bits: float


DIGITS, LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
CLASSES = (
    CharacterClass("random_hex", DIGITS + "abcdefABCDEF", 24, 3.0),
    CharacterClass("random_text", DIGITS + LETTERS + LETTERS.upper() + "+/_-", 20, 3.75),
)
# Runs that look random but are not secret: plain words, numbers, words or numbers
# joined by marks, UUIDs, and keys that documentation marks as examples. Groups repeat
# without going back (*+), as the matcher would otherwise need stack for each repetition.
ALLOWED = (
    "[A-Za-z]+",
    "[0-9]+",
    "[A-Za-z]++([+/_-]++[A-Za-z]++)*+[+/_-]*+[0-9]{0,4}",
    "[0-9]++([+/_-]++[0-9]++)*+",
    "[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    ".*EXAMPLE.*",
)
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All matches, leftmost first and without overlap, as (start, hit); offsets count code points.

    ``split`` gives the gaps between the same matches, so their lengths add up to the offsets.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"))
    none = F.array().cast("array<struct<start:int,hit:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        found = F.array(F.struct(start.alias("start"), pair["hit"].alias("hit")))
        return F.struct((start + F.length(pair["hit"])).alias("at"), F.concat(state["found"], found).alias("found"))

    # The gap behind the last match has no hit.
    placed = F.aggregate(
        F.filter(pairs, lambda p: p["hit"].isNotNull()), F.struct(F.lit(0).alias("at"), none.alias("found")), add
    )["found"]
    return F.when(text.rlike(pattern), placed).otherwise(none)


def spans(found: Column, kind: str, rank: int) -> Column:
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(rank).alias("rank"),
            (m["start"] + F.length(m["hit"])).alias("end"),
            F.lit(kind).alias("kind"),
        ),
    ).cast(SPAN)


def random_part(run: Column, kind: CharacterClass) -> Column:
    """Start and end of the stretch of ``run`` covered by windows of high entropy; both are null where there is none.

    Long runs are judged in pieces that overlap, so that each window lies in one piece.
    """
    starts = F.sequence(F.lit(1), F.length(run) - kind.window + 1, F.lit(WINDOWS_PER_PIECE))
    length = F.lit(WINDOWS_PER_PIECE + kind.window - 1)
    # Each step binds its result, which the next one would otherwise work out again at each use.
    pieces = F.transform(starts, lambda start: F.split(run.substr(start, length), ""))
    pieces = F.transform(pieces, lambda p: F.transform(p, lambda c: F.instr(F.lit(kind.alphabet), c)))
    judged = F.transform(pieces, lambda p, i: F.struct(random_windows(p, kind).alias("part"), (i * WINDOWS_PER_PIECE).alias("at")))
    none = F.struct(F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("end"))

    def join(whole: Column, piece: Column) -> Column:
        start = F.coalesce(whole["start"], piece["at"] + piece["part"]["start"])
        return F.struct(start.alias("start"), (piece["at"] + piece["part"]["end"]).alias("end"))

    return F.aggregate(F.filter(judged, lambda p: p["part"]["end"] > 0), none, join)


def random_windows(codes: Column, kind: CharacterClass) -> Column:
    """Start of the first and end of the last window of high entropy; the end is -1 where there is none.

    ``codes`` are the characters as places in the alphabet, from 1. One pass over them adds
    the entering character to the counts and takes off the leaving one. With counts c in a
    window of w characters the entropy is log2(w) - sum(c * log2(c)) / w, so only two terms
    of the sum change. The counts are a string with one character for each of the alphabet,
    which is much faster to change than an array.
    """
    size = kind.window
    most_sum = size * (math.log2(size) - kind.least_bits)

    terms = [0.0, *(c * math.log2(c) for c in range(1, size + 1))]
    # What the sum of terms gains when a count reaches each number.
    gains = F.lit([0.0, *(b - a for a, b in pairwise(terms))])

    def count(counts: Column, place: Column) -> Column:
        return F.ascii(counts.substr(place, F.lit(1))) - ZERO

    def step(state: Column, at: Column) -> Column:
        i, enters, leaves = at["i"], at["enters"], at["leaves"]
        old = F.when(leaves > 0, count(state["counts"], leaves)).otherwise(0)
        new = count(state["counts"], enters) - F.when(enters == leaves, 1).otherwise(0)
        total = state["sum"] - F.get(gains, old) + F.get(gains, new + 1)
        random = (i >= size) & (total <= most_sum + 1e-9)
        left = F.when(leaves > 0, F.overlay(state["counts"], F.char(old - 1 + ZERO), leaves, 1)).otherwise(state["counts"])
        return F.struct(
            F.overlay(left, F.char(new + 1 + ZERO), enters, 1).alias("counts"),
            total.alias("sum"),
            F.when(random & (state["start"] < 0), i - size).otherwise(state["start"]).alias("start"),
            F.when(random, i).otherwise(state["end"]).alias("end"),
        )

    empty = F.struct(
        F.lit(chr(ZERO) * len(kind.alphabet)).alias("counts"),
        F.lit(0.0).alias("sum"),
        F.lit(-1).alias("start"),
        F.lit(-1).alias("end"),
    )

    def move(code: Column, i: Column) -> Column:
        leaves = F.when(i >= size, F.get(codes, i - size)).otherwise(0)
        return F.struct((i + 1).alias("i"), code.alias("enters"), leaves.alias("leaves"))

    moves = F.transform(codes, move)
    return F.aggregate(moves, empty, step, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def random_runs(text: Column, kind: CharacterClass, rank: int, allowed: Sequence[str]) -> Column:
    """Spans of random-looking characters of one class, without allow-listed runs."""
    one = "[" + kind.alphabet.replace("-", r"\-") + "]"
    found = matches(text, f"(?<!{one}){one}{{{kind.window},}}")
    if allowed:
        listed = "^(?:" + "|".join(allowed) + ")$"
        found = F.filter(found, lambda m: ~m["hit"].rlike(listed))
    judged = F.transform(found, lambda m: F.struct(m["start"].alias("at"), random_part(m["hit"], kind).alias("part")))
    return F.transform(
        F.filter(judged, lambda m: m["part"]["start"].isNotNull()),
        lambda m: F.struct(
            (m["at"] + m["part"]["start"]).alias("start"),
            F.lit(rank).alias("rank"),
            (m["at"] + m["part"]["end"]).alias("end"),
            F.lit(kind.kind).alias("kind"),
        ),
    ).cast(SPAN)


def find_secrets(
    df: DataFrame,
    text: str = "text",
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: Sequence[str] = ALLOWED,
) -> DataFrame:
    """Add ``secrets``, the spans that hold secrets, sorted by start; a column of that name is replaced.

    Kinds: ``assign`` (a value of 8 or more characters given to a name such as
    password or token), ``access`` (cloud access key ids), ``hex`` (32 or more hex
    digits), and one kind for each of ``classes``, whose runs count where a window
    reaches the class's entropy and no pattern of ``allowed`` matches the whole run.
    The allow-list never hides the first three kinds. Spans of different kinds may
    overlap. Null and empty texts have none. Texts and runs may be of any length.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))

    def long_value(match: Column) -> Column:
        return F.length(F.regexp_extract(match["hit"], ASSIGN, 2)) >= LEAST_VALUE

    found = [
        spans(F.filter(matches(whole, ASSIGN), long_value), "assign", 0),
        spans(matches(whole, ACCESS), "access", 1),
        spans(matches(whole, HEX), "hex", 2),
        *(random_runs(whole, kind, 3 + i, allowed) for i, kind in enumerate(classes)),
    ]
    return df.withColumn("secrets", F.array_sort(F.concat(*found)))


def listed(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each known form it holds, their digest, and all spans."""
    docs = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return docs.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
