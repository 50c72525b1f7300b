"""Fill-in-the-middle texts: cut at word boundaries that a wavelet matrix locates, then reordered."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canteiro.llm.tables import send_small_batches, unused_name
from canteiro.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
CHARS_AT_ONCE = 1_000_000
CUTS = T.StructType().add("units", T.LongType()).add("first", T.IntegerType()).add("second", T.IntegerType())

# Character classes. A unit ends behind a mark and behind the last letter of a word.
MARK, LAST_LETTER, INNER_LETTER = 0, 1, 2
UNIT_ENDS = (MARK, LAST_LETTER)


class Bits:
    """A bit vector that counts the ones before any place in constant time."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def ones(self, place: np.ndarray) -> np.ndarray:
        word, bit = place >> 6, (place & 63).astype(np.uint64)
        below = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """Counts of each symbol before any place of a sequence, from one bit vector for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for shift in reversed(range(bits)):
            ones = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(ones), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, place: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each ``place``."""
        low, high = np.zeros(1, np.int64), place
        for shift, bits, zeros in self.levels:
            if symbol >> shift & 1:
                low, high = zeros + bits.ones(low), zeros + bits.ones(high)
            else:
                low, high = low - bits.ones(low), high - bits.ones(high)
        return high - low


def character_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = (codes | 32) - np.uint32(97) < 26
    follows = np.append(letter[1:], False)
    return np.where(letter, np.where(follows, INNER_LETTER, LAST_LETTER), MARK).astype(np.uint8)


def units_and_cuts(texts: Sequence[str], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text its number of units, and the places (in code points) of two cuts drawn from 0 to all units.

    A unit is a run of ASCII letters or one other character. ``draws`` has two numbers per text.
    """
    # The mark between texts ends the last word of each.
    matrix = WaveletMatrix(character_classes("\n".join(texts)), 2)
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1

    def ended(place: np.ndarray) -> np.ndarray:
        return sum(matrix.rank(c, place) for c in UNIT_ENDS)

    before = ended(starts)
    units = ended(starts + sizes) - before
    wanted = np.sort(draws % (units[:, None] + 1), axis=1)
    low, high = np.repeat(starts, 2).reshape(-1, 2), np.repeat(starts + sizes, 2).reshape(-1, 2)
    # Bisection for the first place with as many units behind it as wanted.
    while (low < high).any():
        middle = (low + high) // 2
        enough = ended(middle) - before[:, None] >= wanted
        low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
    return units, low - starts[:, None]


def _parts(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts in parts of bounded length (or of one text), each with the place of its first."""
    first, size, part = 0, 0, []
    for at, text in enumerate(texts, 1):
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= CHARS_AT_ONCE or at == len(texts):
            yield first, part
            first, size, part = at, 0, []


@F.arrow_udf(CUTS)
def cuts(texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array) -> pa.Array:
    """Units of each text and where it is cut."""
    draws = np.stack([first_draw.to_numpy(zero_copy_only=False), second_draw.to_numpy(zero_copy_only=False)], axis=1)
    units, places = np.zeros(len(texts), np.int64), np.zeros((len(texts), 2), np.int32)
    for first, part in _parts(texts):
        rows = slice(first, first + len(part))
        units[rows], places[rows] = units_and_cuts(part, draws[rows])
    return pa.StructArray.from_arrays([pa.array(units), *map(pa.array, places.T.copy())], names=["units", "first", "second"])


def fill_in_middle(
    df: DataFrame, key: str = "doc_id", text: str = "text", share: int = 90, suffix_first: int = 20, seed: int = 1
) -> DataFrame:
    """Turn ``share`` percent of the texts into prefix, suffix and middle, for learning to fill gaps.

    Adds ``form``, ``output``, ``n_units``, ``prefix_chars`` and ``middle_chars``; they
    replace columns of these names. ``suffix_first`` percent of the cut texts start with
    the suffix (``spm``), the others with the prefix (``psm``). Cuts, share and form are
    drawn from a hash of ``seed`` and ``key``, so reruns agree and rows of one key are
    drawn alike. Empty and null texts, and texts that hold one of the marks, stay
    ``plain`` with null lengths. A null key is drawn like an empty one.
    """
    send_small_batches(df.sparkSession)
    added = ("form", "output", "n_units", "prefix_chars", "middle_chars")
    rows = df.select(*(F.col(f"`{c}`") for c in df.columns if c.lower() not in added or c in (key, text)))
    drawn, cut = unused_name(rows, "drawn"), unused_name(rows, "cut")
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    rows = rows.withColumn(drawn, F.transform(F.sequence(F.lit(1), F.lit(25), F.lit(8)), lambda i: F.conv(digest.substr(i, F.lit(8)), 16, 10).cast("long")))
    rows = rows.withColumn(cut, cuts(whole, F.col(drawn)[0], F.col(drawn)[1]))

    first, second = F.col(cut)["first"], F.col(cut)["second"]
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    plain = (whole == "") | marked | (F.col(drawn)[2] % 100 >= share)
    form = F.when(plain, PLAIN).when(F.col(drawn)[3] % 100 < suffix_first, SUFFIX_FIRST).otherwise(PREFIX_FIRST)
    prefix = F.concat(F.lit(PREFIX), whole.substr(F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), whole.substr(second + 1, F.length(whole)))
    middle = F.concat(F.lit(MIDDLE), whole.substr(first + 1, second - first))
    output = F.when(form == PLAIN, whole).when(form == SUFFIX_FIRST, F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    new = {
        "form": form,
        "output": output,
        "n_units": F.col(cut)["units"],
        "prefix_chars": F.when(~plain, first.cast("long")),
        "middle_chars": F.when(~plain, (second - first).cast("long")),
    }
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in added]
    return rows.select(*kept, *(value.alias(name) for name, value in new.items()))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""

    def behind(mark: str) -> Column:
        """From ``mark`` to the next mark or the end."""
        rest = F.substring_index(output, mark, -1)
        for other in {PREFIX, SUFFIX, MIDDLE} - {mark}:
            rest = F.substring_index(rest, other, 1)
        return rest

    return F.when(form == PLAIN, output).otherwise(F.concat(behind(PREFIX), behind(MIDDLE), behind(SUFFIX)))


def document_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: its form, lengths and digest, and the digest of the text rebuilt."""
    docs = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
