"""Language identification by cross-parsing against one suffix automaton per language."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canteiro.llm.tables import send_small_batches, sent_once, unused_name
from canteiro.sources.tables import read_table

UNDETERMINED = "und"
SPACE = ord(" ")
ROWS_PER_LANGUAGE = 100
CHARS_PER_LANGUAGE = 40_000
STRETCH = 512
# A prediction this clear, for a text with this many letters, overrules a given label. Among 3,358
# labelled texts that the models had not learnt from, it changed one label: "de" for English-like text.
CLEAR_SCORE = 0.3
CLEAR_LETTERS = 200
SYMBOLS_AT_ONCE = 2_000_000


def automaton(symbols: Sequence[int], width: int) -> np.ndarray:
    """Suffix automaton of one sequence as a flat table: state + symbol gives the next state.

    States are multiples of ``width``; 0 is the start and also stands for "no such
    continuation", as no step leads back to the start.
    """
    following, link, length = [{}], [-1], [0]
    last = 0
    for symbol in symbols:
        new, state = len(following), last
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and symbol not in following[state]:
            following[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = following[state][symbol]
            if length[target] > length[state] + 1:
                short = len(following)
                following.append(dict(following[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                link[target] = short
                while state >= 0 and following[state].get(symbol) == target:
                    following[state][symbol] = short
                    state = link[state]
                target = short
            link[new] = target
        last = new
    table = np.zeros((len(following), width), np.int32)
    for state, steps in enumerate(following):
        table[state, list(steps)] = [s * width for s in steps.values()]
    return table.ravel()


class LanguageModels(NamedTuple):
    """Models read the UTF-8 bytes of letters, so that a script of any size needs few symbols.

    ``letter_of`` maps code points to the letter in lower case, and to a space for all but
    letters. ``symbol_of`` maps bytes to symbols: 0 for the space, 1 for bytes never seen in
    training.
    """

    languages: list[str]
    tables: list[np.ndarray]
    letter_of: np.ndarray
    symbol_of: np.ndarray

    def symbols(self, text: str) -> np.ndarray:
        """The bytes of all letters as symbols, with one 0 for each gap between words."""
        found = self.letter_of[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        keep = found != SPACE
        keep[1:] |= found[:-1] != SPACE
        return self.symbol_of[utf8_bytes(found[keep])]

    def phrase_rates(self, texts: Sequence[str]) -> np.ndarray:
        """Phrases per symbol that each language (column) needs for each text (row); NaN without letters.

        A phrase is the longest stretch, from where the last one ended, that occurs in
        the language's training text. All texts are cut into stretches of ``STRETCH``
        symbols and parsed side by side, one symbol of each at a time.
        """
        coded = [self.symbols(t) for t in texts]
        coded = [c if c.any() else c[:0] for c in coded]
        sizes = np.array([len(c) for c in coded], np.int64)
        joined = np.concatenate(coded) if coded else np.zeros(0, np.uint8)
        pieces = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(texts)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = (np.cumsum(sizes) - sizes)[owner] + nth * STRETCH
        length = np.minimum(STRETCH, sizes[owner] - nth * STRETCH)
        order = np.argsort(-length, kind="stable")
        owner, start, length = owner[order], start[order], length[order]
        rates = np.full((len(texts), len(self.languages)), np.nan)
        if not len(owner):
            return rates
        active = np.searchsorted(-length, -np.arange(length[0]), side="left")
        phrases = np.ones((len(self.languages), len(owner)), np.int32)
        states = np.zeros((len(self.languages), len(owner)), np.int32)
        for at, lanes in enumerate(active.tolist()):
            symbols = joined[start[:lanes] + at].astype(np.int32)
            for i, table in enumerate(self.tables):
                reached = table.take(states[i, :lanes] + symbols)
                ended = reached == 0
                phrases[i, :lanes] += ended
                states[i, :lanes] = np.where(ended, table.take(symbols), reached)
        for i in range(len(self.languages)):
            rates[:, i] = np.bincount(owner, phrases[i], len(texts))
        rates[sizes == 0] = np.nan
        return rates / np.maximum(sizes, 1)[:, None]


def utf8_bytes(codes: np.ndarray) -> np.ndarray:
    return np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)


def build_models(samples: Mapping[str, str]) -> LanguageModels:
    """Models of the languages whose training text is given."""
    letters = (chr(code) for code in range(0x110000))
    letter_of = np.array([ord(c.lower()[0]) if c.isalpha() else SPACE for c in letters], np.uint32)
    models = LanguageModels(sorted(samples), [], letter_of, np.arange(256, dtype=np.uint8))
    seen = np.unique(np.concatenate([np.zeros(0, np.uint8), *(models.symbols(text) for text in samples.values())]))
    seen = seen[seen != SPACE]
    symbol_of = np.ones(256, np.uint8)
    symbol_of[SPACE] = 0
    symbol_of[seen] = np.arange(2, len(seen) + 2)
    models = models._replace(symbol_of=symbol_of)
    for language in models.languages:
        models.tables.append(automaton(models.symbols(samples[language]).tolist(), len(seen) + 2))
    return models


def train(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    rows_per_language: int = ROWS_PER_LANGUAGE,
    chars_per_language: int = CHARS_PER_LANGUAGE,
) -> LanguageModels:
    """Learn each label's model from a bounded sample of passages, chosen by their hash.

    Each text offers one passage, from a place given by the text's hash, so that common page
    headers do not fill the sample; copies of a passage count once. At most
    ``rows_per_language`` passages and ``chars_per_language`` characters of each label are
    used. Rows without text or label are skipped.
    """
    nth = F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("text"), "text"))
    part = max(1, chars_per_language // rows_per_language)
    whole = F.col(f"`{text}`")
    start = F.pmod(F.xxhash64(whole), F.greatest(F.length(whole) - part, F.lit(0)) + 1).cast("int") + 1
    sample = (
        labelled.select(F.col(f"`{language}`").alias("language"), F.substring(whole, start, F.lit(part)).alias("text"))
        .where("language IS NOT NULL AND text <> ''")
        .distinct()
        .withColumn("nth", nth)
        .where(F.col("nth") <= rows_per_language)
    )
    texts: dict[str, list[str]] = {}
    for row in sorted(sample.collect(), key=lambda r: (r.language, r.nth)):
        texts.setdefault(row.language, []).append(row.text)
    return build_models({name: "\n".join(parts) for name, parts in texts.items()})


def identify_languages(df: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, the language that needs the fewest phrases per letter, and ``score``.

    ``score`` is the share of phrases that the best language saves over the second:
    0 for a tie (the first by name wins), 1 if there is only one language. Texts that
    are null or hold no letter are ``und`` with score 0, as are all without models.
    Columns of these names are replaced. Whole texts are read.
    """
    df = df.drop("lang_pred", "score")
    send_small_batches(df.sparkSession)
    received = sent_once(df.sparkSession, models)
    schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in df.schema]
        + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = received()
        for batch in batches:
            rates, group, size = [], [], 0
            for value in batch.column(text):
                group.append(value.as_py() or "")
                size += len(group[-1])
                if size >= SYMBOLS_AT_ONCE:
                    rates.append(models.phrase_rates(group))
                    group, size = [], 0
            rates = np.concatenate([*rates, models.phrase_rates(group)])
            names, scores = [UNDETERMINED] * len(rates), np.zeros(len(rates))
            for i in np.flatnonzero(~np.isnan(rates).any(axis=1)) if models.languages else ():
                best, *others = np.sort(rates[i])
                names[i] = models.languages[int(np.argmin(rates[i]))]
                scores[i] = 1 - best / others[0] if others else 1.0
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score"])

    return df.mapInArrow(judge, schema)


def held_out(key: str = "doc_id") -> Column:
    """True for the third of the rows that no model may learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def in_known_language(df: DataFrame) -> DataFrame:
    """Rows whose text is in a language; those without any letter go.

    Models learn from the labelled rows outside the held-out third. A missing ``lang``
    is filled with the prediction. A given one is corrected where the prediction is clear;
    it stays for short texts, and where no model knows its language.
    """
    models = train(df.where(~held_out()))
    own = {c: unused_name(df, f"{c}_of_row") for c in ("lang_pred", "score") if c in df.columns}
    judged = identify_languages(df.withColumnsRenamed(own), models).where(F.col("lang_pred") != UNDETERMINED)
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    differs = F.col("lang").isin(models.languages) & (F.col("lang") != F.col("lang_pred"))
    wrong = differs & (F.col("score") >= CLEAR_SCORE) & (letters >= CLEAR_LETTERS)
    lang = F.when(F.col("lang").isNull() | wrong, F.col("lang_pred")).otherwise(F.col("lang"))
    filled = judged.withColumn("lang", lang).drop("lang_pred", "score")
    return filled.withColumnsRenamed({v: k for k, v in own.items()}).select(*df.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    models = train(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), models)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
