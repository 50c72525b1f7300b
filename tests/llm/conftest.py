"""Small documents with nulls, ties, repeats and long texts, shared by the tests of the corpus operators."""

import os
import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, passages int, shard int"


def sentence(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows():
    """Invented rows; columns such as ``size`` clash with names that the operators add."""
    rng = random.Random(5)
    base = sentence(rng, 80)
    texts = [None, "", " \n\t", "!!!", "Ä", base, base.upper() + ".", base + " one more", "\n".join([base[:60]] * 4)]
    texts += [sentence(rng, n) for n in (1, 4, 9, 30, 30, 20_000)] + [f"{base[:60]}\n{sentence(rng, 12)}" for _ in range(4)]
    rows = [(i, t, None if i % 3 else "xx", (None, "b", "a", "a")[i % 4], None, "x", 1, 9) for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
