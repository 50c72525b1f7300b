"""From raw documents to token files: the stages that prepare a training corpus, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canteiro.llm.decontaminate import remove_benchmark_passages
from canteiro.llm.language_id import in_known_language
from canteiro.llm.mixing import mixed_documents
from canteiro.llm.near_dedup import one_of_each_class
from canteiro.llm.token_files import tokenized
from canteiro.sources.tables import read_table, stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without any letter; fill in missing languages and correct clearly wrong ones."""
    return in_known_language(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return one_of_each_class(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items; drop documents that are mostly such passages."""
    return remove_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, keep, cut or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs)


def token_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and list the documents in them."""
    return tokenized(docs)


STAGES = [
    ("language", known_language),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("source mix", source_mix),
    ("token files", token_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each reads what the one before has written."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
