"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames and the query that applies it to
a whole table. Nothing outside this package depends on it.
"""
