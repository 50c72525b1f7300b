"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os

import pytest

from canteiro.session import fresh_folder, local_session


@pytest.fixture(scope="session")
def spark():
    # Jobs write under spark.checkpoint.dir; only when it is unset does the
    # local session get a fresh temporary folder (see canteiro.session).
    session = local_session("*", 8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def scratch(spark):
    """A fresh folder for one test's tables."""
    return fresh_folder(spark, "test")


def values(df, *cols):
    """Rows of ``df`` as a sorted list of tuples (order-insensitive compare)."""
    rows = [tuple(r[c] for c in (cols or df.columns)) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))
