"""Filters, the latest-row window, and the joins of the base table and keys."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canteiro.functions.dates import registration_date
from canteiro.functions.text import COMPANY_ID_WIDTH, has_company_id_width, strip_non_digits

# Works registered on or after this day make up the base table.
DEFAULT_CUTOFF = dt.date(2020, 1, 1)


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The whole row with the highest ``order`` for each ``key`` value.

    NULL keys form one group. Catalyst turns ``row_number() == 1`` into a
    partial group limit that runs before the shuffle, so a key holding a large
    share of the rows sends at most one row per map task across the network.
    """
    window = Window.partitionBy(key).orderBy(F.col(order).desc())
    return (
        df.withColumn("__rank", F.row_number().over(window))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )


def registered_since(
    df: DataFrame,
    date_column: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    keep_date_as: str | None = None,
) -> DataFrame:
    """Rows whose date text reads as a day on or after ``cutoff``.

    Unreadable, empty or NULL texts drop silently; the text column is kept.
    """
    day = registration_date(date_column)
    if keep_date_as:
        return df.withColumn(keep_date_as, day).where(F.col(keep_date_as) >= F.lit(cutoff))
    return df.where(day >= F.lit(cutoff))


def attach_latest_child(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    order: str,
    suffix: str = "_1",
) -> DataFrame:
    """Each parent row with the columns of its latest child row (left join).

    Keys compare as exact text, NULL keys never match, and parents without a
    child keep NULL child columns. The child's key and order columns are not
    carried; child columns whose names clash with a parent's get ``suffix``.
    """
    latest = latest_per_key(children.where(F.col(key).isNotNull()), key, order)
    parent_names = {c.lower() for c in parents.columns}
    renamed = []
    for name in latest.columns:
        if name in (key, order):
            continue
        target = name + suffix if name.lower() in parent_names else name
        renamed.append(F.col(name).alias(target))
    right = latest.select(F.col(key).alias("__child_key"), *renamed)
    joined = parents.join(right, F.col(key) == F.col("__child_key"), "left")
    return joined.drop("__child_key")


def company_key(id_text: Column | str) -> Column:
    """The digits of a responsible party's id, used as the company key."""
    return strip_non_digits(id_text)


def with_company_key(df: DataFrame, id_column: str, key_name: str = "cnpj") -> DataFrame:
    """Rows whose id keeps exactly 14 digits, with those digits as ``key_name``."""
    keyed = df.withColumn(key_name, company_key(id_column))
    return keyed.where(has_company_id_width(F.col(key_name), COMPANY_ID_WIDTH))


def distinct_company_keys(df: DataFrame, id_column: str, key_name: str = "cnpj") -> DataFrame:
    """Distinct valid company keys; every spelling of an id collapses to one."""
    return with_company_key(df.select(id_column), id_column, key_name).select(key_name).distinct()


def without_stored_row(keys: DataFrame, stored: DataFrame, key: str = "cnpj") -> DataFrame:
    """Keys that have no stored row, whatever that row's status."""
    return keys.join(stored.select(key), key, "left_anti")


def keys_with_status(stored: DataFrame, status: str, key: str = "cnpj",
                     status_column: str = "status_consulta") -> DataFrame:
    """Non-NULL keys of stored rows whose status equals ``status`` exactly."""
    return (
        stored.where((F.col(status_column) == status) & F.col(key).isNotNull())
        .select(key)
        .distinct()
    )


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(n) for n in names])
