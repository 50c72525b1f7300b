"""Identifier cleaning: digits only, canonical company ids, digits or NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canteiro.functions.util import as_column

# Width of a company id (CNPJ) in the register.
COMPANY_ID_WIDTH = 14


def strip_non_digits(col: Column | str) -> Column:
    """Keep only ASCII 0-9, in order. NULL stays NULL; no digits gives ''."""
    return F.regexp_replace(as_column(col), "[^0-9]", "")


def canonical_company_id(col: Column | str, width: int = COMPANY_ID_WIDTH) -> Column:
    """Digits left-padded with 0 to ``width``; longer ids are never cut.

    NULL and digit-free text give ``width`` zeros.
    """
    digits = strip_non_digits(F.coalesce(as_column(col), F.lit("")))
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")


def digits_or_null(col: Column | str) -> Column:
    """Digits of a postcode or phone, or NULL when no digit is left."""
    return F.nullif(strip_non_digits(col), F.lit(""))


def has_company_id_width(digits: Column, width: int = COMPANY_ID_WIDTH) -> Column:
    """True when an already stripped id has exactly ``width`` digits."""
    return F.length(digits) == width
