"""Reading numbers from text with a 0.0 fallback."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canteiro.functions.util import as_column

# A whole decimal literal: sign, digits with an optional point fraction,
# optional exponent, white space around it.
DECIMAL_LITERAL_PATTERN = r"^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number_or_zero(col: Column | str) -> Column:
    """The number a text spells, or 0.0 (NULL, empty, '1,5', 'NaN', words)."""
    c = as_column(col)
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    value = F.when(c.rlike(DECIMAL_LITERAL_PATTERN), trimmed.try_cast("double"))
    return F.coalesce(value, F.lit(0.0))


# Areas as the register writes them: 1234,56 or 1.234,56; else 1234.56, where a
# single point is always the decimal point.
COMMA_AREA_PATTERN = r"^([0-9]+|[0-9]{1,3}([.][0-9]{3})+),[0-9]+\z"
POINT_AREA_PATTERN = r"^[0-9]+([.][0-9]+)?\z"


def area_value(col: Column | str) -> Column:
    """The number of square metres a text spells, or NULL."""
    text = F.regexp_replace(as_column(col), r"^\s+|\s+\z", "")
    with_point = F.translate(F.translate(text, ".", ""), ",", ".")
    return F.when(text.rlike(COMMA_AREA_PATTERN), with_point.try_cast("double")).when(
        text.rlike(POINT_AREA_PATTERN), text.try_cast("double")
    )
