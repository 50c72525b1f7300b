"""Reading dates from text without ever failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from canteiro.functions.util import as_column

# Registration dates: yyyy-MM-dd or yyyy/MM/dd (one separator used twice),
# optionally followed by a space or T and a clock time.
REGISTRATION_DATE_PATTERN = (
    r"^([0-9]{4})([-/])([0-9]{2})\2([0-9]{2})"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]{1,9})?)?)?\z"
)

# Payload dates: the first ten characters, ISO form only.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def registration_date(col: Column | str) -> Column:
    """Safe cast of register date text; anything unreadable gives NULL.

    Impossible days such as 2021-02-30 give NULL, never an error.
    """
    c = as_column(col)
    iso = F.concat_ws(
        "-",
        F.regexp_extract(c, REGISTRATION_DATE_PATTERN, 1),
        F.regexp_extract(c, REGISTRATION_DATE_PATTERN, 3),
        F.regexp_extract(c, REGISTRATION_DATE_PATTERN, 4),
    )
    return F.when(c.rlike(REGISTRATION_DATE_PATTERN), iso.try_cast("date"))


def iso_date_prefix(col: Column | str) -> Column:
    """Date from the first 10 characters when they are a real yyyy-MM-dd day."""
    prefix = F.substring(as_column(col), 1, 10)
    return F.when(prefix.rlike(ISO_DATE_PATTERN), prefix.try_cast("date"))
