"""Cleaning expressions for text landed from CSV exports.

All take a string column and return a typed column; junk becomes NULL rather
than failing the job, so one bad value never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal wide enough for any integer or money text in the catalog.
_WIDE = "decimal(38,10)"


def clean_boolean(text: Column) -> Column:
    """True only for case-insensitive 'true'; anything else, NULL included, is false."""
    return F.coalesce(F.lower(text) == "true", F.lit(False))


def clean_date(text: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """A date in ``pattern``; impossible or malformed dates become NULL."""
    return F.try_to_timestamp(text, F.lit(pattern)).cast("date")


def clean_integer(text: Column, type_name: str = "bigint") -> Column:
    """Integer text, accepting a zero fraction ('123.0'); other fractions and junk give NULL.

    Going through a wide decimal keeps 64-bit values exact, which a double would not.
    """
    d = text.try_cast(_WIDE)
    whole = d == F.floor(d)
    return F.when(whole, d.try_cast(type_name))


def clean_double(text: Column) -> Column:
    """Decimal text as a double; junk, NaN and infinities give NULL."""
    v = text.try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def is_integer_text(text: Column) -> Column:
    """Whether the text is a plain (optionally signed) integer that fits in 64 bits."""
    return text.rlike(r"^[+-]?[0-9]+$") & text.try_cast("bigint").isNotNull()
