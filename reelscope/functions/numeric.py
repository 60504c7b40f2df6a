"""Numeric and calendar expressions shared by the queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals, returned as a double.

    Rounding a double directly turns 1.005 into 1.01 on one engine and 1.0 on
    another; going through a decimal rounds the printed value consistently.
    """
    return F.round(x.cast("decimal(38,10)"), places).cast("double")


def rounded_ratio(numerator: Column, denominator: Column, places: int, factor: int = 1) -> Column:
    """``factor * numerator / denominator`` of whole numbers, rounded half away from zero, as a double.

    The quotient is never rounded before: whether its last digit goes up is decided by
    the remainder, in whole numbers.  A zero or missing denominator gives NULL.
    """
    n = F.abs(numerator.cast("decimal(20,0)")) * F.lit(factor * 10 ** places).cast("decimal(12,0)")
    d = F.nullif(F.abs(denominator.cast("decimal(20,0)")), F.lit(0).cast("decimal(20,0)"))
    rest = n % d
    units = ((n - rest) / d).cast("double") + F.when(rest * 2 >= d, 1).otherwise(0)
    return F.signum(numerator.cast("double")) * F.signum(denominator.cast("double")) * units / float(10 ** places)


def whole_ratio(numerator: Column, denominator: Column) -> Column:
    """Ratio of two whole numbers to 18 decimals or more, so that close ratios still rank apart."""
    return F.try_divide(numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)"))


def ieee_divide(numerator: Column, denominator: Column) -> Column:
    """Floating-point division with IEEE results: x/0 is +-Inf and 0/0 is NaN.

    Spark's ``/`` returns NULL on a zero divisor; series arithmetic needs the
    IEEE values so that a 0/0 stays visible as "not a number".
    """
    n = numerator.cast("double")
    d = denominator.cast("double")
    return (
        F.when(d != 0, n / d)
        .when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(n) | (n == 0), F.lit(float("nan")))
        .when(n > 0, F.lit(float("inf")))
        .otherwise(F.lit(float("-inf")))
    )


def nan_to_null(x: Column) -> Column:
    """Map NaN to NULL (results report 'not a number' as NULL)."""
    return F.when(~F.isnan(x), x)


def month_name_padded(month: Column) -> Column:
    """English month name right-padded with spaces to nine characters ('May      ')."""
    return F.rpad(F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), "MMMM"), 9, " ")


def decade_label(year: Column) -> Column:
    """'1990s' for any year of the 1990s."""
    return F.concat((F.floor(year / 10) * 10).cast("bigint").cast("string"), F.lit("s"))
