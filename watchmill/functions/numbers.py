"""Strict parsers for integer and price strings, plus arithmetic helpers."""

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    nullif,
    pmod,
    regexp_extract,
    replace,
    substring,
    try_divide,
    when,
)

_PADDED_NUMBER_PATTERN = r"\A\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"


def strict_long(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a bigint. Return null on overflow or for any other input."""
    # The cast is strict except that it accepts padding. Checking the first and last characters is cheaper than a regex.
    is_unpadded = (
        (text >= "+") & (text < ":") & lit(digits).contains(substring(text, -1, 1))
    )
    return when(is_unpadded, text.try_cast("bigint"))


def _extract_price_digits(text: Column) -> Column:
    return nullif(
        regexp_extract(replace(text, lit("$")), _PADDED_NUMBER_PATTERN, 1), lit("")
    )


def price_as_double(text: Column) -> Column:
    """Parse a price like ``$7.99`` as an unrounded double. Return null for ``free``, ``7,99`` or other currencies."""
    return _extract_price_digits(text).try_cast("double")


def price_as_decimal(text: Column) -> Column:
    """Parse a price directly as a decimal, rounding to the nearest cent with ties away from zero."""
    return _extract_price_digits(text).try_cast("decimal(10,2)")


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return try_divide(100.0 * numerator, denominator)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. The result is exact over the full 64-bit range."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
