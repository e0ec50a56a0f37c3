"""Integer arithmetic, safe ratios and numeric string parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

# Limit the exponent to four digits: no column type supports a larger range, and rescaling a
# decimal by a longer exponent could stall a task for minutes.
_NUMBER_PATTERN = r"\A\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?0*\d{1,4})?\s*\z"
# Logs often write integers as floats (7.0), so those skip decimal arithmetic too.
_PLAIN_INTEGER_PATTERN = r"\A-?\d{1,18}+(?:\.0++)?+\z"


def truncating_div(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating toward zero; return null when the divisor is 0."""
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide an integer by a positive constant, rounding toward negative infinity."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null when ``denominator`` is 0."""
    return F.try_divide(numerator, denominator).cast("double")


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse decimal or scientific notation as ``data_type``; return null if it does not fit.

    ``7``, ``7.0`` and ``0.7e1`` are all valid integers. Fractions, out-of-range values, ``NaN``
    and ``Infinity`` are not: values are never rounded to fit an integer type.
    """
    if isinstance(data_type, (DoubleType, FloatType)):
        value = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
        return F.when(F.abs(value) < float("inf"), value)
    if isinstance(data_type, DecimalType) and data_type.scale > 0:
        return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(data_type))
    rounded = text.try_cast("decimal(38,0)")
    is_integer = _significant_digits(text) == _significant_digits(
        rounded.cast("string")
    )
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(
        text.rlike(_PLAIN_INTEGER_PATTERN), integer_part.try_cast(data_type)
    ).when(text.rlike(_NUMBER_PATTERN), F.when(is_integer, rounded.try_cast(data_type)))


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, r"[eE].*|\D", ""), F.lit("0"))
