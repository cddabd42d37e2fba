"""Numeric parsing, and sums and means that stay exact over any number of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIXED_POINT_PATTERN = r"\A\s*+[+-]?\d++(?:\.\d*+)?\s*+\z"
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def parse_truncated_long(text: Column) -> Column:
    """Parse a decimal string as a long, truncating toward zero. Return null for other text or on 64-bit overflow.

    A sign, fraction, exponent and surrounding whitespace are allowed. The patterns reject formats that a plain cast
    would accept, such as `NaN`, `1d` and `0x1p3`.
    """
    as_double = text.try_cast("double")
    return F.when(
        text.rlike(_FIXED_POINT_PATTERN),
        F.substring_index(text, ".", 1).try_cast("long"),
    ).when(
        text.rlike(_DECIMAL_PATTERN) & (F.abs(as_double) < float(2**63)),
        as_double.try_cast("long"),
    )


def exact_sum(column: Column) -> Column:
    """Sum integers as decimals to avoid overflow, since the total area in a large catalog exceeds 64 bits."""
    return F.sum(column.cast("decimal(28,0)"))


def sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def mean(total: Column, count: Column) -> Column:
    """Return `total / count` as a double, or null if `count` is zero."""
    return F.try_divide(total.cast("double"), count)


def rounded_mean(total: Column, count: Column) -> Column:
    """Return `total / count` rounded to two decimal places, with ties rounded away from zero.

    The division uses decimals because a double cannot represent a tie such as 1.005 exactly, and a large mean scaled
    by 100 overflows 64 bits.
    """
    numerator = total * 200 + F.when(total < 0, -count).otherwise(count)
    return F.when(
        count > 0,
        ((numerator - numerator % (count * 2)) / (count * 200)).cast("double"),
    )
