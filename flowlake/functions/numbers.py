"""Numeric parsing for dirty data, and arithmetic that is safe with ANSI mode on or off."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    log1p,
    log2,
    pmod,
    regexp_extract,
    rint,
    when,
)

# Matches a decimal number in ASCII digits. A plain cast would also accept "1d", "0x1p3" and "NaN".
_DECIMAL = r"\A\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_MAX_FLOAT = sys.float_info.max

# Scaling by a power of two preserves the mantissa, so no precision is lost.
SCALE_FACTORS = (2.0**600, 1.0, 2.0**-600)


def to_number(text: Column) -> Column:
    """Parse decimal ``text`` as a double, or return null if it is invalid or out of range."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) <= _MAX_FLOAT), number)


def to_integer(text: Column) -> Column:
    """Parse up to 18 digits, with optional sign and ``.0``, as a bigint; otherwise return null."""
    return regexp_extract(text, r"\A\s*+([+-]?\d{1,18})(?:\.0)?\s*+\z", 1).try_cast(
        "bigint"
    )


def to_flag(text: Column) -> Column:
    """Parse ``text`` with ``to_integer``, returning null unless the result is 0 or 1."""
    return when(to_integer(text).isin(0, 1), to_integer(text))


def to_measure(text: Column) -> Column:
    """Parse ``text`` as a double, using 0 for null, blank, invalid, NaN and infinite values."""
    # Adding zero normalizes -0.0 to 0.0.
    return coalesce(to_number(text) + 0.0, lit(0.0))


def number_kind(text: Column) -> Column:
    """Classify ``text`` as null, blank, nan, infinite, negative, number or other."""
    number = text.try_cast("double")
    decimal_kind = (
        when(number.between(0, _MAX_FLOAT), "number")
        .when(number.between(-_MAX_FLOAT, 0), "negative")
        .otherwise("infinite")
    )
    return (
        when(text.isNull(), "null")
        # Fast path: nearly all values are short unsigned numbers, which need no cast to classify.
        .when(text.rlike(r"\A\d{1,30}+(?:\.\d*+)?\z"), "number")
        .when(text.rlike(_DECIMAL), decimal_kind)
        .when(text.rlike(r"\A\s*+\z"), "blank")
        .when(text.rlike(r"(?i)\A\s*+nan\s*+\z"), "nan")
        .when(text.rlike(r"(?i)\A\s*+[+-]?inf(?:inity)?\s*+\z"), "infinite")
        .otherwise("other")
    )


def rate(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    return when(denominator > 0, numerator / denominator).otherwise(0.0)


def floor_to(value: Column, step: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def log_scale(value: Column) -> Column:
    """Return ``ln(1 + value)``, first clamping ``value`` to be non-negative and finite."""
    return log1p(least(greatest(value, lit(0.0)), lit(_MAX_FLOAT)))


def safe_scale_factor(magnitude: Column) -> Column:
    """Choose from ``SCALE_FACTORS`` so values up to ``magnitude`` are safe to square and sum."""
    scale_up, unscaled, scale_down = SCALE_FACTORS
    return (
        when(magnitude > 2.0**300, scale_down)
        .when(magnitude < 2.0**-300, scale_up)
        .otherwise(unscaled)
    )


def binary_magnitude(value: Column) -> Column:
    """Return the exact ``floor(log2(value))`` if ``value`` is positive and finite, else null."""
    # log2 is inexact near powers of two, so correct it by comparing with the nearest power.
    nearest_exponent = rint(log2(value))
    exponent = nearest_exponent - (F.pow(2.0, nearest_exponent) > value).cast("int")
    return when((value > 0) & (value <= _MAX_FLOAT), exponent.cast("int"))
