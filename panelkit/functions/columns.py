"""Scalar column expressions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The placeholder the feed writes for "no price-rise threshold yet".
MPV_PLACEHOLDER = "-"

# A cast alone would also take words such as NaN and numbers with a type suffix such as 5d.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_number(text: Column) -> Column:
    """Text of a JSON scalar to a double: the placeholder '-' is 0.0, numeric text is
    its number, anything else (for example '3,5') is null."""
    trimmed = F.trim(text)
    return F.when(trimmed == F.lit(MPV_PLACEHOLDER), F.lit(0.0)).otherwise(to_double(text))


def to_double(text: Column) -> Column:
    """Text of a JSON scalar to a double, null when it is not a number."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER), trimmed.try_cast("double"))


def played_flag(text: Column) -> Column:
    """1 when the played flag is true or 1 (as JSON text), else 0."""
    flag = F.trim(text)
    # Lower-casing is slow, so the usual spellings are compared first.
    usual = F.when(flag.isin("true", "1"), F.lit(1)).when(flag.isin("false", "0"), F.lit(0))
    return usual.when(F.lower(flag) == "true", F.lit(1)).otherwise(F.lit(0))


def no_negative_zero(c: Column) -> Column:
    """-0.0 becomes 0.0 (x + 0.0 is +0.0 for either zero); other values unchanged."""
    return c + F.lit(0.0)


def round_half_even_1(c: Column) -> Column:
    """Round to one decimal, ties to even, as rint(x * 10) / 10."""
    return no_negative_zero(F.rint(c * 10.0) / 10.0)


def hundredths(c: Column) -> Column:
    """x * 100 rounded half away from zero to a BIGINT."""
    return F.round(c * 100.0, 0).cast("bigint")


def strip_spaces(c: Column) -> Column:
    """Remove surrounding white space (tabs and newlines included)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")
