"""Null-safe arithmetic and rounding expressions used by the scoring operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")


def col_or_lit(value) -> Column:
    """A Column as is, a string as a column name, anything else as a literal."""
    if isinstance(value, Column):
        return value
    return F.col(value) if isinstance(value, str) else F.lit(value)


def safe_div(numerator, denominator) -> Column:
    """``a / b`` that is null when ``b`` is 0 or null (never an error)."""
    return F.try_divide(col_or_lit(numerator).cast("double"), col_or_lit(denominator).cast("double"))


def nan_to_null(col) -> Column:
    """Treat a floating NaN as missing, as the analysis defines it."""
    return F.nanvl(col_or_lit(col).cast("double"), F.lit(None).cast("double"))


def zero_if_null(col) -> Column:
    return F.coalesce(nan_to_null(col), F.lit(0.0))


def is_true(cond: Column) -> Column:
    """A predicate that is false, not null, when a side of a comparison is null."""
    return F.coalesce(cond, F.lit(False))


def round_half_even(col, digits: int) -> Column:
    """Round the scaled binary value half to even, as NumPy's ``round`` does."""
    scale = float(10**digits)
    return F.rint(col_or_lit(col) * F.lit(scale)) / F.lit(scale)


def shortest_decimal_text(col, digits: int) -> Column:
    """Text of a rounded number in shortest form with at least one decimal.

    Examples: 16.7 -> '16.7', 0 -> '0.0', 0.09 -> '0.09'; +infinity -> 'inf',
    -infinity -> '-inf', null -> 'nan'.
    """
    rounded = round_half_even(col, digits)
    finite = F.when(~F.isnan(rounded) & (F.abs(rounded) != F.lit(POS_INF)), rounded)
    fixed = finite.cast(f"decimal(38,{digits})").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", ".0")
    return (
        F.when(rounded.isNull() | F.isnan(rounded), F.lit("nan"))
        .when(rounded == F.lit(POS_INF), F.lit("inf"))
        .when(rounded == F.lit(-POS_INF), F.lit("-inf"))
        .otherwise(trimmed)
    )


# Decimal places kept when ranking on computed doubles: sums taken in a
# different order differ far below this, so they cannot reorder a ranking.
RANK_DIGITS = 9


def rank_value(name: str) -> Column:
    """A computed measure rounded for ranking, so ties stay ties across plans."""
    return F.round(F.col(name), RANK_DIGITS)
