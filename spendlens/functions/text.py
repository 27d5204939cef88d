"""Text cleaning and display formats for segment keys and report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.numeric import POS_INF, col_or_lit, nan_to_null

# Characters treated as white space when trimming segment text: ASCII controls
# tab to carriage return, the file/group/record/unit separators, space, and the
# Unicode space characters (NEL, no-break space, ogham, en quad to hair space,
# line and paragraph separators, narrow no-break, medium mathematical, ideographic).
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def strip_white_space(col) -> Column:
    """Remove leading and trailing white space, Unicode spaces and tabs included."""
    pattern = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
    return F.regexp_replace(col_or_lit(col), pattern, "")


def is_blank_key(col) -> Column:
    """True when a cleaned key is null, empty, or the text 'nan' in any case."""
    c = col_or_lit(col)
    return c.isNull() | (c == F.lit("")) | (F.lower(c) == F.lit("nan"))


def segment_label(columns: list[str], suffix: Column | None = None) -> Column:
    """Key values joined by ' + ', e.g. 'US + 121 + 1'."""
    label = F.concat_ws(" + ", *[F.col(c) for c in columns])
    return label if suffix is None else F.concat(label, suffix)


def _plain(value: Column, digits: int) -> Column:
    """Fixed decimals with comma thousands, rounding the exact value half to even."""
    return F.format_number(value, digits)


def count_text(col) -> Column:
    """'1,235': whole number, half to even, comma thousands; null prints '0'."""
    v = F.coalesce(nan_to_null(col), F.lit(0.0))
    return _plain(F.bround(v, 0) + F.lit(0.0), 0)


def money_text(col) -> Column:
    """'$1,235': whole dollars, half to even, comma thousands; null prints '$0'."""
    v = F.coalesce(nan_to_null(col), F.lit(0.0))
    return F.concat(F.lit("$"), _plain(v, 0))


def efficiency_text(col, infinite: Column | None = None) -> Column:
    """'$1,234.50', or 'Inf' when infinite (or when ``infinite`` holds); null prints '$0.00'."""
    v = nan_to_null(col)
    inf = (F.abs(v) == F.lit(POS_INF))
    if infinite is not None:
        inf = inf | infinite
    return (
        F.when(F.coalesce(inf, F.lit(False)), F.lit("Inf"))
        .otherwise(F.concat(F.lit("$"), _plain(F.coalesce(v, F.lit(0.0)), 2)))
    )


def percent_text(col) -> Column:
    """'12.3%': one decimal, no thousands separator; null prints '0.0%'."""
    v = F.coalesce(nan_to_null(col), F.lit(0.0))
    return F.concat(F.regexp_replace(_plain(v, 1), ",", ""), F.lit("%"))
