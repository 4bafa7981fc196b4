"""Display strings for the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenwise.functions.rounding import nan_to_null


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def shortest_decimal(col) -> Column:
    """Shortest decimal text that reads back as the double, in plain notation.

    A double's text has the fewest digits that tell it apart, but may end in an
    exponent (``1.25E7``). The point is moved by that exponent, filling up with
    zeros, and at least one digit stays after it. Infinity stays a word.
    """
    text = nan_to_null(col).cast("string")
    part = lambda group: F.regexp_extract(text, r"^(-?)(\d+)\.(\d+)(?:E(-?\d+))?$", group)
    moved = F.coalesce(F.nullif(part(4), F.lit("")).cast("int"), F.lit(0))
    zeros = F.repeat(F.lit("0"), F.abs(moved))
    digits = F.concat(F.when(moved < 0, zeros).otherwise(""), part(2), part(3), F.when(moved > 0, zeros).otherwise(""))
    # zeros put in front leave the point where it was
    whole = F.length(part(2)) + F.greatest(moved, F.lit(0))
    fraction = F.regexp_replace(F.substring(digits, whole + 1, F.length(digits)), r"(?<=\d)0+$", "")
    plain = F.concat(part(1), F.substring(digits, F.lit(1), whole), F.lit("."), fraction)
    return F.when(text.rlike("^-?[0-9]"), plain).otherwise(text)


def price_card_text(col, currency: str) -> Column:
    """Currency sign followed by the shortest decimal text of the price."""
    text = shortest_decimal(col)
    return F.when(text.isNull(), None).otherwise(F.concat(F.lit(currency), text))


def thousands_2dp(col) -> Column:
    """Comma thousands separators and two decimals, rounding halves to even."""
    return F.format_number(_c(col), 2)


def percent_2dp(col) -> Column:
    """Two decimals (halves to even on the exact binary value) and a percent sign."""
    return F.concat(F.expr(f"format_number({_sql(col)}, '0.00')"), F.lit("%"))


def _sql(col) -> str:
    if isinstance(col, str):
        return f"`{col}`"
    raise TypeError("percent_2dp takes a column name")


def snapshot_label(date_col, prefix: str) -> Column:
    """A fixed prefix followed by the date as yyyy-MM-dd."""
    return F.concat(F.lit(prefix), F.date_format(_c(date_col), "yyyy-MM-dd"))
