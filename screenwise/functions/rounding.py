"""Numeric helpers that reproduce NumPy-style rounding and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, pandas never matches it."""
    c = _c(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def round_metric(col) -> Column:
    """Round to two decimals: rint(x * 100) / 100 with halves to even.

    ``x * 100`` is the double product, as NumPy computes it; -0.0 becomes 0.0
    and NULL or NaN give NULL.
    """
    r = F.rint(nan_to_null(col) * F.lit(100.0)) / F.lit(100.0)
    return F.when(r == 0.0, F.lit(0.0)).otherwise(r)
