"""Expressions for missing markers and valid ranges of the stored measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugekit.schemas import SENTINEL

# Inclusive valid range of each measure that has a rule; None is unbounded.
VALID_RANGES = {
    "discharge": (0.0, None),
    "gage_height": (0.0, None),
    "temperature": (-50.0, 50.0),
    "dissolved_oxygen": (0.0, 50.0),
}


def nan_to_null(c: str | Column) -> Column:
    """NaN as NULL, so that comparisons and aggregates skip it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def sentinel_to_null(c: str | Column) -> Column:
    """NULL for the -999 marker and for NaN; other values unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col) & (col != F.lit(SENTINEL)), col)


def out_of_range(measure: str, c: str | Column | None = None) -> Column:
    """True where a value breaks the measure's range rule; NULL stays NULL."""
    col = F.col(measure) if c is None else (F.col(c) if isinstance(c, str) else c)
    low, high = VALID_RANGES[measure]
    cond = None
    if low is not None:
        cond = col < F.lit(low)
    if high is not None:
        upper = col > F.lit(high)
        cond = upper if cond is None else (cond | upper)
    return cond


def within_range(measure: str, c: str | Column | None = None) -> Column:
    """The value where it meets the measure's range rule, else NULL."""
    col = F.col(measure) if c is None else (F.col(c) if isinstance(c, str) else c)
    if measure not in VALID_RANGES:
        return col
    return F.when(~out_of_range(measure, col), col)


def is_real_value(c: str | Column) -> Column:
    """True where a value is present: not NULL, not NaN and not the marker."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col) & (col != F.lit(SENTINEL))
