"""Aggregate expressions of the per-location mart.

Means are NULL-skipping and unweighted.  A published mean is the double mean
taken to 15 significant digits, read as an exact decimal and rounded to two
places with halves away from zero, the way a database rounds a numeric mean.
Rounding the double directly would turn 1.005 (stored as 1.00499...) into 1.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEAN_TYPE = "decimal(38,2)"


def round_mean(mean: Column) -> Column:
    """A double mean rounded to 2 decimals via its 15-significant-digit decimal text.

    NaN, infinity and means too large for the decimal give NULL.
    """
    text = F.format_string("%.15g", mean)
    exact = F.when(mean.isNotNull(), text).try_cast("decimal(38,18)")
    return F.round(exact, 2).cast(MEAN_TYPE)


def last_observed(c: str | Column = "observation_timestamp") -> Column:
    """Latest observation time of a group."""
    return F.max(c)


def record_count() -> Column:
    """Rows of a group, rows with NULL measures included."""
    return F.count(F.lit(1))
