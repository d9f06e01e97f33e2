"""Rounding, percentages and threshold checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketwatch.functions import ColumnOrName, as_column

# Values within this tolerance of a threshold do not cross it, so floating-point error cannot change the result.
THRESHOLD_TOLERANCE = 1e-9

# Prices that differ by no more than this percentage count as similar.
SIMILAR_PRICE_PCT = 2


def rounded(value: ColumnOrName, digits: int) -> Column:
    """Scale, round half to even and scale back to match NumPy and pandas rounding.

    Spark's ``round`` and ``bround`` use the decimal representation and resolve some ties differently.
    Adding zero normalises -0.0 to 0.0.
    """
    scale = 10.0**digits
    return F.rint(as_column(value) * scale) / scale + 0.0


def percent_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is zero."""
    return F.try_divide(as_column(value) - as_column(base), base) * 100


def above(value: ColumnOrName, threshold: float) -> Column:
    return as_column(value) > threshold + THRESHOLD_TOLERANCE


def below(value: ColumnOrName, threshold: float) -> Column:
    return as_column(value) < threshold - THRESHOLD_TOLERANCE


def price_position(gap_pct: ColumnOrName) -> Column:
    """Classify a percentage price gap, treating null as similar."""
    return (
        F.when(below(gap_pct, -SIMILAR_PRICE_PCT), "cheaper")
        .when(above(gap_pct, SIMILAR_PRICE_PCT), "more_expensive")
        .otherwise("similar")
    )
