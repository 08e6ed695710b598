"""Arithmetic helpers that propagate nulls and return null on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

type Bounds = tuple[float, float]


def clamp(value: Column, bounds: Bounds) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    low, high = bounds
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def round_to(value: Column, decimals: int) -> Column:
    """Round half to even in floating point, normalising negative zero to zero."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return F.try_divide(part * 100, total)


def growth_pct(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``value``."""
    return (F.try_divide(value, base) - 1) * 100


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
