"""Student's t critical values for 95% intervals, which Spark does not provide.

Formulas are from Abramowitz and Stegun, *Handbook of Mathematical Functions*, section 26.7.
"""

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

COVERAGE = 0.95

# Values are solved exactly up to this limit; above it, the series in 1/dof is accurate to 1e-10.
_TABULATED_DOF = 120


def _central_probability(angle: float, dof: int) -> float:
    """Return P(|T| <= t) for ``angle = atan(t / sqrt(dof))``, using the finite sums in 26.7.3-4."""
    odd, cosine = dof % 2, math.cos(angle)
    total, term = 0.0, cosine**odd
    for power in range(odd, dof - 1, 2):
        total += term
        term *= cosine**2 * (power + 1) / (power + 2)
    total *= math.sin(angle)
    return (angle + total) * 2 / math.pi if odd else total


@cache
def _solve_critical_value(dof: int) -> float:
    low, high = 0.0, math.pi / 2
    while high - low > 1e-15:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _central_probability(mid, dof) < COVERAGE else (low, mid)
        )
    return math.sqrt(dof) * math.tan(low)


def _approximate_critical_value(dof: Column) -> Column:
    """Approximate the t quantile with a series in 1/dof around the normal quantile (26.7.5)."""
    z = NormalDist().inv_cdf((1 + COVERAGE) / 2)
    g1 = (z**3 + z) / 4
    g2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    g3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
    g4 = (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160
    return z + (g1 + (g2 + (g3 + g4 / dof) / dof) / dof) / dof


def t_critical(dof: Column) -> Column:
    """Return the two-sided 95% critical value for integer degrees of freedom; null if dof < 1."""
    sql_literals = ", ".join(
        f"{_solve_critical_value(d)!r}D" for d in range(1, _TABULATED_DOF + 1)
    )
    return F.when(dof > _TABULATED_DOF, _approximate_critical_value(dof)).otherwise(
        F.get(F.expr(f"array({sql_literals})"), (dof - 1).cast("int"))
    )
