"""Distribution functions as Spark column expressions.

Spark has no ``erfc`` or chi-square distribution function, so both are
written here from closed forms, keeping the p-values of residual tests in
the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided standard normal quantiles for 80% and 95% prediction intervals.
Z80 = 1.2815516
Z95 = 1.9599640

# Chebyshev fit of erfc from Press et al., Numerical Recipes, 2nd ed. (1992),
# section 6.2 ("erfcc"); fractional error below 1.2e-7 everywhere. Listed in
# order from the constant term to the ninth-degree coefficient.
_ERFC_COEFFICIENTS = (
    -1.26551223,
    1.00002368,
    0.37409196,
    0.09678418,
    -0.18628806,
    0.27886807,
    -1.13520398,
    1.48851587,
    -0.82215223,
    0.17087277,
)


def erfc(z: Column) -> Column:
    """Complementary error function of a double column."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * F.abs(z))
    poly = F.lit(_ERFC_COEFFICIENTS[-1])
    for c in reversed(_ERFC_COEFFICIENTS[:-1]):
        poly = F.lit(c) + t * poly
    ans = t * F.exp(-z * z + poly)
    return F.when(z >= 0, ans).otherwise(F.lit(2.0) - ans)


def chi2_upper_tail(x: Column, df: int) -> Column:
    """P(X > x) for a chi-square variable with ``df`` (a positive int) degrees.

    Uses the finite series of the regularised upper incomplete gamma
    function at half-integer shape: a Poisson sum for even ``df`` and
    ``erfc`` plus a sum for odd ``df``. Null when ``x`` is null.
    """
    if df < 1:
        raise ValueError("degrees of freedom must be at least 1")
    half = x / F.lit(2.0)
    decay = F.exp(-half)
    if df % 2 == 0:
        total = F.lit(0.0)
        for i in range(df // 2):
            total = total + F.pow(half, F.lit(float(i))) / F.lit(float(math.factorial(i)))
        out = decay * total
    else:
        out = erfc(F.sqrt(half))
        for i in range((df - 1) // 2):
            gamma = math.gamma(i + 1.5)
            out = out + decay * F.pow(half, F.lit(i + 0.5)) / F.lit(gamma)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(out, F.lit(0.0)), F.lit(1.0))
    )
