"""Statistical column expressions that stay inside the JVM.

Spark has no ``erfc``; p-values of rank tests reach 1e-77, so ``1 - cdf`` is
useless. ``erfc`` below evaluates Abramowitz and Stegun 7.1.6 (a power series,
for x < 2) and the Laplace continued fraction (for x >= 2), both folded with
Spark's ``aggregate`` higher-order function. Relative error is below 1e-13 on
[0, 26]; past about 27 the result underflows to 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERMS = 60
_SQRT_PI = math.sqrt(math.pi)


def _fold(terms: int, start: Column, step) -> Column:
    seq = F.sequence(F.lit(terms), F.lit(1), F.lit(-1))
    return F.aggregate(seq, start, step)


def erfc(x: Column, terms: int = _TERMS) -> Column:
    """Complementary error function of a double column (null stays null)."""
    ax = F.abs(x.cast("double"))
    x2 = ax * ax
    # Series: erf(x) = 2/sqrt(pi) * exp(-x^2) * x * sum (2x^2)^n / (1*3*...*(2n+1))
    series = _fold(terms, F.lit(1.0), lambda s, k: F.lit(1.0) + s * (F.lit(2.0) * x2) / (k * 2 + 1))
    small = F.lit(1.0) - F.lit(2.0 / _SQRT_PI) * F.exp(-x2) * ax * series
    # Continued fraction: erfc(x) = exp(-x^2) / sqrt(pi) / (x + (1/2)/(x + 1/(x + (3/2)/(x + ...))))
    frac = _fold(terms, ax, lambda f, k: ax + (k / F.lit(2.0)) / f)
    large = F.exp(-x2) / (F.lit(_SQRT_PI) * frac)
    pos = F.when(ax < 2.0, small).otherwise(large)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x < 0, F.lit(2.0) - pos).otherwise(pos)


def erfc_sql(x: str, terms: int = _TERMS) -> str:
    """The same erfc as a Spark SQL expression over the SQL text ``x``
    (sent to the JVM in one call)."""
    ax = f"abs({x})"
    series = f"aggregate(sequence({terms}, 1, -1), 1D, (s, k) -> 1D + s * (2D * {ax} * {ax}) / (k * 2 + 1))"
    small = f"(1D - {2.0 / _SQRT_PI!r} * exp(-{ax} * {ax}) * {ax} * {series})"
    frac = f"aggregate(sequence({terms}, 1, -1), {ax}, (f, k) -> {ax} + (k / 2D) / f)"
    large = f"(exp(-{ax} * {ax}) / ({_SQRT_PI!r} * {frac}))"
    pos = f"(CASE WHEN {ax} < 2D THEN {small} ELSE {large} END)"
    return f"(CASE WHEN {x} IS NULL THEN CAST(NULL AS DOUBLE) WHEN {x} < 0 THEN 2D - {pos} ELSE {pos} END)"


def normal_p_of(column: str) -> Column:
    """Two-sided normal p-value of the statistic held in ``column``."""
    return F.expr(erfc_sql(f"abs(`{column}`) / {math.sqrt(2.0)!r}"))


def chi2_sf(stat: Column, df: Column) -> Column:
    """Upper tail of the chi-square distribution for integer degrees of freedom.

    Uses the closed forms of the regularized upper gamma function for integer
    and half-integer shape: for even df, exp(-x/2) * sum_{j<df/2} (x/2)^j / j!;
    for odd df, erfc(sqrt(x/2)) plus a finite series.
    """
    x = stat.cast("double")
    h = x / 2.0
    m_even = (df / 2).cast("int")
    # sum_{j=0}^{m-1} h^j / j!  via fold of terms j = 1..m-1: (acc_sum, acc_term)
    even_sum = F.aggregate(
        F.sequence(F.lit(1), F.greatest(m_even - 1, F.lit(1))),
        F.struct(F.lit(1.0).alias("s"), F.lit(1.0).alias("t")),
        lambda acc, j: F.struct(
            (acc["s"] + F.when(j <= m_even - 1, acc["t"] * h / j).otherwise(0.0)).alias("s"),
            (acc["t"] * h / j).alias("t"),
        ),
    )["s"]
    even = F.exp(-h) * even_sum
    # odd df = 2m + 1: Q = erfc(sqrt h) + exp(-h)/sqrt(pi h) * sum_{r=1}^{m} (2h)^r... written as
    # sum_{r=1}^{m} h^(r - 1/2) / Gamma(r + 1/2)
    m_odd = ((df - 1) / 2).cast("int")
    rt = F.sqrt(h)
    odd_sum = F.aggregate(
        F.sequence(F.lit(1), F.greatest(m_odd, F.lit(1))),
        F.struct(F.lit(0.0).alias("s"), (rt / F.lit(math.gamma(1.5))).alias("t")),
        lambda acc, r: F.struct(
            (acc["s"] + F.when(r <= m_odd, acc["t"]).otherwise(0.0)).alias("s"),
            (acc["t"] * h / (r + F.lit(0.5))).alias("t"),
        ),
    )["s"]
    odd = erfc(rt) + F.exp(-h) * odd_sum
    return (
        F.when(x.isNull() | df.isNull() | (df < 1), F.lit(None).cast("double"))
        .when(x <= 0, F.lit(1.0))
        .when(df % 2 == 0, even)
        .otherwise(odd)
    )
