"""Ordinary least squares through the normal equations.

One grouped aggregate computes X'X, X'y, y'y and n -- partial sums merged
map-side, so the data is read once and nothing but a (p+1) x (p+1) table of
sums reaches the driver, whatever the row count. The small system is then
solved on the driver. This is the same route Spark ML's "normal" solver takes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normal_equations(df: DataFrame, y: Column, xs: dict[str, Column]) -> dict:
    """Sums for OLS with an intercept over rows where y and every x are non-null."""
    names = ["intercept", *xs]
    cols = [F.lit(1.0), *[c.cast("double") for c in xs.values()]]
    yv = y.cast("double")
    ok = yv.isNotNull() & ~F.isnan(yv)
    for c in cols[1:]:
        ok = ok & c.isNotNull() & ~F.isnan(c)
    rows = df.where(ok).select(yv.alias("__y"), *[c.alias(f"__x{i}") for i, c in enumerate(cols)])
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("__y") * F.col("__y")).alias("yy")]
    k = len(cols)
    for i in range(k):
        aggs.append(F.sum(F.col(f"__x{i}") * F.col("__y")).alias(f"xy{i}"))
        for j in range(i, k):
            aggs.append(F.sum(F.col(f"__x{i}") * F.col(f"__x{j}")).alias(f"xx{i}_{j}"))
    r = rows.agg(*aggs).collect()[0]
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = r[f"xx{i}_{j}"] or 0.0
    xty = np.array([r[f"xy{i}"] or 0.0 for i in range(k)])
    return {"names": names, "n": int(r["n"]), "xtx": xtx, "xty": xty, "yy": float(r["yy"] or 0.0)}


def solve(eq: dict, rcond: float = 1e-10) -> list[tuple[str, float | None, float | None]]:
    """(term, coefficient, std_error) per term; None when singular or n <= p."""
    names, n, xtx, xty, yy = eq["names"], eq["n"], eq["xtx"], eq["xty"], eq["yy"]
    k = len(names)
    if n <= k:
        return [(t, None, None) for t in names]
    scale = np.sqrt(np.clip(np.diag(xtx), 1e-300, None))
    a = xtx / np.outer(scale, scale)
    if np.linalg.cond(a) > 1.0 / rcond:
        return [(t, None, None) for t in names]
    inv = np.linalg.inv(a) / np.outer(scale, scale)
    beta = inv @ xty
    rss = max(yy - 2 * beta @ xty + beta @ xtx @ beta, 0.0)
    s2 = rss / (n - k)
    se = np.sqrt(np.clip(np.diag(inv) * s2, 0.0, None))
    return [(t, float(b), float(e)) for t, b, e in zip(names, beta, se)]


def smallest_solution(eq: dict) -> list[tuple[str, float | None, None]]:
    """Coefficients for prediction only: defined also where terms repeat each other or never vary."""
    if not eq["n"]:
        return [(t, None, None) for t in eq["names"]]
    scale = np.sqrt(np.clip(np.diag(eq["xtx"]), 1e-300, None))
    beta = np.linalg.pinv(eq["xtx"] / np.outer(scale, scale), rcond=1e-10, hermitian=True) @ (eq["xty"] / scale) / scale
    return [(t, float(b), None) for t, b in zip(eq["names"], np.where(scale > 1e-100, beta, 0.0), strict=True)]


def predict(coefs: list[tuple[str, float | None, float | None]], xs: dict[str, Column]) -> Column:
    """Linear predictor as a column expression."""
    c = {t: b for t, b, _ in coefs}
    if any(v is None for v in c.values()):
        return F.lit(None).cast("double")
    out = F.lit(c["intercept"])
    for name, col in xs.items():
        out = out + F.lit(c[name]) * col.cast("double")
    return out
