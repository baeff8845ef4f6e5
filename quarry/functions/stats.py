"""Statistics helpers: normal and Student t quantiles, seeded Poisson draws per summary row."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Two-sided 95% normal quantile.
Z_95 = NormalDist().inv_cdf(0.975)


def z_value(alpha: float = 0.05) -> float:
    """Two-sided normal quantile for level ``alpha``."""
    return NormalDist().inv_cdf(1 - alpha / 2)


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def _betainc(a: float, b: float, x: float) -> float:
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_fraction(b, a, 1.0 - x) / b


def t_cdf(t: float, df: float) -> float:
    """Student t distribution function."""
    tail = 0.5 * _betainc(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - tail if t >= 0 else tail


def t_quantile(q: float, df: float) -> float:
    """Quantile of Student's t with ``df`` degrees of freedom, by bisection on the cdf."""
    if df <= 0 or not 0.0 < q < 1.0:
        return float("nan")
    if q < 0.5:
        return -t_quantile(1.0 - q, df)
    lo, hi = 0.0, 1.0
    while t_cdf(hi, df) < q:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


@pandas_udf(T.DoubleType())
def _t_quantile_udf(q: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(d) or d < 1 else t_quantile(float(p), float(d)) for p, d in zip(q, df)],
                     dtype="float64")


def t_quantile_col(q: float, df: Column) -> Column:
    """Column of Student t quantiles; applied to aggregated rows only (one per group)."""
    return _t_quantile_udf(F.lit(float(q)), df.cast("double"))


def poisson_counts(rows: Column, key: Column, reps: int, seed: int) -> Column:
    """Array of ``reps`` Poisson(``rows``) draws per row, seeded by ``(seed, key)`` so reruns
    repeat. Used on bucket summaries, never on raw rows."""

    @pandas_udf(T.ArrayType(T.LongType()))
    def draw(n: pd.Series, k: pd.Series) -> pd.Series:
        out = []
        for lam, key_value in zip(n, k):
            rng = np.random.default_rng([seed, int(key_value * 1000)])
            out.append(rng.poisson(float(lam), size=reps).astype("int64"))
        return pd.Series(out)

    return draw(rows.cast("double"), key.cast("double"))
