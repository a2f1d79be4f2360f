"""Distribution functions as Spark column expressions.

Cauchy (Breit-Wigner), exponential and uniform are closed form.  The normal
CDF uses the Abramowitz and Stegun 7.1.26 approximation of erf (absolute error
below 1.5e-7).  Beta with integer shapes uses its finite binomial-sum CDF, and
the normal and beta
quantiles are found by bisection in NumPy, a batch of rows at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(v) -> Column:
    if isinstance(v, Column):
        return v
    if isinstance(v, str):
        return F.col(v)
    return F.lit(v)


# --- Cauchy with location x0 and full width gamma (half width gamma / 2) ---

def cauchy_pdf(x, x0: float = 0.0, gamma: float = 2.0) -> Column:
    half = gamma / 2.0
    z = _c(x) - F.lit(x0)
    return F.lit(half / math.pi) / (z * z + F.lit(half * half))


def cauchy_cdf(x, x0: float = 0.0, gamma: float = 2.0) -> Column:
    return F.lit(0.5) + F.atan((_c(x) - F.lit(x0)) / F.lit(gamma / 2.0)) / F.lit(math.pi)


def cauchy_quantile(u, x0: float = 0.0, gamma: float = 2.0) -> Column:
    return F.lit(x0) + F.lit(gamma / 2.0) * F.tan(F.lit(math.pi) * (_c(u) - F.lit(0.5)))


# --- Exponential with scale s (mean s) ---

def exponential_pdf(x, scale) -> Column:
    s = _c(scale)
    return F.when(_c(x) >= 0, F.exp(-_c(x) / s) / s).otherwise(F.lit(0.0))


def exponential_cdf(x, scale) -> Column:
    return F.when(_c(x) >= 0, F.lit(1.0) - F.exp(-_c(x) / _c(scale))).otherwise(F.lit(0.0))


def exponential_quantile(u, scale) -> Column:
    return -_c(scale) * F.log1p(-_c(u))


# --- Uniform on [a, b] ---

def uniform_pdf(x, a: float = 0.0, b: float = 1.0) -> Column:
    return F.when((_c(x) >= a) & (_c(x) <= b), F.lit(1.0 / (b - a))).otherwise(F.lit(0.0))


def uniform_cdf(x, a: float = 0.0, b: float = 1.0) -> Column:
    return F.least(F.greatest((_c(x) - F.lit(a)) / F.lit(b - a), F.lit(0.0)), F.lit(1.0))


def uniform_quantile(u, a: float = 0.0, b: float = 1.0) -> Column:
    return F.lit(a) + _c(u) * F.lit(b - a)


# --- Normal ---

def normal_pdf(x, mean=0.0, var=1.0) -> Column:
    m, v = _c(mean), _c(var)
    z = _c(x) - m
    return F.exp(-(z * z) / (F.lit(2.0) * v)) / F.sqrt(F.lit(2.0 * math.pi) * v)


# Abramowitz and Stegun 7.1.26 coefficients p, a1..a5.
_AS_P = 0.3275911
_AS_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def _erf(z: Column) -> Column:
    az = F.abs(z)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(_AS_P) * az)
    poly = F.lit(_AS_A[4])
    for coef in reversed(_AS_A[:4]):
        poly = poly * t + F.lit(coef)
    value = F.lit(1.0) - poly * t * F.exp(-(az * az))
    return F.when(z < 0, -value).otherwise(value)


def normal_cdf(x, mean=0.0, std=1.0) -> Column:
    z = (_c(x) - _c(mean)) / (_c(std) * F.lit(math.sqrt(2.0)))
    return F.lit(0.5) * (F.lit(1.0) + _erf(z))


def _bisect(cdf, u, lo: float, hi: float, iterations: int) -> Column:
    """The x in [lo, hi] with cdf(x) = u, by bisection over whole Arrow batches; NULL for a NULL u.

    ``cdf`` takes and returns a NumPy array.
    """
    @F.pandas_udf("double")
    def search(values: pd.Series) -> pd.Series:
        goal = values.to_numpy(dtype="float64")
        low, high = np.full(len(goal), float(lo)), np.full(len(goal), float(hi))
        for _ in range(iterations):
            mid = (low + high) / 2.0
            below = cdf(mid) < goal
            low, high = np.where(below, mid, low), np.where(below, high, mid)
        return pd.Series(np.where(np.isnan(goal), np.nan, (low + high) / 2.0))

    return search(_c(u).cast("double"))


def normal_quantile(u, mean: float = 0.0, std: float = 1.0, iterations: int = 60) -> Column:
    """The x with normal_cdf(x) = u, by bisection on mean +- 12 std (as exact as the erf approximation)."""
    def cdf(x):
        z = (x - mean) / (std * math.sqrt(2.0))
        t = 1.0 / (1.0 + _AS_P * np.abs(z))
        tail = np.polyval([*reversed(_AS_A), 0.0], t) * np.exp(-z * z)
        return 0.5 * (1.0 + np.sign(z) * (1.0 - tail))

    return _bisect(cdf, u, mean - 12.0 * std, mean + 12.0 * std, iterations)


# --- Beta with integer shapes a, b ---

def beta_cdf(x, a: int = 2, b: int = 5) -> Column:
    """P(X <= x) = sum_{j=a}^{a+b-1} C(a+b-1, j) x^j (1-x)^(a+b-1-j)."""
    n = a + b - 1
    xc = _c(x)
    total = None
    for j in range(a, n + 1):
        term = F.lit(float(math.comb(n, j))) * F.pow(xc, F.lit(float(j))) * F.pow(F.lit(1.0) - xc, F.lit(float(n - j)))
        total = term if total is None else total + term
    return F.when(xc <= 0, F.lit(0.0)).when(xc >= 1, F.lit(1.0)).otherwise(total)


def beta_pdf(x, a: int = 2, b: int = 5) -> Column:
    coef = math.factorial(a + b - 1) / (math.factorial(a - 1) * math.factorial(b - 1))
    xc = _c(x)
    dens = F.lit(coef) * F.pow(xc, F.lit(float(a - 1))) * F.pow(F.lit(1.0) - xc, F.lit(float(b - 1)))
    return F.when((xc >= 0) & (xc <= 1), dens).otherwise(F.lit(0.0))


def beta_quantile(u, a: int = 2, b: int = 5, iterations: int = 45) -> Column:
    """The x in [0, 1] with beta_cdf(x) = u, by bisection (2**-45 < 3e-14)."""
    n = a + b - 1

    def cdf(x):
        return sum(math.comb(n, j) * x**j * (1.0 - x)**(n - j) for j in range(a, n + 1))

    return _bisect(cdf, u, 0.0, 1.0, iterations)


# --- Discrete models ---

def _stirling_series(k):
    square = k * k
    return (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / square) / square) / square) / k


def stirling_rest(k) -> Column:
    """What Stirling's k ln k - k + ln(2 pi k) / 2 lacks to ln(k!), for k >= 1: known values, then the series."""
    known = [math.lgamma(j + 1) - (j * math.log(j) - j + math.log(2 * math.pi * j) / 2) for j in range(1, 16)]
    kd = _c(k).cast("double")
    series = _stirling_series(kd)
    return F.when(kd < 16, F.element_at(F.array(*map(F.lit, known)), F.greatest(F.least(kd, F.lit(15.0)), F.lit(1.0)).cast("int"))
                  ).otherwise(series)


def _distance(k: Column, mean) -> Column:
    """k ln(mean / k) + k, less its value ``mean`` for k = mean; exact also where k and the mean are large and close."""
    return k * F.log1p((_c(mean) - k) / k)


def binomial_pmf(k, n: int, p: float) -> Column:
    """The chance of k successes in n trials, for counts of any size."""
    kd = _c(k).cast("double")
    rest = F.lit(float(n)) - kd
    whole = _stirling_series(n) if n > 15 else math.lgamma(n + 1) - (n * math.log(n) - n + math.log(2 * math.pi * n) / 2) if n else 0.0
    between = F.exp(F.lit(whole) - stirling_rest(kd) - stirling_rest(rest) + F.log(F.lit(n / (2 * math.pi)) / kd / rest) / 2
                    + _distance(kd, n * p) + _distance(rest, n * (1 - p)))
    return (F.when((kd < 0) | (kd > n), F.lit(0.0)).when(kd == 0, F.lit(math.exp(n * math.log1p(-p))))
            .when(kd == n, F.lit(math.exp(n * math.log(p)))).otherwise(between))


def poisson_log_tail(k, mean) -> Column:
    """ln P(X >= k) for a Poisson count, for k above the mean, finite also where the chance is too small for a double.

    The chance of k itself times the sum of all later ones relative to it.
    """
    kd, m = _c(k).cast("double"), _c(mean).cast("double")
    own = _distance(kd, m) - (m - kd) - F.log(F.lit(2 * math.pi) * kd) / 2 - stirling_rest(kd)
    terms = F.sequence(F.lit(1), F.ceil(F.lit(12.0) * F.sqrt(kd) + 60).cast("int"))
    later = F.aggregate(terms, F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")), lambda s, j: F.struct(
        (s["term"] * m / (kd + j)).alias("term"), (s["sum"] + s["term"] * m / (kd + j)).alias("sum")), lambda s: s["sum"])
    return own + F.log(later)


def poisson_pmf(k, lam: float) -> Column:
    """The chance of k events where ``lam`` are expected, for counts of any size."""
    kd = _c(k).cast("double")
    some = F.exp(_distance(kd, lam) - (F.lit(float(lam)) - kd) - F.log(F.lit(2 * math.pi) * kd) / 2 - stirling_rest(kd))
    return F.when(kd < 0, F.lit(0.0)).when(kd == 0, F.lit(math.exp(-lam))).otherwise(some)


# --- Continuous families by name, for fitting and transforming columns ---

# Parameter names per family, with defaults.
FAMILY_PARAMS = {
    "cauchy": {"x0": 0.0, "gamma": 2.0},
    "exponential": {"scale": 1.0},
    "normal": {"mean": 0.0, "std": 1.0},
    "beta": {"a": 2, "b": 5},
    "uniform": {"a": 0.0, "b": 1.0},
}


def family_functions(family: str, params: dict | None = None):
    """(pdf, cdf, quantile) of a named family as functions from a column to a column."""
    if family not in FAMILY_PARAMS:
        raise ValueError(f"unknown family {family!r}; choose one of {', '.join(FAMILY_PARAMS)}")
    unknown = set(params or {}) - set(FAMILY_PARAMS[family])
    if unknown:
        raise ValueError(f"unknown parameters for {family}: {', '.join(sorted(unknown))}")
    p = {**FAMILY_PARAMS[family], **(params or {})}
    if family == "cauchy":
        return (lambda x: cauchy_pdf(x, p["x0"], p["gamma"]), lambda x: cauchy_cdf(x, p["x0"], p["gamma"]),
                lambda u: cauchy_quantile(u, p["x0"], p["gamma"]))
    if family == "exponential":
        return (lambda x: exponential_pdf(x, p["scale"]), lambda x: exponential_cdf(x, p["scale"]),
                lambda u: exponential_quantile(u, p["scale"]))
    if family == "normal":
        return (lambda x: normal_pdf(x, p["mean"], _c(p["std"]) * _c(p["std"])),
                lambda x: normal_cdf(x, p["mean"], p["std"]),
                lambda u: normal_quantile(u, p["mean"], p["std"]))
    if family == "beta":
        return (lambda x: beta_pdf(x, p["a"], p["b"]), lambda x: beta_cdf(x, p["a"], p["b"]),
                lambda u: beta_quantile(u, p["a"], p["b"]))
    return (lambda x: uniform_pdf(x, p["a"], p["b"]), lambda x: uniform_cdf(x, p["a"], p["b"]),
            lambda u: uniform_quantile(u, p["a"], p["b"]))
