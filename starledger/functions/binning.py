"""Equal-width binning that agrees with explicit edges ``lo + i * step``.

A plain ``floor((x - lo) / step)`` can put a value one bin off where an edge is
not exactly representable (with five bins on [0, 1] the fourth edge is
0.6000000000000001).  The estimate is corrected against the edges as the same
double expressions, and the last bin is closed on the right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def bin_edge(lo, step, i, bins: int, hi=None) -> Column:
    """Edge ``i`` as ``lo + i * step``; edge ``bins`` is ``hi`` when given."""
    edge = _c(lo) + _c(i).cast("double") * _c(step)
    if hi is None:
        return edge
    return F.when(_c(i) >= bins, _c(hi)).otherwise(edge)


def equal_width_bin(x, lo, step, bins: int, hi=None) -> Column:
    """Bin index 0..bins-1 with e_i <= x < e_(i+1), the last bin closed; NULL outside."""
    xc = _c(x)
    top = bin_edge(lo, step, bins, bins, hi)
    guess = F.least(F.greatest(F.floor((xc - _c(lo)) / _c(step)), F.lit(0)), F.lit(bins - 1)).cast("int")
    lower = bin_edge(lo, step, guess, bins, hi)
    upper = bin_edge(lo, step, guess + 1, bins, hi)
    corrected = (
        F.when((xc < lower) & (guess > 0), guess - 1)
        .when((xc >= upper) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )
    return F.when((xc >= _c(lo)) & (xc <= top), corrected)
