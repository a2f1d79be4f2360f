"""Cleaning expressions for the raw warehouse feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# The three contract statuses, in their stored spelling.
STATUSES = ("Active", "Completed", "Cancelled")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Strip white space (blanks, tabs, line breaks) from both ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    col = _col(c)
    return F.when(~F.isnan(col), col)


def money(c) -> Column:
    """A double amount as decimal(18,2), rounded half-up; NaN becomes NULL."""
    return nan_to_null(c).cast(MONEY)


def canon_status(c) -> Column:
    """Active, Completed or Cancelled, matched trimmed and ignoring case; else NULL."""
    key = F.lower(trim_space(c))
    out = None
    for status in STATUSES:
        cond = key == status.lower()
        out = F.when(cond, F.lit(status)) if out is None else out.when(cond, F.lit(status))
    return out


def is_cancelled(c) -> Column:
    """True when the status reads Cancelled; NULL statuses are not cancelled."""
    return F.coalesce(F.lower(trim_space(c)) == "cancelled", F.lit(False))


def stratum(c) -> Column:
    """Lower-case text trimmed of white space, used as a grouping stratum."""
    return F.lower(trim_space(c))


def outcome_is(c, value: str) -> Column:
    """True when the outcome, trimmed and ignoring case, equals ``value``."""
    return F.coalesce(F.lower(trim_space(c)) == value.lower(), F.lit(False))


def full_name(first, last) -> Column:
    """First and last name joined by a blank, a NULL part read as empty."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))
