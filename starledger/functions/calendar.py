"""The calendar dimension: one row per day with German month and day names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# German month names, January to December.
MONTH_NAMES_DE = ["Januar", "Februar", "März", "April", "Mai", "Juni", "Juli",
                  "August", "September", "Oktober", "November", "Dezember"]
# German day names, Monday to Sunday (ISO weekday 1 to 7).
DAY_NAMES_DE = ["Montag", "Dienstag", "Mittwoch", "Donnerstag", "Freitag", "Samstag", "Sonntag"]
# English month names, January to December, and day names, Monday to Sunday.
MONTH_NAMES_EN = ["January", "February", "March", "April", "May", "June", "July",
                  "August", "September", "October", "November", "December"]
DAY_NAMES_EN = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

NAMES = {"de": (MONTH_NAMES_DE, DAY_NAMES_DE), "en": (MONTH_NAMES_EN, DAY_NAMES_EN)}

BUSINESS_START = "2020-01-01"
BUSINESS_END = "2026-12-31"


def date_key(d) -> Column:
    """A date as its integer key YYYYMMDD."""
    col = F.col(d) if isinstance(d, str) else d
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def calendar_dim(spark: SparkSession, start: str = BUSINESS_START, end: str = BUSINESS_END,
                 locale: str = "de") -> DataFrame:
    """Every day from ``start`` to ``end``, both included, with month and day names in ``locale`` (de or en).

    ``day_of_week`` is the ISO weekday (Monday = 1); Saturday and Sunday are
    the weekend.  The table has one row per day of the span, so its size is
    fixed by the parameters and it is safe to broadcast.
    """
    if locale not in NAMES:
        raise ValueError(f"unknown locale {locale!r}; choose one of {', '.join(NAMES)}")
    month_list, day_list = NAMES[locale]
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    months = F.array(*[F.lit(m) for m in month_list])
    day_names = F.array(*[F.lit(d) for d in day_list])
    full = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    iso_dow = F.weekday(F.col("full_date")) + 1
    return (
        spark.range(days)
        .select(full.alias("full_date"))
        .select(
            date_key("full_date").alias("date_sk"),
            "full_date",
            F.dayofmonth("full_date").cast("tinyint").alias("day_num"),
            F.month("full_date").cast("tinyint").alias("month_num"),
            F.element_at(months, F.month("full_date")).alias("month_name"),
            F.quarter("full_date").cast("tinyint").alias("quarter_num"),
            F.year("full_date").cast("smallint").alias("year_num"),
            iso_dow.cast("tinyint").alias("day_of_week"),
            F.element_at(day_names, iso_dow).alias("day_name"),
            (iso_dow >= 6).alias("is_weekend"),
            (F.last_day("full_date") == F.col("full_date")).alias("is_month_end"),
        )
    )


def is_calendar_key(c, start: str = BUSINESS_START, end: str = BUSINESS_END) -> Column:
    """True when an integer YYYYMMDD key names a real day inside the span."""
    col = F.col(c) if isinstance(c, str) else c
    as_date = F.try_to_date(col.cast("string"), "yyyyMMdd")
    ok = as_date.isNotNull() & (date_key(as_date) == col)
    return F.coalesce(ok & (as_date >= F.lit(start).cast("date")) & (as_date <= F.lit(end).cast("date")),
                      F.lit(False))
