"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.schema import DEVICE_LEVELS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN read as missing, so comparisons treat it like null."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def with_nan_as_null(df: DataFrame) -> DataFrame:
    """Every double column of ``df`` with NaN replaced by null, names unchanged."""
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name)
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def is_number(c: str | Column) -> Column:
    """True when a double is neither null nor NaN."""
    return col(c).isNotNull() & ~F.isnan(col(c))


def horizon_label(hour: str | Column, event_hour: str | Column, horizon: int) -> Column:
    """1 when the event falls after ``hour`` and at most ``horizon`` hours later, else 0.

    A missing hour, a missing event hour or a negative (no event) hour gives 0,
    never null. The arithmetic is done in BIGINT so no hour value can overflow.
    """
    t = col(hour).cast("long")
    h = col(event_hour).cast("long")
    hit = (h >= 0) & (h > t) & (h <= t + F.lit(horizon))
    return F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("int")


def trimmed(c: str | Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def normalised_device(c: str | Column) -> Column:
    """The oxygen device trimmed and lower-cased when that is a known level, else null."""
    d = F.lower(trimmed(c))
    return F.when(d.isin(*DEVICE_LEVELS), d)


def device_rank(c: str | Column) -> Column:
    """Support level 0 (none) to 4 (niv) of a normalised device; null when unknown."""
    d = normalised_device(c)
    expr = None
    for level, name in enumerate(DEVICE_LEVELS):
        expr = (F.when(d == name, F.lit(level))) if expr is None else expr.when(d == name, F.lit(level))
    return expr


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(micros_per_day)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """'YYYY-MM' of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def micros_at(year: int, month: int, day: int = 1) -> int:
    """Microseconds since the epoch of midnight UTC on a date."""
    t = dt.datetime(year, month, day, tzinfo=dt.timezone.utc)
    return int(t.timestamp()) * 1_000_000


def plus_hours(ts: str | Column, hours: str | Column) -> Column:
    """An instant moved by a whole number of hours; null when either part is null."""
    return F.timestamp_micros(F.unix_micros(col(ts)) + col(hours).cast("long") * F.lit(3_600_000_000))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
