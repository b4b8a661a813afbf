"""Column helpers shared by the jobs: day bounds, clean-ups, tiers and ratios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal (folded to a constant, so filters push down)."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def on_day(col: Column | str, day) -> Column:
    """``col`` falls on UTC day ``day``: the half-open range [day, day + 1)."""
    c = F.col(col) if isinstance(col, str) else col
    d = as_date(day)
    return (c >= ts_lit(d)) & (c < ts_lit(d + dt.timedelta(days=1)))


def in_days(col: Column | str, first, last) -> Column:
    """``col`` falls on a UTC day from ``first`` to ``last`` inclusive."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_lit(as_date(first))) & (c < ts_lit(as_date(last) + dt.timedelta(days=1)))


def clean_upper(col: Column | str) -> Column:
    """Trimmed, upper-cased text; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def status_code(col: Column | str) -> Column:
    """Trimmed, upper-cased, inner blanks as underscores (``under review`` -> ``UNDER_REVIEW``)."""
    return F.regexp_replace(clean_upper(col), r"\s+", "_")


def split_list(col: Column | str) -> Column:
    """Comma-separated text as an array: split on commas, trim, drop empty items."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda x: F.trim(x)),
                    lambda x: x != "")


def tier(value: Column, bands: list[tuple[float, str]], default: str) -> Column:
    """First band whose lower bound ``value`` reaches; ``default`` otherwise (also for NULL)."""
    out = None
    for bound, label in bands:
        cond = value >= F.lit(bound)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """100 × part / whole rounded half up; NULL when whole is 0 or NULL."""
    return F.round(F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double")), places)


def hour_floor(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_trunc("hour", c).cast("timestamp_ntz")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in seconds (microsecond precision)."""
    return (F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))) / F.lit(1e6)


def epoch_micros(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c.cast("timestamp"))


def sorted_distinct(col: Column) -> Column:
    return F.array_sort(F.array_distinct(col))
