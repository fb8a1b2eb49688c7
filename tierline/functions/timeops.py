"""Day windows, cut-to-second times and calendar keys as Spark column expressions.

All times are wall-clock UTC values of type ``timestamp_ntz``. Every helper here is
independent of the session time zone: bounds are built from ISO dates and cuts are
micro-second arithmetic, never a round trip through zoned timestamps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

Day = dt.date | str

_MICROS_PER_SECOND = 1_000_000


def as_date(day: Day) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def day_label(day: Day) -> str:
    """ISO form ``YYYY-MM-DD`` of a day, as window bounds are written."""
    return as_date(day).isoformat()


def day_suffix(day: Day) -> str:
    """Compact ``YYYYMMDD`` form of a day, used to name per-day staging tables."""
    return as_date(day).strftime("%Y%m%d")


def date_lit(day: Day) -> Column:
    """A ``date`` literal."""
    return F.lit(day_label(day)).cast("date")


def midnight(day: Day) -> Column:
    """``day 00:00:00`` as a ``timestamp_ntz`` literal."""
    return date_lit(day).cast("timestamp_ntz")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", start, end)


def add_seconds(ts: Column, seconds: Column | int) -> Column:
    """``ts`` moved by a whole number of seconds."""
    n = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_add("SECOND", n, ts)


def cut_to_second(ts: Column) -> Column:
    """Drop the fraction of a second (truncation, never rounding; nulls stay null)."""
    micros = F.timestamp_diff("MICROSECOND", _epoch(), ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros, F.lit(_MICROS_PER_SECOND)), ts)


def has_fraction(ts: Column) -> Column:
    """True when a time carries a fraction of a second."""
    micros = F.timestamp_diff("MICROSECOND", _epoch(), ts)
    return F.pmod(micros, F.lit(_MICROS_PER_SECOND)) != 0


def in_closed_window(ts: Column, first_day: Day, last_day: Day) -> Column:
    """``ts`` in ``[first_day 00:00:00, last_day+1 00:00:00]``, both ends included.

    Use on values already cut to whole seconds, such as warehouse rows.
    """
    hi = as_date(last_day) + dt.timedelta(days=1)
    return ts.between(midnight(first_day), midnight(hi))


def raw_in_closed_window(ts: Column, first_day: Day, last_day: Day) -> Column:
    """The closed window applied to a raw time *as if* it were cut to whole seconds.

    ``cut(ts)`` lies in ``[lo, hi]`` exactly when ``lo <= ts < hi + 1 second``. The
    predicate compares the raw column with literals, so it reaches the source scan
    (Parquet ``PushedFilters`` or a JDBC ``WHERE``) before any conversion.
    """
    hi = as_date(last_day) + dt.timedelta(days=1)
    upper = F.lit(f"{hi.isoformat()} 00:00:01").cast("timestamp_ntz")
    return (ts >= midnight(first_day)) & (ts < upper)


def before_day(ts: Column, day: Day) -> Column:
    """Strictly before ``day 00:00:00``; for raw and cut times alike."""
    return ts < midnight(day)


def month_key(ts: Column) -> Column:
    """Integer ``YYYYMM`` of a date or time."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def day_key(ts: Column) -> Column:
    """Integer ``YYYYMMDD`` of a date or time."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def month_keys_of_window(first_day: Day, last_day: Day) -> list[int]:
    """Month keys touched by the closed window ``[first 00:00:00, last+1 00:00:00]``.

    Derived from the bounds, not the data, so that months emptied by a load are
    rewritten too.
    """
    lo = as_date(first_day)
    hi = as_date(last_day) + dt.timedelta(days=1)
    keys = []
    y, m = lo.year, lo.month
    while (y, m) <= (hi.year, hi.month):
        keys.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return keys


def days_in(first_day: Day, last_day: Day) -> list[dt.date]:
    """Every day from ``first_day`` to ``last_day``, both included."""
    lo, hi = as_date(first_day), as_date(last_day)
    if hi < lo:
        raise ValueError(f"empty day range {lo} .. {hi}")
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def window_days(ts: Column) -> Column:
    """Days whose closed window holds a time already cut to whole seconds.

    A time at exactly midnight lies in the window of its own day and of the day
    before; any other time lies in one window only.
    """
    d = F.to_date(ts)
    at_midnight = ts == d.cast("timestamp_ntz")
    return F.when(at_midnight, F.array(F.date_sub(d, 1), d)).otherwise(F.array(d))
