"""Business-day arithmetic as column expressions.

Business days are Monday to Friday; exchange holidays are not known. All
helpers are closed-form, so they stay inside whole-stage code generation and
never need a calendar table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.functions.numeric import col_of

UTC = dt.timezone.utc


def to_utc(instant: dt.datetime | str) -> dt.datetime:
    """Parse an instant; naive values are taken as UTC."""
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=UTC)
    return instant.astimezone(UTC)


def utc_date(instant: dt.datetime | str) -> dt.date:
    """The UTC calendar day of an instant."""
    return to_utc(instant).date()


def to_date(value: dt.date | str) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def timestamp_lit(instant: dt.datetime | str) -> Column:
    """A timestamp literal for an instant (the session time zone is UTC)."""
    return F.lit(to_utc(instant)).cast("timestamp")


def weekday0(c: str | Column) -> Column:
    """Day of week, 0 = Monday ... 6 = Sunday."""
    return F.weekday(col_of(c))


def is_business_day(c: str | Column) -> Column:
    return weekday0(c) < 5


def add_business_days(start: str | Column, k: str | Column) -> Column:
    """The k-th Monday-to-Friday date strictly after ``start`` (k >= 1).

    With d the weekday of ``start`` and e = min(d, 4) (a weekend start counts
    as Friday), the offset in calendar days is ``e - d + k + 2 * ((e + k) div 5)``.
    """
    start = col_of(start)
    k = col_of(k)
    d = weekday0(start)
    e = F.least(d, F.lit(4))
    offset = e - d + k + F.lit(2) * F.floor((e + k) / F.lit(5))
    return F.date_add(start, offset.cast("int"))


def business_days_between(start: str | Column, end: str | Column) -> Column:
    """Count of Monday-to-Friday dates d with start <= d < end (0 if end <= start).

    Whole weeks contribute five days each; the leftover days are counted from
    the start weekday without a lookup table.
    """
    start = col_of(start)
    end = col_of(end)
    n = F.greatest(F.datediff(end, start), F.lit(0))
    weeks = F.floor(n / F.lit(7))
    rem = n - weeks * F.lit(7)
    d = weekday0(start)
    # Days in the partial week: positions d, d+1, ..., d+rem-1 (mod 7) that
    # fall on 0..4. Count of weekdays in [d, d+rem) over a repeating 7-cycle.
    first_part = F.greatest(F.least(d + rem, F.lit(5)) - d, F.lit(0))
    wrapped = F.greatest(F.least(d + rem - F.lit(7), F.lit(5)), F.lit(0))
    return (weeks * F.lit(5) + first_part + wrapped).cast("long")


def month_start(c: str | Column) -> Column:
    return F.trunc(col_of(c), "month")


def utc_day(c: str | Column) -> Column:
    """The day of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))
