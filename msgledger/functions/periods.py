"""Run clock and calendar arithmetic.

The clock of a run (``as_of``) and the month being processed (``month_start``)
are always arguments.  Bounds that depend only on them are computed once in
Python and enter plans as zone-free ``timestamp_ntz`` literals, so Catalyst can
push them into the Parquet scans as plain comparisons.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default run clock of the snapshot jobs: the monthly run made on 20 February 2024.
AS_OF = datetime(2024, 2, 20, 9, 30, 0)
MONTH_START = datetime(2024, 2, 1, 0, 0, 0)

# Retention horizon of the purge, in days before the run's midnight.
RETENTION_DAYS = 30


def ts_lit(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def midnight(value: datetime) -> datetime:
    return datetime(value.year, value.month, value.day)


def first_of_month(value: datetime) -> datetime:
    return datetime(value.year, value.month, 1)


def add_months(value: datetime, months: int) -> datetime:
    index = value.year * 12 + value.month - 1 + months
    year, month = divmod(index, 12)
    day = min(value.day, calendar.monthrange(year, month + 1)[1])
    return value.replace(year=year, month=month + 1, day=day)


def last_day(value: datetime, hour: int = 23, minute: int = 59, second: int = 59) -> datetime:
    """Last day of ``value``'s month at the given time of day."""
    days = calendar.monthrange(value.year, value.month)[1]
    return datetime(value.year, value.month, days, hour, minute, second)


def report_window(as_of: datetime) -> tuple[datetime, datetime]:
    """The month before ``as_of``'s: first midnight to last day 23:59:59, inclusive.

    Fractions of a second after 23:59:59 on the last day fall outside, as in the
    monthly report this reproduces.
    """
    start = add_months(first_of_month(as_of), -1)
    return start, last_day(start)


def purge_cutoff(as_of: datetime, retention_days: int = RETENTION_DAYS) -> datetime:
    """Midnight ``retention_days`` days before the run's midnight."""
    return midnight(as_of) - timedelta(days=retention_days)


def month_name(value: datetime | date) -> str:
    """Full English month name, independent of the JVM locale."""
    return calendar.month_name[value.month]


def month_abbr(value: datetime | date) -> str:
    return calendar.month_abbr[value.month]


def in_window(col: Column, start: datetime, end: datetime) -> Column:
    """Inclusive range test on a timestamp column against two literal bounds."""
    return col.between(ts_lit(start), ts_lit(end))
