"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Monday first (ISO weekday 1 to 7).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday number, Monday 1 to Sunday 7, as BIGINT."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.weekday(c) + 1).cast("long")


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name of a date."""
    c = F.col(d) if isinstance(d, str) else d
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.weekday(c) + 1)


def month_start(d: Column | str) -> Column:
    """First day of the date's calendar month, as DATE."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_sub(c, F.weekday(c))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_timestamp(text: str) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time such as '2026-07-05 19:00'."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    moment = datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))


def days_between(end: Column | str, start: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end`` as BIGINT (end first)."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return F.datediff(e, s).cast("long")
