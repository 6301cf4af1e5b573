"""The refresh clock and UTC calendar helpers.

Every report takes one ``as_of`` instant, read once per refresh, so all of its branches agree on
"today". Calendar dates are always UTC dates and are computed from epoch microseconds, which keeps
results independent of ``spark.sql.session.timeZone``. Bounds are built in Python as literals, so
Catalyst folds them and pushes the comparisons into the Parquet scan.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default refresh instant of the reports.
DEFAULT_AS_OF = datetime(2025, 4, 18, 12, 0, 0, tzinfo=timezone.utc)

MICROS_PER_DAY = 86_400_000_000
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_of_utc(value: datetime | str | None = None) -> datetime:
    """Normalise the refresh clock to an aware UTC datetime.

    ``None`` reads the wall clock once; naive values and ISO text are taken as UTC.
    """
    if value is None:
        return datetime.now(timezone.utc)
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def today_of(as_of: datetime | str | None) -> date:
    """The UTC calendar date of the refresh instant."""
    return as_of_utc(as_of).date()


def _micros(instant: datetime) -> int:
    delta = as_of_utc(instant) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def timestamp_literal(instant: datetime | str) -> Column:
    """A TIMESTAMP literal for an instant, exact to the microsecond and zone independent."""
    return F.timestamp_micros(F.lit(_micros(as_of_utc(instant))))


def day_start(day: date) -> Column:
    """The instant at which a UTC date begins, as a TIMESTAMP literal."""
    return timestamp_literal(datetime(day.year, day.month, day.day, tzinfo=timezone.utc))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp (``DATE(ts)`` evaluated in UTC)."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    whole_days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(whole_days.cast("int"))


def month_start(day: Column | str) -> Column:
    """First day of the month of a DATE column (``DATE_TRUNC(d, MONTH)``)."""
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def date_text(day: Column | str) -> Column:
    """A DATE as ISO text, 'YYYY-MM-DD'."""
    return (F.col(day) if isinstance(day, str) else day).cast("string")


def epoch_millis(value: Column | str) -> Column:
    """Epoch milliseconds (integer or double) to a TIMESTAMP."""
    return F.timestamp_millis((F.col(value) if isinstance(value, str) else value).cast("long"))


def first_of_month(day: date) -> date:
    return day.replace(day=1)


def add_months(day: date, months: int) -> date:
    """Calendar month arithmetic on a first-of-month date."""
    index = day.year * 12 + (day.month - 1) + months
    return date(index // 12, index % 12 + 1, 1)


def trailing_month_bound(as_of: datetime | str | None, months: int) -> date:
    """First day of today's month minus ``months`` calendar months."""
    return add_months(first_of_month(today_of(as_of)), -months)


def trailing_days_window(as_of: datetime | str | None, days: int) -> tuple[datetime, datetime]:
    """The closed instant range ``[as_of - days, as_of]``."""
    end = as_of_utc(as_of)
    return end - timedelta(days=days), end
