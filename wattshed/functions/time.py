"""UTC timestamp, date and hour helpers that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshed.functions.numbers import floor_to

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_LOCAL = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d:\d\d)"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to an exact number of microseconds."""
    return duration // timedelta(microseconds=1)


def utc_now() -> datetime:
    """Return the current time in UTC."""
    return datetime.now(timezone.utc)


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to an aware UTC datetime. Naive datetimes are assumed to be in UTC."""
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def instant(moment: datetime) -> Column:
    """Create a timestamp literal."""
    return F.lit(as_utc(moment))


def is_in_dates(column_name: str, dates: Iterable[date]) -> Column:
    """Check whether a column is in ``dates``. Unlike ``isin``, this handles extreme years from faulty clocks."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"`{column_name}` IN ({literals})" if literals else "false")


def parse_instant(text: Column) -> Column:
    """Parse a full ISO timestamp, applying its offset (UTC if omitted). Returns null for any other input.

    The format is validated first because Spark's parser also accepts a bare year, and assumes today's
    date for a time-only string.
    """
    with_offset = F.when(text.rlike(rf"{_ISO_LOCAL}{_ISO_OFFSET}\z"), text)
    return with_offset.when(
        text.rlike(rf"{_ISO_LOCAL}\z"), F.concat(text, F.lit("Z"))
    ).try_cast("timestamp")


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / DAY.total_seconds()).cast("int")
    )


def utc_hour(moment: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (
        F.pmod(F.unix_seconds(moment), F.lit(DAY // SECOND)) / HOUR.total_seconds()
    ).cast("int")


def period_start(moment: Column | str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its fixed-length, epoch-aligned period."""
    return F.timestamp_micros(floor_to(F.unix_micros(moment), to_micros(period)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def iso_text(moment: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 string, e.g. ``2024-01-25T03:04:05.000000+00:00``."""
    timestamp_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(moment), F.expr("TIMESTAMP_NTZ'1970-01-01'")
    )
    micros = F.pmod(F.unix_micros(moment), F.lit(to_micros(SECOND)))
    return F.concat(
        F.translate(timestamp_ntz.cast("string"), " ", "T"),
        F.lit("."),
        F.lpad(micros.cast("string"), 6, "0"),
        F.lit("+00:00"),
    )
