"""The dates, hours and buckets that a batch of events touches, for partition pruning and predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from wattshed.functions.time import HOUR, SECOND, utc_hour

# Maximum number of time ranges in a filter. Beyond this, ranges are merged across the shortest gaps.
MAX_TIME_RANGES = 32

_EPOCH = date(1970, 1, 1)

# Bounds pushed down to Parquet are converted via the Julian calendar and historical time zone offsets,
# which can shift any bound earlier than this.
_FIRST_EXACT_HOUR = 24 * (date(1901, 1, 1) - _EPOCH).days


def footprint_measures(time_column: Column | str, bucket: Column) -> list[Column]:
    """Return the per-date aggregates ``hours`` (a bitmask with one bit per hour of the day) and ``buckets``."""
    hour_bit = F.call_function("shiftleft", F.lit(1), utc_hour(time_column))
    return [F.bit_or(hour_bit).alias("hours"), F.collect_set(bucket).alias("buckets")]


def _build_hour_range_predicate(
    time_column: str, first_hour: int, last_hour: int
) -> str:
    before_end = f"`{time_column}` < timestamp_seconds({max(last_hour + 1, _FIRST_EXACT_HOUR) * (HOUR // SECOND)})"
    if first_hour < _FIRST_EXACT_HOUR:
        return before_end
    return f"`{time_column}` >= timestamp_seconds({first_hour * (HOUR // SECOND)}) AND {before_end}"


class Footprint:
    """The dates, hours and buckets that a batch touches.

    Built from one row per date containing ``day``, the row count ``rows`` and the ``footprint_measures``.
    """

    def __init__(self, days: Iterable[Row]):
        days = sorted(days, key=lambda row: row.day)
        self.rows_per_date = {row.day: row.rows for row in days}
        self.buckets = {(row.day, bucket) for row in days for bucket in row.buckets}
        self._hours = [
            24 * (row.day - _EPOCH).days + hour
            for row in days
            for hour in range(24)
            if row.hours >> hour & 1
        ]

    def covers(self, time_column: str) -> Column:
        """Return a predicate that matches at least the batch's hours and can be pushed down to Parquet."""
        hours = self._hours
        gaps = sorted(
            (
                (next_hour - hour, hour, next_hour)
                for hour, next_hour in zip(hours, hours[1:])
            ),
            reverse=True,
        )
        bounds = [
            bound
            for width, *endpoints in gaps[: MAX_TIME_RANGES - 1]
            if width > 1
            for bound in endpoints
        ]
        bounds = sorted([*hours[:1], *bounds, *hours[-1:]])
        return F.expr(
            " OR ".join(
                _build_hour_range_predicate(time_column, *endpoints)
                for endpoints in zip(bounds[::2], bounds[1::2])
            )
            or "false"
        )
