"""The three Gold summaries for analysts. Each is defined once and available as both a DataFrame and a view.

The two energy metrics intentionally differ. The hourly metric applies the mean power to the whole
hour, while the daily metric assumes each reading covers one minute. They agree at 60 readings per hour;
``operators.energy.compute_time_weighted_energy`` is accurate at any sampling interval.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.schemas import POWER

WATTS_PER_KW = 1000
WATT_MINUTES_PER_KWH = 60 * WATTS_PER_KW


@dataclass(frozen=True)
class Summary:
    """An aggregation over rows with non-null ``required`` columns. Keys and measures map names to SQL expressions."""

    keys: dict[str, str]
    measures: dict[str, str]
    required: tuple[str, ...] = ()

    @property
    def condition(self) -> str:
        """The SQL predicate that filters the input rows."""
        return " AND ".join(f"{name} IS NOT NULL" for name in self.required) or "true"

    def of(self, df: DataFrame) -> DataFrame:
        """Compute this summary over a DataFrame."""
        keys = [F.expr(sql).alias(name) for name, sql in self.keys.items()]
        measures = [F.expr(sql).alias(name) for name, sql in self.measures.items()]
        return df.filter(self.condition).groupBy(*keys).agg(*measures)

    def sql(self, source: str) -> str:
        """Return the SQL query that computes this summary over a table or view."""
        columns = ", ".join(
            f"{sql} AS {name}" for name, sql in (self.keys | self.measures).items()
        )
        return f"SELECT {columns} FROM {source} WHERE {self.condition} GROUP BY {', '.join(self.keys.values())}"


_DEVICE_DAY = {"device_id": "device_id", "measured_date": "measured_date"}

HOURLY = Summary(
    required=(POWER,),
    # Epoch arithmetic gives the UTC hour regardless of the session time zone.
    keys=_DEVICE_DAY
    | {"hour_of_day": "pmod(unix_seconds(measured_at), 86400) div 3600"},
    measures={
        "avg_active_power_w": f"avg({POWER})",
        "kwh": f"avg({POWER}) / {WATTS_PER_KW}",
        "sample_count": f"count({POWER})",
    },
)

DAILY = Summary(
    required=("voltage_a", POWER),
    keys=_DEVICE_DAY,
    measures={
        "min_voltage": "min(voltage_a)",
        "avg_voltage": "avg(voltage_a)",
        "max_voltage": "max(voltage_a)",
        "peak_power_w": f"max({POWER})",
        "total_kwh": f"sum({POWER}) / {WATT_MINUTES_PER_KWH}",
        "measurement_count": "count(*)",
        "avg_power_factor": "avg(power_factor_a)",
    },
)

# Aggregates DAILY, which has one row per device and date, so the device count needs no DISTINCT.
FLEET = Summary(
    keys={"measured_date": "measured_date"},
    measures={
        "device_count": "count(device_id)",
        "fleet_total_kwh": "sum(total_kwh)",
        "fleet_avg_power_w": "avg(peak_power_w)",
        "fleet_peak_power_w": "max(peak_power_w)",
    },
)


def hourly_energy(silver: DataFrame) -> DataFrame:
    """Compute mean power and energy per device and UTC hour from readings with non-null power."""
    return HOURLY.of(silver)


def daily_device_summary(silver: DataFrame) -> DataFrame:
    """Compute voltage range, peak power, energy and power factor per device and day.

    Readings with null power or ``voltage_a`` are excluded.
    """
    return DAILY.of(silver)


def compute_fleet_daily_rollup(daily: DataFrame) -> DataFrame:
    """Roll up the daily device summary to one fleet-wide row per day.

    ``fleet_avg_power_w`` is the mean of the device peaks and ``fleet_peak_power_w`` is the highest single
    reading. For simultaneous demand, see ``operators.energy.compute_coincident_peak``.
    """
    return FLEET.of(daily)
