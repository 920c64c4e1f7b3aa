"""Rank meters by how likely they are to be faulty, miswired or tampered with.

Each meter is summarised by a set of signals that increase when something is wrong and are independent
of load size. Each signal's baseline is estimated from fleet-wide quantiles, which are robust to outliers
from faulty meters. A meter's score combines its deviations above those baselines.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.numbers import is_finite
from wattshed.operators.cleaning import drop_null_keys
from wattshed.operators.joins import lookup_join
from wattshed.operators.timeline import with_next, with_running_total
from wattshed.schemas import HEARTBEAT_KEY, MEASURE_COLUMNS, PHASES, POWER
from wattshed.workspace import materialize


class FaultSignal(NamedTuple):
    """A per-meter SQL expression, the fault type it indicates, and its smallest meaningful difference.

    ``assumed_normal`` is the prior: the value expected of a healthy meter before observing any fleet data.
    """

    sql: str
    suspicion: str
    resolution: float
    assumed_normal: float = 0.0


def _format_per_phase(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(x=phase) for phase in PHASES)


def _fraction_sql(condition: str) -> str:
    return f"avg(int({condition}))"


def _mean_relative_error_sql(reported: str, expected: str) -> str:
    """Build SQL for the mean relative error. Each reading contributes at most 1, so one spike can't dominate."""
    return f"avg(try_divide(abs(({reported}) - ({expected})), abs({reported}) + abs({expected})))"


_LOWEST_VOLTAGE, _HIGHEST_VOLTAGE = (
    f"{func}({_format_per_phase('voltage_{x}')})" for func in ("least", "greatest")
)
_LOWEST_CURRENT, _HIGHEST_CURRENT = (
    f"{func}({_format_per_phase('abs(current_{x})')})" for func in ("least", "greatest")
)
_UNDERREPORTED_POWER_SQL = _format_per_phase(
    "abs(active_power_{x}) < 0.9D * abs(voltage_{x} * current_{x} * power_factor_{x})"
)

READING_SIGNALS = {
    "reversed_current": FaultSignal(
        _fraction_sql(f"least({_format_per_phase('current_{x}')}) < 0"),
        "miswired",
        0.02,
    ),
    "opposed_phases": FaultSignal(
        _fraction_sql(
            f"least({_format_per_phase('active_power_{x}')}) < 0 AND greatest({_format_per_phase('active_power_{x}')}) > 0"
        ),
        "miswired",
        0.02,
    ),
    "lost_phase": FaultSignal(
        _fraction_sql(f"{_LOWEST_VOLTAGE} < 0.5D * {_HIGHEST_VOLTAGE}"),
        "miswired",
        0.01,
    ),
    "phase_order": FaultSignal(
        _fraction_sql(
            "greatest(abs(pmod(angle_b - angle_a, 360) - 120), abs(pmod(angle_c - angle_a, 360) - 240)) > 30"
        ),
        "miswired",
        0.02,
    ),
    "unregistered_power": FaultSignal(
        _fraction_sql(f"greatest({_UNDERREPORTED_POWER_SQL})"), "tampered", 0.02
    ),
    "current_unbalance": FaultSignal(
        _mean_relative_error_sql(_HIGHEST_CURRENT, _LOWEST_CURRENT), "tampered", 0.03
    ),
    "neutral_return": FaultSignal(
        _fraction_sql(f"abs(neutral_current) > 0.5D * {_HIGHEST_CURRENT}"),
        "tampered",
        0.02,
    ),
    "active_total": FaultSignal(
        _mean_relative_error_sql(POWER, _format_per_phase("active_power_{x}", " + ")),
        "faulty",
        0.01,
    ),
    "reactive_total": FaultSignal(
        _mean_relative_error_sql(
            "threephase_reactive_power", _format_per_phase("reactive_power_{x}", " + ")
        ),
        "faulty",
        0.01,
    ),
    "apparent_total": FaultSignal(
        _mean_relative_error_sql(
            "threephase_apparent_power", _format_per_phase("apparent_power_{x}", " + ")
        ),
        "faulty",
        0.01,
    ),
    "line_voltage": FaultSignal(
        _mean_relative_error_sql(
            "voltage_ab + voltage_bc + voltage_ca",
            f"sqrt(3) * ({_format_per_phase('voltage_{x}', ' + ')})",
        ),
        "faulty",
        0.01,
    ),
    "impossible_power_factor": FaultSignal(
        _fraction_sql(
            f"greatest({_format_per_phase('power_factor_{x} NOT BETWEEN 0 AND 1')})"
        ),
        "faulty",
        0.02,
    ),
    "frequency_disagreement": FaultSignal(
        _fraction_sql(
            f"greatest({_format_per_phase('frequency_{x}')}) - least({_format_per_phase('frequency_{x}')}) > 0.5D"
        ),
        "faulty",
        0.02,
    ),
    "non_finite_values": FaultSignal(_fraction_sql("has_non_finite"), "faulty", 0.02),
    "running_hot": FaultSignal("avg(temperature)", "faulty", 2.0, assumed_normal=40.0),
    "wrong_clock": FaultSignal(
        _fraction_sql(
            "_ingested_at - measured_at NOT BETWEEN INTERVAL -2 HOURS AND INTERVAL 365 DAYS"
        ),
        "faulty",
        0.02,
    ),
    "empty_readings": FaultSignal(
        _fraction_sql(f"coalesce({', '.join(MEASURE_COLUMNS)}) IS NULL"), "faulty", 0.03
    ),
}

# Computed over consecutive pairs of readings with non-zero power.
SEQUENCE_SIGNALS = {
    "stuck_power": FaultSignal(_fraction_sql(f"{POWER} = next_{POWER}"), "faulty", 0.05)
}

# Ratings are compared with these per-meter aggregates to avoid joining the raw readings.
_LEVEL_AGGREGATES = {
    "voltage_level": f"avg({_HIGHEST_VOLTAGE})",
    "voltage_swing": "stddev_pop(voltage_a)",
    "current_level": f"avg({_HIGHEST_CURRENT})",
}

RATING_SIGNALS = {
    "voltage_off_rating": FaultSignal(
        "abs(try_divide(voltage_level, nominal_voltage) - 1)", "miswired", 0.02
    ),
    "unstable_voltage": FaultSignal(
        "try_divide(voltage_swing, nominal_voltage * voltage_variation)", "faulty", 0.2
    ),
    "overload": FaultSignal(
        "try_divide(current_level, nominal_current)", "faulty", 0.2, assumed_normal=0.5
    ),
}

HEARTBEAT_SIGNALS = {
    "reversed_transformer": FaultSignal(
        _fraction_sql("meter_tc_polarity < 0"), "miswired", 0.05
    ),
    "reboots": FaultSignal(
        "greatest(approx_count_distinct(bringup_at) - 1, 0) / count(*)", "faulty", 0.03
    ),
    "unsynced_clock": FaultSignal(_fraction_sql("NOT ntp_synced"), "faulty", 0.05),
    "weak_wifi": FaultSignal("-avg(wifi_signal)", "faulty", 3.0, assumed_normal=60.0),
}

SIGNALS = READING_SIGNALS | SEQUENCE_SIGNALS | RATING_SIGNALS | HEARTBEAT_SIGNALS

# A signal computed from this many records gets half the weight of one from a very large sample.
_HALF_CONFIDENCE_RECORDS = 10

# The z-score of the 90th percentile of a normal distribution.
_NORMAL_P90 = 1.2816

# The weight of the prior in each baseline, as an equivalent number of meters.
_PRIOR_METER_COUNT = 3

_RANK_BUCKETS = 1000


def _nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: F.when(is_finite(name), F.col(name)) for name in columns}
    )


def compute_device_signals(
    silver: DataFrame, heartbeats: DataFrame, configs: DataFrame
) -> DataFrame:
    """Compute all signals, ``reading_count`` and ``heartbeat_count`` for each meter with readings or heartbeats.

    NaN and infinite values have their own signal and are treated as null in all others.
    """

    def aggregate_by_device(
        df: DataFrame, signals: dict[str, FaultSignal], **extra_aggregates: str
    ) -> DataFrame:
        aggregates = {
            name: signal.sql for name, signal in signals.items()
        } | extra_aggregates
        return df.groupBy("device_id").agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        )

    max_abs_value = F.expr(
        f"greatest({', '.join(f'abs({name})' for name in MEASURE_COLUMNS)}, 0)"
    )
    readings = _nullify_non_finite(
        silver.withColumn("has_non_finite", ~is_finite(max_abs_value)), MEASURE_COLUMNS
    )
    reading_pairs = with_next(
        silver.filter(is_finite(POWER) & (F.col(POWER) != 0)),
        ["device_id"],
        "measured_at",
        [POWER],
    )
    valid_heartbeats = _nullify_non_finite(
        drop_null_keys(heartbeats, HEARTBEAT_KEY), ["wifi_signal"]
    )
    return (
        aggregate_by_device(
            readings, READING_SIGNALS, reading_count="count(*)", **_LEVEL_AGGREGATES
        )
        .join(aggregate_by_device(reading_pairs, SEQUENCE_SIGNALS), "device_id", "left")
        .join(
            aggregate_by_device(
                valid_heartbeats, HEARTBEAT_SIGNALS, heartbeat_count="count(*)"
            ),
            "device_id",
            "full",
        )
        .join(configs, "device_id", "left")
        .withColumns(
            {name: F.expr(signal.sql) for name, signal in RATING_SIGNALS.items()}
        )
        .select(
            "device_id",
            *(
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("reading_count", "heartbeat_count")
            ),
            *(F.when(is_finite(name), F.col(name)).alias(name) for name in SIGNALS),
        )
    )


def rank_faulty_meters(
    silver: DataFrame, heartbeats: DataFrame, configs: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return each meter's ``fault_score`` and ``fault_rank``, where rank 1 is the most likely to be faulty.

    ``evidence`` lists the signals whose standardised deviation above baseline exceeds ``threshold``, highest
    first. ``suspicion`` is the fault type of the highest one, or null if there is no evidence.
    """
    device_signals = materialize(compute_device_signals(silver, heartbeats, configs))
    stats_template = (
        "struct(count({0}), percentile_approx({0}, array(0.5D, 0.9D))) AS {0}"
    )
    fleet_stats = device_signals.selectExpr(
        *map(stats_template.format, SIGNALS)
    ).first()

    def score_signal(name: str, signal: FaultSignal) -> Column:
        n_meters, quantiles = fleet_stats[name]
        weight = n_meters / (n_meters + _PRIOR_METER_COUNT)
        median, p90 = (
            weight * observed + (1 - weight) * signal.assumed_normal
            for observed in quantiles or (0, 0)
        )
        spread = max((p90 - median) / _NORMAL_P90, signal.resolution)
        count_column = (
            "heartbeat_count" if name in HEARTBEAT_SIGNALS else "reading_count"
        )
        excess = f"({name} - {median!r}D) / {spread!r}D * {count_column} / ({count_column} + {_HALF_CONFIDENCE_RECORDS})"
        return F.expr(
            f"struct(greatest({excess}, 0) AS excess, '{name}' AS name, '{signal.suspicion}' AS suspicion)"
        )

    findings = F.sort_array(
        F.array(*(score_signal(name, signal) for name, signal in SIGNALS.items())),
        asc=False,
    )
    l2_norm = F.aggregate(
        "findings.excess", F.lit(0.0), lambda acc, excess: F.hypot(acc, excess)
    )
    evidence = F.filter("findings", lambda finding: finding["excess"] > threshold)
    scored_df = materialize(
        device_signals.withColumn("findings", findings).select(
            "device_id",
            l2_norm.alias("fault_score"),
            F.get(evidence["suspicion"], 0).alias("suspicion"),
            evidence["name"].alias("evidence"),
            "reading_count",
            "heartbeat_count",
        )
    )
    ranked_df = lookup_join(scored_df, materialize(_ranks(scored_df)), ["fault_score"])
    return ranked_df.select("device_id", "fault_rank", *scored_df.columns[1:])


def _ranks(scored_df: DataFrame) -> DataFrame:
    """Compute the ``fault_rank`` of each distinct score, sorting within narrow buckets to avoid a single-task sort."""
    bucket = F.floor(
        F.log1p(F.least("fault_score", F.lit(sys.float_info.max))) * _RANK_BUCKETS
    )
    score_counts = (
        scored_df.groupBy("fault_score")
        .agg(F.count("*").alias("tied"))
        .withColumn("band", bucket)
    )
    bucket_sizes = score_counts.groupBy("band").agg(F.sum("tied").alias("size"))
    running_totals = with_running_total(
        bucket_sizes, [], -F.col("band"), "size", "down_to_band", _RANK_BUCKETS
    )
    count_at_or_below = F.sum("tied").over(
        Window.partitionBy("band").orderBy("fault_score")
    )
    return score_counts.join(running_totals, "band").select(
        "fault_score",
        (F.col("down_to_band") - count_at_or_below + 1).alias("fault_rank"),
    )
