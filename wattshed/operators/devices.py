"""Operators for device configs, the device registry and relationships between devices."""

from __future__ import annotations

import string
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wattshed.functions import labels
from wattshed.operators import gold, graphs
from wattshed.operators.dedupe import last_per_key
from wattshed.operators.joins import lookup_join
from wattshed.schemas import REGISTRY_SCHEMA
from wattshed.workspace import materialize


@dataclass(frozen=True)
class Ratings:
    """A meter's electrical ratings. The defaults apply when a device's own ratings are unknown."""

    nominal_voltage: float = 220.0
    nominal_current: float = 50.0
    power_factor: float = 0.92
    voltage_variation: float = 0.05
    current_variation: float = 0.3


DEFAULT_RATINGS = Ratings()

# Default values for a newly registered device. All other fields default to null.
REGISTRY_DEFAULTS = {
    "status": 1,
    "is_virtual": 0,
    "installed_phase": "ABC",
    "phases_ordering": "ABC",
    "timezone": -3,
    "olson_timezone": "America/Sao_Paulo",
    "language_code": "pt-BR",
    "installation_state": 1,
    "installation_status": "em operacao",
    "enable_bbd_home": 1,
    "enable_bbd_pro": 0,
    "enable_tseries_analytics": 0,
    "enable_gd_production": 0,
    "enable_advanced_monitoring": 1,
    "send_data": 1,
    "relacao_tp": 1.0,
    "data_unit": "wh",
    "data_type": "ENERGY",
    "temperature_offset": 0.0,
    "is_vulnerable": False,
    "is_critical": False,
    "generic_data": False,
    "extra_fields": "{}",
    "category_json": "[]",
    "generic_data_channels": "[]",
}

_IDENTIFIER_TEXT_COLUMNS = ("serial", "title", "mac_address")
_HARDWARE_IDS = ("mac_address", "serial")


def with_device_columns(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Left join ``readings`` to ``devices`` on ``device_id``. Unmatched readings get null device columns."""
    return lookup_join(readings, devices, ["device_id"], how="left")


def attach_config(readings: DataFrame, configs: DataFrame) -> DataFrame:
    """Enrich each reading with its device's configured identifiers and ratings, and a ``has_config`` flag."""
    config_lookup = configs.select(
        "device_id",
        F.lit(True).alias("has_config"),
        "serial",
        "product_id",
        F.col("mac_address").alias("config_mac_address"),
        "nominal_voltage",
        "nominal_current",
        F.col("power_factor").alias("nominal_power_factor"),
    )
    return with_device_columns(readings, config_lookup).withColumn(
        "has_config", F.col("has_config").isNotNull()
    )


def config_from_registry(
    registry: DataFrame,
    ratings: Ratings = DEFAULT_RATINGS,
    wifi_ssid: str = "unassigned",
    wifi_signal_range: tuple[int, int] = (-70, -30),
) -> DataFrame:
    """Build a config with the given ratings for every registered device."""
    return registry.select(
        F.col("id").alias("device_id"),
        "mac_address",
        "serial",
        "product_id",
        *(F.lit(float(value)).alias(name) for name, value in asdict(ratings).items()),
        F.lit(wifi_ssid).alias("wifi_ssid"),
        F.lit(list(wifi_signal_range)).alias("wifi_signal_range"),
    )


def registry_from_config(configs: DataFrame, company_id: int) -> DataFrame:
    """Build a full registry row, with the standard defaults, for every configured device."""
    partial_registry = configs.select(
        F.col("device_id").alias("id"),
        "serial",
        labels.title(F.col("device_id")).alias("title"),
        "product_id",
        F.lit(company_id).alias("company_id"),
        "mac_address",
        *(F.lit(value).alias(name) for name, value in REGISTRY_DEFAULTS.items()),
    )
    return partial_registry.to(REGISTRY_SCHEMA)


def build_standard_labels(registry: DataFrame) -> DataFrame:
    """Derive the expected title, code, serial and MAC label for each registered id."""
    device_id = F.col("id")
    return registry.select(
        device_id.alias("device_id"),
        labels.title(device_id).alias("title"),
        labels.code(device_id).alias("code"),
        labels.serial(device_id).alias("serial"),
        labels.mac_address(device_id).alias("mac_address"),
    )


def pack_free_text_columns(registry: DataFrame) -> DataFrame:
    """Pack the non-identifier string columns into the array ``other_text`` to narrow the registry for display."""
    packed = [
        f.name
        for f in REGISTRY_SCHEMA
        if f.dataType == StringType() and f.name not in _IDENTIFIER_TEXT_COLUMNS
    ]
    passthrough = [name for name in registry.columns if name not in packed]
    return registry.selectExpr(
        *passthrough, f"array({', '.join(packed)}) AS other_text"
    )


def get_registry_updates(exported: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each device's latest exported version if the registry lacks the device or has an older version.

    Versions are ordered by ``last_change``, with null as the oldest. On a tie the existing registry row
    is retained; ties among exported rows are resolved by the highest ``record_id``.
    """
    latest = last_per_key(exported, ["id"], F.struct("last_change", "record_id"))
    # Struct comparison orders nulls first, whereas a direct comparison with null would return null.
    version = F.struct("last_change")
    joined = latest.join(registry.select("id", version.alias("stored")), "id", "left")
    return joined.filter(
        F.col("stored").isNull() | (version > F.col("stored"))
    ).selectExpr(*REGISTRY_SCHEMA.names)


def _get_parent_edges(registry: DataFrame) -> DataFrame:
    return registry.select("id", F.col("owner_device_id").alias("parent"))


def build_meter_hierarchy(registry: DataFrame) -> DataFrame:
    """Return each device's root meter and depth. ``in_loop`` flags a parent chain that leads into a cycle."""
    return graphs.find_roots(_get_parent_edges(registry)).selectExpr(
        "id AS device_id",
        "root AS root_id",
        "int(depth) AS depth",
        "root IS NULL AS in_loop",
    )


def roll_up_submeter_energy(registry: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each registered device's own energy with the count and total energy of its descendant meters."""
    energy = silver.filter(gold.DAILY.condition).groupBy(F.col("device_id").alias("id"))
    energy = energy.agg(F.expr(gold.DAILY.measures["total_kwh"]).alias("amount"))
    meters = (
        _get_parent_edges(registry)
        .join(energy, "id", "left")
        .withColumn("amount", F.coalesce("amount", F.lit(0.0)))
    )
    return graphs.sum_below(meters).selectExpr(
        "id AS device_id",
        "amount AS own_kwh",
        "count_below AS submeter_count",
        "amount_below AS submeter_kwh",
    )


def find_identity_groups(registry: DataFrame) -> DataFrame:
    """Group registry entries into connected components by shared MAC address or serial.

    Matching ignores ASCII case and surrounding spaces. Each entry is linked only to the lowest id that shares
    its value, so the edge count stays linear even when many entries share a placeholder value.
    """
    identifiers = registry.unpivot("id", list(_HARDWARE_IDS), "kind", "value")
    normalized = F.translate(
        F.trim("value"), string.ascii_uppercase, string.ascii_lowercase
    )
    identifiers = identifiers.withColumn("value", normalized).filter(
        F.col("value") != ""
    )
    identifier_stats = identifiers.groupBy("kind", "value").agg(
        F.min("id").alias("low"), F.count("*").alias("entries")
    )
    edges = lookup_join(
        identifiers,
        materialize(identifier_stats.filter("entries > 1")),
        ["kind", "value"],
    )
    components = graphs.connected_components(
        edges.filter("id > low").selectExpr("id AS high", "low")
    )
    component_sizes = materialize(
        components.groupBy("lowest").agg(F.count("*").alias("size"))
    )
    return (
        registry.select("id")
        .join(lookup_join(components, component_sizes, ["lowest"]), "id", "left")
        .selectExpr(
            "id AS device_id",
            "coalesce(lowest, id) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )
