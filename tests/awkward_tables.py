"""Small synthetic test tables covering the edge cases allowed in the input data.

Rows are skewed towards one device. Timestamps fall on and one microsecond either side of every boundary,
ids are out of delivery order, resent records conflict, owner references form chains and cycles, and some
lines are deliberately malformed.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import utc
from wattshed.schemas import MEASURE_COLUMNS, REGISTRY_SCHEMA, TABLE_SCHEMAS

_REPORTING_DEVICE_IDS = [1000, 1000, 1000, 1001, 1002, -7, 2**40]
_REGISTERED_DEVICE_IDS = [-7, 5, 1234567, *range(1000, 1040)]
_EVENT_ANCHORS = [
    "2024-01-24 00:00",
    "2024-01-29 09:00",
    "2024-01-30 00:00",
    "2024-01-30 09:00",
]
_DELIVERY_ANCHORS = [
    *(
        "2024-01-24 21:00",
        "2024-01-30 06:00",
        "2024-01-30 12:00",
        "2024-01-30 14:00",
        "2024-01-30 21:00",
    ),
    *("2024-01-31 00:00", "2024-01-31 03:00", "2024-01-31 06:00", "2024-01-31 14:00"),
]
_EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    "007",
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nline",
    "#計器⚡",
    "null",
]
_INVALID_TIMES = [
    None,
    "",
    "2024-02-30T00:00:00",
    "2024-01-30T25:61:00",
    "1706601234",
    "30/01/2024 10:15",
    "10:00:00",
]
_MALFORMED_PAYLOADS = [
    "",
    "  \t",
    "PING",
    "null",
    "12",
    '"text"',
    "[1, 2]",
    "{'device_id': 1}",
    '{"device_id": 1,}',
    "{}",
]


class _TableGenerator(random.Random):
    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random() < null_probability else value

    def near(self, anchors: list[str], max_offset_minutes: int = 0) -> datetime:
        minutes = 5 * self.randint(-max_offset_minutes // 5, max_offset_minutes // 5)
        return utc(self.choice(anchors)) + timedelta(
            minutes=minutes, microseconds=self.choice([-1, 0, 0, 1])
        )

    def event_time(self) -> datetime:
        return self.near(_EVENT_ANCHORS, self.choice([20, 20, 180]))

    def measures(self) -> dict:
        if self.random() < 0.03:
            return {}
        values = {
            name: self.maybe(round(self.uniform(-20, 300), self.choice([2, 3, 5])))
            for name in MEASURE_COLUMNS
        }
        return values | {
            "mac_address": self.choice([None, "02:AB", "02:ab"]),
            "voltage_a": self.choice(
                [None, 209.0, 231.0, 208.99, 231.01, 220.0, 120.65, 0.0, 250.125]
            ),
            "frequency_a": self.choice([None, 59.9, 60.1, 59.89, 60.0]),
            "power_factor_a": self.choice([None, 0.0, 1.0, 1.2, -0.125, 0.8]),
            "timezone": self.maybe(-3),
        }

    def spell(self, timestamp: datetime) -> str:
        local = timestamp.astimezone(
            timezone(timedelta(minutes=self.choice([0, -180, 330])))
        )
        naive = timestamp.replace(tzinfo=None)
        return self.choice(
            [local.isoformat(), naive.isoformat(" "), naive.isoformat() + "Z"]
        )

    def raw_record(self) -> dict:
        measured_at = (
            self.spell(self.event_time())
            if self.random() < 0.9
            else self.choice(_INVALID_TIMES)
        )
        return {
            "device_id": self.maybe(self.choice(_REPORTING_DEVICE_IDS), 0.05),
            "measured_at": measured_at,
        } | self.measures()

    def payload(self) -> str:
        record = self.raw_record()
        overrides = [
            {"device_id": "1000"},
            {"device_id": 1000.5},
            {"device_id": 2**64},
            {"voltage_a": "ERR", "timezone": 1.5},
            {"threephase_active_power": True},
            {"threephase_active_power": [1, {"a": 2}]},
            {"timezone": 2**33, "thd_voltage": 2.5},
            {"diag": {"device_id": 8, "note": "}"}, "Voltage_A": 1, "": None},
        ]
        line = json.dumps(
            record | (self.choice(overrides) if self.random() < 0.3 else {})
        )
        corrupted = [
            line[: self.randrange(len(line))],
            line + " x",
            line + line,
            f" {line} ",
            *_MALFORMED_PAYLOADS,
        ]
        return self.choice(corrupted) if self.random() < 0.25 else line

    def device(self, device_id: int) -> dict:
        values_by_type = {
            "string": _EDGE_CASE_STRINGS,
            "bigint": [None, 1, 2],
            "int": [None, 0, 1, 1, 1],
            "double": [None, 0.1, -1e-7, 1e22],
            "boolean": [None, True, True, False],
            "timestamp": [
                None,
                utc("2024-01-01 00:00"),
                utc("2024-01-01 00:00:00.000001"),
            ],
        }
        row = {
            field.name: self.choice(values_by_type[field.dataType.simpleString()])
            for field in REGISTRY_SCHEMA
        }
        identifiers = [
            None,
            "",
            "  ",
            "É",
            "é",
            *(fmt.format(n) for n in range(20) for fmt in ("ab{}", " AB{} ")),
        ]
        return row | {
            "id": device_id,
            "owner_device_id": self.choice(
                [device_id - 1] * 12 + [None, 99, device_id, device_id + 3]
            ),
            "mac_address": self.choice(identifiers),
            "serial": self.choice(identifiers),
            "timezone": self.choice([None, -12, 14, 15, -3]),
        }

    def csv_record(self) -> str:
        row = self.device(self.choice([*_REGISTERED_DEVICE_IDS, 2001, 2002]))
        fields = [
            self.spell(value) if isinstance(value, datetime) else value
            for value in row.values()
        ]
        fields[self.randrange(len(fields))] = self.choice(["n/d", "7d", "1.5", "y"])
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            self.choice(
                [fields] * 9 + [fields[:-1], [*fields, None], REGISTRY_SCHEMA.names]
            )
        )
        return buffer.getvalue().removesuffix("\r\n")

    def heartbeat(self) -> dict:
        measured_at = self.event_time()
        return {
            "device_id": self.maybe(self.choice([*_REPORTING_DEVICE_IDS, 1003, 1004])),
            "measure_datetime": self.maybe(measured_at),
            "wifi_signal": self.maybe(float(self.randint(-90, -30)), 0.3),
            "uptime": self.maybe(self.randint(0, 1000)),
            "firmware_app_ver": self.choice([None, "1.0", "1.0", "1.0", "1.0 ", "2.0"]),
            "full_sync_params": self.maybe(
                {"version": "0.9", "device_id": None, "timestamp": "x"}, 0.5
            ),
            "bringup_at": self.choice(
                [
                    None,
                    10**15,
                    -(10**15),
                    int(measured_at.timestamp()) + self.randint(-2, 1),
                    0,
                ]
            ),
            "ntp_synced": self.choice([None, True, True, False]),
            "created_at": self.maybe(self.event_time()),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 5)

    def tables(self) -> dict[str, list[dict]]:
        reading_keys = dict.fromkeys(
            (self.choice(_REPORTING_DEVICE_IDS), self.event_time()) for _ in range(500)
        )
        prefixes = [
            "landing/instantaneous/",
            "landing/errors/",
            "landing/Errors/",
            "landing/tmp/",
            "landing/tmp_kept/",
        ]
        return {
            "silver_readings": [
                {
                    "device_id": device_id,
                    "measured_at": timestamp,
                    "measured_date": timestamp.date(),
                    **self.measures(),
                }
                | {"_ingested_at": self.near([*_DELIVERY_ANCHORS, "2024-01-31 21:00"])}
                for device_id, timestamp in reading_keys
            ],
            "bronze_lines": [
                {
                    "line_id": line_id,
                    "delivered_at": self.near(_DELIVERY_ANCHORS),
                    "payload": payload,
                }
                for line_id, payload in zip(
                    self.sample(range(-1000, 1000), 720),
                    self.with_repeats([self.payload() for _ in range(600)]),
                )
            ],
            "meter_feed": self.with_repeats(
                [
                    {
                        "record_id": record_id,
                        "delivered_at": self.near(_DELIVERY_ANCHORS[1:]),
                        **self.raw_record(),
                    }
                    for record_id in self.sample(range(-1000, 1000), 500)
                ]
            ),
            "producer_runs": [
                {
                    "run_id": run_id,
                    "device_id": self.choice(_REPORTING_DEVICE_IDS),
                    "started_at": start,
                }
                | {
                    "ended_at": self.maybe(
                        start + timedelta(minutes=self.choice([-5, 0, 7, 60]))
                    )
                }
                | {"tick_seconds": self.choice([-1, 0, 60, 300, 300, 7200, 2**31 - 1])}
                for run_id, start in enumerate(self.event_time() for _ in range(60))
            ],
            "producer_ticks": self.with_repeats(
                [
                    {"run_id": run_id, "tick": tick, "measured_at": self.event_time()}
                    | {"sent": self.choice([0, 5, 2**31 - 1])}
                    for run_id in (1, 2)
                    for tick in self.sample(range(1, 100_000), 40)
                ]
            ),
            "sync_records": self.with_repeats([self.heartbeat() for _ in range(400)]),
            "device_configs": [
                {
                    "device_id": 1000,
                    "nominal_voltage": 220.0,
                    "nominal_current": 0.0,
                    "serial": " s ",
                },
                {
                    "device_id": 1001,
                    "nominal_voltage": 127.0,
                    "voltage_variation": 0.05,
                    "wifi_signal_range": [],
                },
                {"device_id": -7, "nominal_voltage": 0.0, "nominal_current": 63.0},
                {"device_id": 4242},
            ],
            "device_registry": [
                self.device(device_id) for device_id in _REGISTERED_DEVICE_IDS
            ],
            "registry_csv": [
                {
                    "record_id": record_id,
                    "exported_at": utc("2024-02-01"),
                    "csv_text": self.csv_record(),
                }
                for record_id in self.sample(range(1000), 120)
            ],
            "storage_objects": [
                {
                    "object_path": f"{self.choice([*prefixes, 'results/query-results/', 'silver/'])}file {file_index}"
                }
                | {"size_bytes": self.choice([0, 2**45])}
                | {"created_at": self.near(["2024-01-25", "2024-01-29", "2024-01-31"])}
                for file_index in range(100)
            ],
        }


def _write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write(output_dir: Path, seed: int = 0) -> str:
    """Generate all tables and write them to ``output_dir`` as Parquet."""
    return _write(output_dir, _TableGenerator(seed).tables())


def write_empty_tables(output_dir: Path) -> str:
    """Write all tables to ``output_dir`` with their schemas but no rows."""
    return _write(output_dir, {})
