"""Generate a small synthetic snapshot with many nulls, ties, duplicates and corrupt payloads."""

import random
from pathlib import Path

from tests import builders as make
from wattledger.sources import tables
from wattledger.sources.message_log import MESSAGE_COLUMNS
from wattledger.sources.snapshot import EXPORT_NAMES

_NON_NULL_COLUMNS = (
    "event_id",
    "meter_id",
    "interval_start_utc",
    "consumption_kwh",
    "demand_kw",
)
_DERIVED_COLUMNS = ("reading_date", "is_actual")
_FORECASTS = (0.0, 0.12345, 0.5)
_METERS = ("busy", "busy", "m1", "M1", "m1 ", "zähler", "")
_TOPICS = (
    "a",
    "a.",
    "a.b",
    "a.b",
    "a.b",
    "a.b.c",
    "A.b",
    "ab.c",
    ".x",
    "*",
    "a.*",
    "",
    "ä.b",
)
_PATTERNS = (
    "a",
    "a.*",
    "a.b",
    "a.b.*",
    "*",
    ".*",
    "%.*",
    "a_b",
    "a.*.c",
    "a*",
    "ä.*",
    "",
)
_INVALID_PAYLOADS = (
    None,
    "",
    " \n",
    "null",
    "7",
    "[1]",
    '"text"',
    "{}",
    '{"event_id":"cut',
    "plain text",
)

FEEDS = {
    "stream_messages": MESSAGE_COLUMNS,
    "outbound_readings": tables.READ_COLUMNS,
    "topic_events": tables.TOPIC_EVENT_COLUMNS,
    "topic_subscriptions": tables.SUBSCRIPTION_COLUMNS,
}


def _random_overrides(rng: random.Random) -> dict:
    overrides = {
        "consumption_kwh": rng.choice(
            [0.0, 0.005, 0.1, 0.2, 0.3, 0.00005, 1 / 3] * 12 + [9.0]
        ),
        "demand_kw": rng.choice([0.0, 0.1, 0.2, 0.3, 1.005]),
        "voltage_v": round(rng.gauss(230, 3), 1),
        "feeder_id": rng.choice(["f1", "f1", "f2"]),
        "transformer_id": rng.choice(["t1", "f1"]),
        "quality_code": rng.choice(["ACTUAL"] * 30 + ["SUSPECT", "ESTIMATED"]),
        "meter_status": rng.choice(["ACTIVE"] * 30 + ["FAULT", "active"]),
        "tariff_code": rng.choice(["PEAK", "OFF_PEAK", "SHOULDER", "peak"]),
        "customer_segment": rng.choice(["RESIDENTIAL"] * 4 + ["INDUSTRIAL", ""]),
        "outage_minutes": rng.choice([0, 0, 0, 7]),
        "tamper_flag": rng.random() < 0.05,
        "device_events": rng.choice(
            [[]] * 6 + [["TAMPER_ALERT", None, "TAMPER_ALERT"], [None]]
        ),
        "measurement_events": rng.choice([[]] * 6 + [["SAG", "SAG", "SWELL"], [None]]),
        "firmware_version": rng.choice(["1.0"] * 20 + ["1.1"]),
    }
    nullable_columns = [
        name for name in make.make_event() if name not in _NON_NULL_COLUMNS
    ]
    return overrides | {name: None for name in nullable_columns if rng.random() < 0.02}


def _random_readings(rng: random.Random) -> list[dict]:
    rows = []
    for meter in _METERS:
        for slot in range(rng.randrange(3), rng.choice([150, 160, 160])):
            for _ in range(rng.choice([1] * 20 + [0, 2])):
                start = slot + (1 / 3 if rng.random() < 0.02 and slot < 150 else 0)
                unique_keys = {
                    "event_id": f"e{len(rows)}",
                    "stream_offset": str(len(rows)),
                }
                rows.append(
                    make.make_reading(
                        meter, start, **_random_overrides(rng), **unique_keys
                    )
                )
    return rows


def _random_body(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(_INVALID_PAYLOADS)
    violations = [
        {"demand_kw": "4"},
        {"schema_version": "1.0"},
        {"interval_minutes": 15.5},
    ]
    violations += [
        {"power_factor": 1.5},
        {"device_events": "NONE"},
        {"event_ts_utc": "soon"},
    ]
    overrides = _random_overrides(rng) | rng.choice([{}] * 30 + violations)
    overrides["event_id"] = rng.choice(
        ["e5", f"e{rng.randrange(40)}", f"new{rng.randrange(40)}"]
    )
    return make.body(
        rng.choice(_METERS), rng.choice([-900, 0, 1, 95, 96, 200]), **overrides
    )


def _random_positions(rng: random.Random, count: int) -> list[dict]:
    def make_position(index: int) -> dict:
        return {
            "offset": index // 3,
            "partition": ("0", "2", "10")[index % 3],
            "key": rng.choice([*_METERS, None]),
            "time": make.NOW - rng.choice([10, 10, 30, 2_000]) * make.MINUTE,
        }

    return [make_position(index) for index in rng.sample(range(900), count)]


def _make_stale_dimension_rows() -> list[dict]:
    """Return rows for either dimension table, with duplicate, null and retired IDs."""
    placeholders = dict.fromkeys(
        ("meter_id", "latest_meter_id", "last_event_id"), "stale"
    )
    timestamps = dict.fromkeys(
        ("first_seen_at", "last_seen_at", "updated_at"), make.at(-500)
    )
    ids = [("device-m1", "site-m1"), ("retired", "retired"), (None, None)]
    return [
        placeholders | timestamps | {"device_id": d, "service_point_id": site}
        for d, site in ids * 2
    ]


def _generate_table_rows(rng: random.Random) -> dict[str, list[dict]]:
    messages = [
        make.make_message(text=_random_body(rng), **position)
        for position in _random_positions(rng, 200)
    ]
    for row in messages[:8]:
        row["message_value"] = rng.choice(["%%", "QQ", "QQ==\n", make.b64(b"\xff\xfe")])
    reasons = ["LATE_ARRIVAL"] * 4 + ["A; B", "A; A", "A; ; B ", "", "LATE_ARRIVAL; A"]
    timestamps = [
        None,
        make.at(10),
        make.at(11) - make.MINUTE / 60e6,
        make.at(106.5),
        make.at(158),
    ]
    reads = [
        make.make_meter_read(
            n,
            rng.choice([*_METERS, None]),
            rng.choice(timestamps),
            **_random_overrides(rng),
        )
        for n in range(80)
    ]
    payloads = [None, "", "é", "{}"]
    events = [
        make.make_topic_event(
            f"u{n}", rng.choice(_TOPICS), rng.choice(payloads), make.at(n % 7)
        )
        for n in range(1_500)
    ]
    return {
        "interval_readings": _random_readings(rng),
        "bronze_readings": [
            make.landed(text=_random_body(rng), **p)
            for p in _random_positions(rng, 300)
        ],
        "quarantined_readings": [
            make.held(text=_random_body(rng), reason=rng.choice(reasons), **position)
            for position in _random_positions(rng, 90)
        ],
        "stream_messages": messages + messages[:30],
        "consumer_checkpoints": [
            make.make_offset_commit(
                rng.choice([9, 10, 99, 100]),
                partition,
                group,
                make.at(rng.randrange(2)),
            )
            for partition in ["0", "2", "7"] * 4
            for group in ("bronze_loader", "Bronze_Loader")
        ],
        "outbound_readings": reads + reads[:10],
        "meter_predictions": [
            make.make_prediction(
                version, meter, slot, rng.choice(_FORECASTS), make.at(slot % 3)
            )
            for version in ("baseline", "v10", "v9", "V9")
            for meter in sorted({*_METERS, "unknown"})
            for slot in range(-2, 163)
            if rng.random() < 0.3
        ],
        "meter_devices": _make_stale_dimension_rows(),
        "service_points": _make_stale_dimension_rows(),
        "topic_events": events + events[:100],
        "topic_subscriptions": [
            make.make_subscription(
                rng.choice("xyX"), pattern, rng.choice([True, True, False, None])
            )
            for pattern in _PATTERNS * 3
        ],
    }


def write_snapshot(folder: Path, seed: int | None) -> str:
    """Write a random snapshot generated from `seed`, or empty tables if `seed` is None."""
    return write_tables(
        folder, {} if seed is None else _generate_table_rows(random.Random(seed))
    )


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write the given rows as a Parquet snapshot. Omitted tables are written empty."""
    for name, columns in (
        {name: spec.columns for spec, name in EXPORT_NAMES.items()} | FEEDS
    ).items():
        schema = {
            column: dtype
            for column, dtype in columns.items()
            if column not in _DERIVED_COLUMNS
        }
        make.write_parquet(
            folder / f"{name}.parquet", schema, rows_by_table.get(name, [])
        )
    return str(folder)
