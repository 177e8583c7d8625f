"""Tests for parsing, validation, deduplication and rollups. Malformed payloads are intentional."""

import math
from datetime import timedelta

import pytest

from tests.builders import MINUTE, NOW, at, body, landed, make_meter_read, make_reading
from tests.compare import physical_plan, rows
from wattledger.operators import audit, refinement, usage

BLANK_PAYLOAD_REASON = "INVALID_JSON_OR_SCHEMA; MISSING_REQUIRED_FIELD"
MISSING_FIELD_REASON = "MISSING_REQUIRED_FIELD"
INVALID_ENERGY_REASON = "INVALID_CONSUMPTION_OR_DEMAND"


def collect_sorted_by_offset(df):
    return sorted(df.toArrow().to_pylist(), key=lambda row: int(row["stream_offset"]))


def test_type_mismatch_does_not_affect_other_fields(frames):
    cases = [
        ("voltage_v", "230.5", None),
        ("voltage_v", 230, 230.0),
        ("voltage_v", {"meter_id": "nested"}, None),
        ("outage_minutes", 2.5, None),
        ("outage_minutes", 2**40, None),
        ("tamper_flag", "true", None),
        ("device_events", "NONE", None),
        ("device_events", ["A", None, 7], ["A", None, "7"]),
        ("firmware_version", 5.1, "5.1"),
        ("firmware_version", {"major": 5}, '{"major":5}'),
        ("firmware_version", " β ", " β "),
        ("event_ts_utc", "2025-03-09T02:30:00", at(106)),
        ("event_ts_utc", "2025-03-09T08:00:00+05:30", at(106)),
        ("event_ts_utc", "2025-03-08 21:30-0500", at(106)),
        ("event_ts_utc", "2025-03-09T02:30:00.5Z", at(106) + timedelta(seconds=0.5)),
        (
            "event_ts_utc",
            "2025-03-09T02:30:00.000001900Z",
            at(106) + timedelta(microseconds=1),
        ),
        ("event_ts_utc", "2025-03-09", at(96)),
        ("event_ts_utc", int(at(3).timestamp()), at(3)),
        ("event_ts_utc", str(int(at(3).timestamp())), None),
        ("event_ts_utc", "2025-02-30T00:00:00Z", None),
        ("event_ts_utc", "12:00:00", None),
        ("event_ts_utc", "", None),
        ("event_ts_utc", 10_000_000_000_000, None),
        ("event_ts_utc", 2**64 // 1_000_000 + int(at(3).timestamp()), None),
        ("event_ts_utc", "20250309T160000Z", at(160)),
        ("event_ts_utc", "20250309T1700+01", at(160)),
        ("event_ts_utc", "2025-03-0916:00", None),
        ("event_ts_utc", "2025-03-09T16:00+25:00", None),
        ("demand_kw", "Infinity", None),
        ("demand_kw", "NaN", None),
        ("demand_kw", -math.inf, -math.inf),
    ]
    parsed_df = refinement.parse_payloads(
        frames.bodies(body(**{f: v}) for f, v, _ in cases)
    )
    for (field, input_value, expected), row in zip(
        cases, collect_sorted_by_offset(parsed_df), strict=True
    ):
        assert (row[field], row["meter_id"], row["feeder_id"]) == (
            expected,
            "m1",
            "f1",
        ), input_value


def test_number_in_string_field_preserves_original_text(frames):
    payload = (
        body(feeder_id='say "1.50" \\ -2.50')
        .replace('"1.0"', "1.10")
        .replace('"2.0"', "2.00")
    )
    validated_df = refinement.validate_readings(frames.bodies([payload]))
    assert rows(
        validated_df,
        "firmware_version",
        "schema_version",
        "feeder_id",
        "validation_reason",
    ) == [("1.10", "2.00", 'say "1.50" \\ -2.50', "UNSUPPORTED_SCHEMA_VERSION")]


@pytest.mark.parametrize(
    "fields", [refinement.ALL_FIELDS, ()], ids=["whole event", "verdict only"]
)
def test_validation_rules_and_boundary_values(frames, fields):
    optional_fields = (
        "schema_version",
        "event_type",
        "interval_minutes",
        "interval_end_utc",
    )
    cases = {
        body(): "",
        body(consumption_kwh=0, power_factor=-1): "",
        body(consumption_kwh=1000, power_factor=1, demand_kw=0): "",
        body(
            **dict.fromkeys(optional_fields), quality_code=None, power_factor=None
        ): "",
        body(tariff_code="?", humidity_pct=120, extra=1, _misfit="x"): "",
        None: BLANK_PAYLOAD_REASON,
        "": BLANK_PAYLOAD_REASON,
        " \t\r\n": BLANK_PAYLOAD_REASON,
        " ": MISSING_FIELD_REASON,
        "{oops": MISSING_FIELD_REASON,
        "{}": MISSING_FIELD_REASON,
        "null": MISSING_FIELD_REASON,
        f"[{body()}]": MISSING_FIELD_REASON,
        body()[:-1]: MISSING_FIELD_REASON,
        body()[:-1] + ', "firmware_version": {"cut":}}': MISSING_FIELD_REASON,
        body()[:-1] + ', "firmware_version": "bad \\q escape"}': MISSING_FIELD_REASON,
        body(consumption_kwh="x"): MISSING_FIELD_REASON,
        body(meter_id=None, Meter_Id="m1"): MISSING_FIELD_REASON,
        body(schema_version="2.0 "): "UNSUPPORTED_SCHEMA_VERSION",
        body(event_type="HEARTBEAT"): "UNSUPPORTED_EVENT_TYPE",
        body(consumption_kwh=1000.01): INVALID_ENERGY_REASON,
        body(consumption_kwh=math.nan): INVALID_ENERGY_REASON,
        body(demand_kw=-0.1): INVALID_ENERGY_REASON,
        body(
            demand_kw=-1, consumption_kwh=None
        ): f"{MISSING_FIELD_REASON}; {INVALID_ENERGY_REASON}",
        body(
            demand_kw=None, consumption_kwh=-1
        ): f"{MISSING_FIELD_REASON}; {INVALID_ENERGY_REASON}",
        body(power_factor=-1.01): "INVALID_POWER_FACTOR",
        body(quality_code="actual"): "INVALID_QUALITY_CODE",
        body(interval_minutes=30, interval_end_utc=at(2)): (
            "INVALID_INTERVAL_MINUTES; INVALID_INTERVAL_BOUNDARY"
        ),
    }
    validated_rows = collect_sorted_by_offset(
        refinement.validate_readings(frames.bodies(cases), fields)
    )
    assert {
        row["raw_value"]: row["validation_reason"] for row in validated_rows
    } == cases


def test_late_arrival_requires_delay_over_48_hours(frames):
    cutoff = at(0) + timedelta(hours=48)
    bronze_df = frames.bronze(
        [
            landed(0, body(), time=cutoff),
            landed(1, body(), time=cutoff + timedelta(microseconds=1)),
            landed(2, body(slot=999), time=cutoff),
            landed(3, body(demand_kw=-1), time=cutoff + MINUTE),
        ]
    )
    validated_rows = collect_sorted_by_offset(
        refinement.reject_late_readings(refinement.validate_readings(bronze_df))
    )
    assert [row["validation_reason"] for row in validated_rows] == [
        "",
        "LATE_ARRIVAL",
        "",
        INVALID_ENERGY_REASON,
    ]


def test_deduplication_keeps_latest_valid_record(frames):
    bronze_df = frames.bronze(
        [
            landed(99, body(event_id="time"), time=NOW - MINUTE),
            landed(1, body(event_id="time")),
            landed(9, body(event_id="offset")),
            landed(10, body(event_id="offset")),
            landed(11, body(event_id="offset", demand_kw=-1)),
            landed(5, body(event_id="partition"), partition="10"),
            landed(5, body(event_id="partition"), partition="9"),
        ]
    )
    deduplicated_df = refinement.dedup_readings(refinement.validate_readings(bronze_df))
    assert rows(deduplicated_df, "event_id", "stream_partition", "stream_offset") == [
        ("offset", "0", "10"),
        ("partition", "9", "5"),
        ("time", "0", "1"),
    ]


def test_deduplication_parses_in_one_step_and_shuffles_once(frames):
    plan = physical_plan(
        refinement.dedup_readings(refinement.validate_readings(frames.bodies([])))
    )
    assert sum("from_json" in node for node in plan.splitlines()) == 1
    assert plan.count("Exchange") == 1
    assert "payload_json" not in plan


def test_usage_aggregates_multiple_events_in_same_interval(frames):
    silver_df = frames.silver(
        [
            make_reading(
                event_id="a", tariff_code="PEAK", outage_minutes=5, voltage_v=None
            ),
            make_reading(
                event_id="b", tariff_code="PEAK", demand_kw=6.0, tamper_flag=None
            ),
            make_reading(
                slot=1, tariff_code="SHOULDER", quality_code=None, outage_minutes=None
            ),
        ]
    )
    intervals_df = usage.interval_usage(silver_df)
    metric_columns = ("reading_count", "consumption_kwh", "demand_kw", "avg_voltage_v")
    assert rows(intervals_df, *metric_columns) == [
        (1, 1.0, 4.0, 230.0),
        (2, 2.0, 6.0, 230.0),
    ]
    (daily_row,) = rows(usage.daily_usage(intervals_df))
    assert daily_row[len(usage.DAILY_KEYS) :] == (3.0, 2.0, 0.0, 6.0, 2, 2, 0, 15)


def test_contract_audit_counts_first_violation_per_field(frames):
    payloads = [
        body(voltage_v=None, extra=1, consumption_kwh=0, humidity_pct=100),
        body(device_id=None, region_code=7, interval_minutes=30, outage_minutes=1.5),
        body(
            event_ts_utc="2025-03-08T00:00:00",
            interval_end_utc=1_741_392_000,
            demand_kw="-1",
        ),
        body(
            event_ts_utc="2025-02-30T00:00:00Z", device_events=["A", None], demand_kw=-1
        ),
        body(
            device_events=[1],
            measurement_events=[None],
            tariff_code="peak",
            humidity_pct=100.5,
        ),
        *[None, " ", "[]", "null", body()[:-9]],
    ]
    findings = rows(audit.contract_audit(frames.bodies(payloads)))
    assert len(findings) == 32
    assert {name: counts for name, *counts in findings if any(counts)} == {
        "(body)": [0, 5, 0],
        "demand_kw": [0, 1, 1],
        "device_events": [0, 2, 0],
        "device_id": [1, 0, 0],
        "event_ts_utc": [0, 2, 0],
        "humidity_pct": [0, 0, 1],
        "interval_end_utc": [0, 1, 0],
        "interval_minutes": [0, 0, 1],
        "measurement_events": [0, 1, 0],
        "outage_minutes": [0, 1, 0],
        "region_code": [0, 1, 0],
        "tariff_code": [0, 0, 1],
    }
