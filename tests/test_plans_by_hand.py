"""Tests that run plans on small synthetic datasets and compare with hand-computed results."""

import math

import pytest

from tests.builders import (
    MINUTE,
    NOW,
    START,
    at,
    body,
    make_offset_commit,
    held,
    landed,
    make_message,
    make_meter_read,
    make_prediction,
    make_reading,
)
from tests.compare import physical_plan, rows
from tests.odd_snapshot import write_tables
from wattledger.operators import audit
from wattledger.plans.catalog import all_plans
from wattledger.sources import tables

SATURDAY, SUNDAY = at(0).date(), at(96).date()
# Reading n has a consumption of n kWh. This yields ten examples: slots 96-102 for training and
# 103-105 for testing.
INCREASING_READINGS = [
    make_reading(slot=slot, consumption_kwh=float(slot)) for slot in range(107)
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a plan on a snapshot of the given tables and collects its rows."""

    def run_plan(name, readings=(), **other_tables):
        snapshot_dir = write_tables(
            tmp_path / name, {"interval_readings": list(readings), **other_tables}
        )
        return rows(all_plans()[name](spark, snapshot_dir))

    return run_plan


def near(value):
    return pytest.approx(value)


def test_outage_episodes_and_reliability_indices(run):
    readings = [
        make_reading("m1", 0, outage_minutes=3),
        make_reading("m1", 95, outage_minutes=15, meter_status="FAULT"),
        make_reading("m1", 96, outage_minutes=5),
        make_reading("m2", 95),
        make_reading("m2", 96, outage_minutes=1),
    ]
    assert run("outage_episodes", readings) == [
        ("t1", at(0), at(1), 1, 0, 3, False),
        ("t1", at(95), at(97), 2, 1, 21, True),
    ]
    assert run("reliability_indices", readings) == [
        ("f1", SATURDAY, 2, 2, 18, 9.0, 1.0, 9.0),
        ("f1", SUNDAY, 2, 1, 6, 3.0, 0.5, 6.0),
    ]


def test_voltage_quality(run):
    voltages = [210.0, 218.5, 241.5, 250.0, None]
    readings = [
        make_reading(slot=slot, voltage_v=value) for slot, value in enumerate(voltages)
    ]
    readings.append(make_reading(slot=9, voltage_v=0.0, outage_minutes=15))
    assert run("voltage_quality", readings) == [
        ("t1", SATURDAY, 4, 210.0, 230.0, 250.0, 1, 1, 0.5)
    ]


def test_device_history(run):
    versions = ["1.0", None, "1.0", "2.0", "1.0"]
    readings = [
        make_reading(slot=slot, firmware_version=value)
        for slot, value in enumerate(versions)
    ]
    assert [row[3:] for row in run("device_history", readings)] == [
        ("1.0", at(0), at(3), "m1@0"),
        ("1.0", at(4), None, "m1@4"),
        ("2.0", at(3), at(4), "m1@3"),
    ]


def test_event_codes_by_firmware(run):
    readings = [
        make_reading("m1", 0, device_events=["A", "A", None], measurement_events=["A"]),
        make_reading("m1", 1, device_events=["A"]),
        make_reading("m2", 0, device_events=["A"]),
        make_reading("m2", 1, device_events=None),
    ]
    assert run("event_codes_by_firmware", readings) == [
        ("1.0", "DEVICE", "A", 3, 2, 750.0),
        ("1.0", "MEASUREMENT", "A", 1, 1, 250.0),
    ]


def test_gap_detection_completeness_and_interpolation(run):
    readings = [
        make_reading("m1", 0),
        make_reading("m1", 3, consumption_kwh=4.0),
        make_reading("m1", 4),
        make_reading("m1", 4.5),
        make_reading("m2", 5, quality_code="SUSPECT"),
    ]
    pending_readings = [
        make_meter_read(1, time=at(2)),
        make_meter_read(2, time=at(2) + MINUTE),
    ]
    assert run("reading_gaps", readings, outbound_readings=pending_readings) == [
        ("m1", at(1), at(2), 2, False, 1),
        ("m1", at(5), at(5), 1, True, 0),
    ]
    assert run("meter_completeness", readings) == [
        ("m1", at(0), at(4), 3, 6, 0.5, 15, 2, False),
        ("m2", at(5), at(5), 1, 1, 1.0, 0, 0, False),
    ]
    assert run("estimate_missing_intervals", readings) == [
        ("m1", at(1), "OFF_PEAK", 2.0, 2),
        ("m1", at(2), "OFF_PEAK", 3.0, 2),
    ]


def test_quarantine_reasons(run):
    reasons = [("A; B; A", "m2"), ("A", "m1"), ("A", None), ("B", "m2")]
    quarantined = [
        held(n, "text", reason, key=key) for n, (reason, key) in enumerate(reasons)
    ]
    assert run("quarantine_reasons", quarantined_readings=quarantined) == [
        (NOW.date(), "A", 3, 2, 2, "m1", 0.75),
        (NOW.date(), "B", 2, 1, 1, "m2", 0.5),
    ]


def test_layer_reconciliation_and_correction_history(run):
    payloads = [
        body(),
        body(consumption_kwh=5),
        "junk",
        body(),
        body(slot=1, consumption_kwh=2),
    ]
    bronze_rows = [
        landed(offset, payload) for offset, payload in enumerate(payloads, start=8)
    ]
    assert run(
        "layer_reconciliation", [make_reading()], bronze_readings=bronze_rows
    ) == [("m1", 5, 1, 2, 1, 1, 3.0)]
    assert run("correction_history", [make_reading()], bronze_readings=bronze_rows) == [
        ("m1@0", 1, "0", "9", NOW, "m1", at(0), 5.0, at(0), 1.0),
        ("m1@0", 2, "0", "11", NOW, "m1", at(0), 1.0, at(0), 5.0),
    ]


def test_ingest_health(run):
    actual = run(
        "ingest_health",
        stream_messages=[make_message(n, "text", time=at(n)) for n in (9, 10, 10, 40)],
        bronze_readings=[landed(1, "junk"), *(landed(n, body()) for n in (2, 3, 4))],
        quarantined_readings=[held(1, "junk"), held(2, body())],
        consumer_checkpoints=[
            make_offset_commit(9),
            make_offset_commit(5, partition="1"),
            make_offset_commit(40, group="other"),
        ],
    )
    assert actual == [
        ("0", 4, 2, 0.5, 9, 40, 2, at(10)),
        ("1", 0, 0, None, 5, None, 0, None),
    ]


def test_encode_features(run):
    tariffs = {96: "B", 97: "A", 105: "unseen"}
    readings = [
        row | {"tariff_code": tariffs.get(slot, "C")}
        for slot, row in enumerate(INCREASING_READINGS)
    ]
    encoded = {event_id: rest for event_id, *rest in run("encode_features", readings)}
    assert encoded["m1@96"] == [
        False,
        2,
        0,
        [95, 92, 0, 93.5, 0, 1, 1, 10, 60, 230, 4, 2, 0],
    ]
    assert [encoded[f"m1@{slot}"][:2] for slot in (97, 102, 103, 105)] == [
        [False, 1],
        [False, 0],
        [True, 0],
        [True, 3],
    ]


def test_evaluate_baselines(run):
    assert run("evaluate_baselines", INCREASING_READINGS) == [
        ("LAST_VALUE", 3, 1.0, 1.0),
        ("PREVIOUS_DAY", 3, 97.0, 97.0),
        ("ROLLING_MEAN", 3, 3.5, 3.5),
        ("TRAINING_MEAN", 3, 5.0, near(math.sqrt(77 / 3))),
    ]


def test_feature_drift(run):
    def compute_psi_term(train_count, test_count):
        train_share = (train_count + 1) / 17
        test_share = (test_count + 1) / 13
        return (test_share - train_share) * math.log(test_share / train_share)

    drift = {
        feature: rest for feature, *rest in run("feature_drift", INCREASING_READINGS)
    }
    assert drift["lag_1_kwh"] == [
        98.0,
        103.0,
        near(
            7 * compute_psi_term(1, 0)
            + 2 * compute_psi_term(0, 0)
            + compute_psi_term(0, 3)
        ),
    ]
    assert drift["voltage_v"] == [
        230.0,
        230.0,
        near(compute_psi_term(7, 3) + 9 * compute_psi_term(0, 0)),
    ]


def test_merge_predictions(run):
    existing_predictions = [
        make_prediction(version, "m1", 107, 0.5) for version in ("", "baseline")
    ]
    assert run(
        "merge_predictions", INCREASING_READINGS, meter_predictions=existing_predictions
    ) == [
        ("", "m1", at(107), 0.5, START),
        ("baseline", "m1", at(107), 106.0, NOW),
    ]


def test_forecast_error_and_model_version_comparison(run):
    readings = [
        make_reading("m1", 0),
        make_reading("m1", 0, event_id="second"),
        make_reading("m2", 0),
    ]
    forecasts = [
        make_prediction("a", "m1", 0, 5.0),
        make_prediction("a", "m2", 0, 0.0),
        make_prediction("a", "m1", 96, 1.0),
        make_prediction("b", "m1", 0, 1.5),
        make_prediction("b", "m1", 96, 1.0),
    ]
    assert run("forecast_error", readings, meter_predictions=forecasts) == [
        ("a", SATURDAY, 2, 2, 2.0, near(math.sqrt(5)), 1.0),
        ("a", SUNDAY, 1, 0, None, None, None),
        ("b", SATURDAY, 1, 1, 0.5, 0.5, -0.5),
        ("b", SUNDAY, 1, 0, None, None, None),
    ]
    comparison = run("compare_model_versions", readings, meter_predictions=forecasts)
    assert comparison == [("a", "b", 1, 1, 3.0, 3.0, 0.5, 0.5)]


def test_forecast_lineage_and_point_in_time_feeder_totals(run):
    readings = [
        make_reading(slot=0),
        make_reading(slot=1, feeder_id="f2", ingested_at=NOW),
    ]
    forecasts = [
        make_prediction("a", "m1", slot, slot + 1.0, time=at(5)) for slot in range(3)
    ]
    assert [
        row[4:]
        for row in run("forecast_lineage", readings, meter_predictions=forecasts)
    ] == [
        (None, None, None, "UNTRACED"),
        ("m1@0", "0", "1", "TRACED"),
        ("m1@1", "0", "1", "RESTATED"),
    ]
    assert run("feeder_forecast", readings, meter_predictions=forecasts) == [
        ("a", None, at(0), 1, 1.0, 4.0),
        ("a", "f1", at(1), 1, 2.0, 8.0),
        ("a", "f2", at(2), 1, 3.0, 12.0),
    ]


@pytest.mark.parametrize("judge", [audit.forecast_lineage])
def test_silver_scan_is_pruned_to_forecast_time_range(frames, lake, judge):
    lake.table(tables.SILVER).append(
        frames.silver([make_reading(slot=0), make_reading(slot=100)])
    )
    forecasts_df = frames.table(
        tables.PREDICTIONS, [make_prediction("a", "m1", 100, 1.0)]
    )
    plan = physical_plan(judge(forecasts_df, lake.read(tables.SILVER)))
    (scan,) = [node for node in plan.splitlines() if "_silver.interval_reading" in node]
    assert ">= 2025-03-09" in scan.split("PartitionFilters")[1]
    assert "GreaterThanOrEqual(interval_start_utc" in scan
    assert "LessThanOrEqual(interval_start_utc" in scan


def test_network_peaks_and_peak_contributors(run):
    readings = [
        make_reading("m1", 0, demand_kw=3.0),
        make_reading("m1", 0, demand_kw=2.0, event_id="counts once"),
        make_reading("m2", 0, demand_kw=1.0, transformer_id=None),
        make_reading("m1", 1, demand_kw=4.0),
        make_reading("m1", 2, demand_kw=1.0),
    ]
    assert run("network_peaks", readings) == [
        ("FEEDER", "f1", at(0), 4.0, 2, 3.0),
        ("TRANSFORMER", "t1", at(1), 4.0, 1, near(8 / 3)),
    ]
    assert run("peak_contributors", readings) == [
        ("f1", 1, at(0), "m1", 3.0, 0.75),
        ("f1", 2, at(0), "m2", 1.0, 0.25),
    ]


def test_segment_load_profiles(run):
    weekend_usage = [("m1", 1, 1.0), ("m1", 97, 2.0), ("m2", 1, 4.0), ("m2", 97, 9.0)]
    readings = [
        make_reading(meter, slot, consumption_kwh=kwh)
        for meter, slot, kwh in weekend_usage
    ]
    readings += [
        make_reading("m1", 193),
        make_reading("m3", 1, quality_code="ESTIMATED"),
    ]
    assert run("segment_load_profiles", readings) == [
        ("RESIDENTIAL", 0, 1, 1, 1, 1.0, 1.0, 4.0),
        ("RESIDENTIAL", 1, 1, 4, 2, 4.0, 3.0, 4.0),
    ]


def test_tariff_usage(run):
    kwh_by_slot = {27: 1.0, 28: 2.0, 67: 4.0, 68: 8.0, 87: 16.0, 88: 17.0}
    readings = [
        make_reading(slot=slot, consumption_kwh=kwh)
        for slot, kwh in kwh_by_slot.items()
    ]
    assert run("tariff_usage", readings) == [("site-m1", 6, 24.0, 6.0, 18.0, 0.5, 4)]


def test_revenue_assurance_signals(run):
    readings = [
        make_reading("m1", 0, tamper_flag=True, quality_code="SUSPECT"),
        make_reading("m1", 96, device_events=["TAMPER_ALERT"], consumption_kwh=2.0),
        make_reading("m1", 97, consumption_kwh=7.0),
        make_reading("m2", 0, quality_code="SUSPECT"),
        make_reading("m3", 0, tamper_flag=None),
    ]
    assert run("revenue_assurance_signals", readings) == [
        ("m1", 3, 2, 1, 2, at(0), at(96), 1.5, 7.0),
        ("m2", 1, 0, 1, 0, None, None, None, 1.0),
    ]
