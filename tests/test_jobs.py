"""Tests for ingestion, refinement and scheduled jobs, including reruns and failure recovery."""

import itertools

import pytest

from tests.builders import (
    MINUTE,
    NOW,
    at,
    body,
    make_offset_commit,
    held,
    landed,
    make_message,
    make_meter_read,
    make_reading,
)
from tests.compare import assert_results_equal, rows
from wattledger.jobs import refine
from wattledger.operators import usage
from wattledger.sources import tables
from wattledger.sources.table import Table


def inject_write_failure(monkeypatch, spec):
    """Make the next write to the given table fail, simulating a killed job."""

    def wrap_write(original_write):
        def fail_or_write(table, *args):
            if table.spec == spec:
                monkeypatch.undo()
                raise InterruptedError
            return original_write(table, *args)

        return fail_or_write

    for method_name in ("_insert", "_note"):
        monkeypatch.setattr(Table, method_name, wrap_write(getattr(Table, method_name)))


def read_offsets(lake, spec, column):
    return sorted(int(offset) for (offset,) in rows(lake.read(spec), column))


@pytest.fixture
def used_lake(frames, lake):
    """Populate the lake with readings on three days and a bronze correction that empties day one."""
    existing = [
        make_reading(slot=-1, device_events=["A"]),
        make_reading(slot=5),
        make_reading("m2", 96),
    ]
    lake.table(tables.SILVER).append(frames.silver(existing))
    refine.rebuild_summaries(lake, at(100))
    correction = body(slot=0, event_id="m1@-1", consumption_kwh=7, device_events=["B"])
    lake.table(tables.BRONZE).append(frames.bodies([correction, "not an event"]))
    return lake


def test_new_intervals_update_daily_usage_incrementally(frames, lake):
    refine.upsert_silver_and_gold(
        lake, frames.silver([make_reading(), make_reading("m2")]), NOW
    )
    # Deliberately corrupt the stored intervals so that re-aggregating them would change the totals.
    intervals = lake.table(tables.INTERVAL_USAGE)
    intervals.replace(intervals.read().replace(1.0, 1_000.0, "consumption_kwh"))

    new_readings = [
        make_reading(slot=1, consumption_kwh=2.0, demand_kw=8.0, tariff_code="PEAK"),
        make_reading("m3"),
    ]
    refine.upsert_silver_and_gold(lake, frames.silver(new_readings), NOW)
    columns = (
        "service_point_id",
        "total_kwh",
        "peak_kwh",
        "max_demand_kw",
        "interval_count",
    )
    assert rows(lake.read(tables.DAILY_USAGE), *columns) == [
        ("site-m1", 3.0, 2.0, 8.0, 2),
        ("site-m2", 1.0, 0.0, 4.0, 1),
        ("site-m3", 1.0, 0.0, 4.0, 1),
    ]


@pytest.mark.parametrize(
    "spec", [tables.SILVER, tables.DAILY_USAGE], ids=lambda spec: spec.name
)
def test_retry_after_write_failure_counts_intervals_exactly_once(
    frames, lake, monkeypatch, spec
):
    first, second = (
        frames.silver([make_reading(slot=slot, feeder_id=None)]) for slot in (0, 1)
    )
    refine.upsert_silver_and_gold(lake, first, NOW)
    inject_write_failure(monkeypatch, spec)
    with pytest.raises(InterruptedError):
        refine.upsert_silver_and_gold(lake, second, NOW)
    refine.upsert_silver_and_gold(lake, second, NOW)
    assert rows(lake.read(tables.DAILY_USAGE), "total_kwh", "interval_count") == [
        (2.0, 2)
    ]


def test_interval_start_in_epoch_milliseconds_can_be_stored_and_corrected(frames, lake):
    millis_body = body(
        interval_start_utc=int(at(0).timestamp()) * 1_000, interval_end_utc=None
    )
    for offset, text in enumerate([millis_body, body()]):
        refine.refine_increment(lake, frames.bronze([landed(offset, text)]), NOW)
        assert lake.read(tables.DAILY_USAGE).count() == 1
    assert lake.table(tables.SILVER).partitions() == {"2025-03-08"}


def test_replay_does_not_overwrite_newer_correction(frames, lake):
    existing = [make_reading(slot=0), make_reading(slot=1, ingested_at=NOW + MINUTE)]
    lake.table(tables.SILVER).append(frames.silver(existing))
    late_rows = [
        held(slot + 10, body(slot=slot, consumption_kwh=5)) for slot in range(3)
    ]
    other_rows = [
        held(13, body(demand_kw=-1)),
        held(14, body(slot=9), reason="BODY_TOO_SHORT"),
    ]
    lake.table(tables.QUARANTINE).append(
        frames.table(tables.QUARANTINE, late_rows + other_rows)
    )

    def replay(**options):
        outcomes = rows(
            refine.replay_quarantine(lake, **options), "stream_offset", "outcome"
        )
        return [outcome for _, outcome in outcomes]

    assert replay(restate_gold_at=NOW) == [
        "REPLACED",
        "SUPERSEDED",
        "INSERTED",
        "STILL_INVALID",
    ]
    assert rows(lake.read(tables.DAILY_USAGE), "total_kwh") == [(11.0,)]
    reasons = ["LATE_ARRIVAL", "BODY_TOO_SHORT"]
    assert replay(reasons=reasons) == [*["SUPERSEDED"] * 3, "STILL_INVALID", "INSERTED"]
    silver_rows = rows(lake.read(tables.SILVER), "event_id", "consumption_kwh")
    assert silver_rows == [("m1@0", 5.0), ("m1@1", 1.0), ("m1@2", 5.0), ("m1@9", 1.0)]
    assert lake.read(tables.QUARANTINE).count() == 5


def test_gold_aggregates_only_readings_that_share_an_interval(frames, lake):
    null_fields = dict.fromkeys(
        ["voltage_v", "tamper_flag", "quality_code", "outage_minutes"]
    )
    fault_fields = {"tamper_flag": True, "quality_code": "SUSPECT", "outage_minutes": 5}
    unique_key_rows = [
        make_reading("m1", 0, **null_fields),
        make_reading("m1", 1, **fault_fields),
        make_reading("m1", 2),
    ]
    duplicate_key_rows = [
        make_reading("m2", 0, feeder_id=None),
        make_reading("m2", 0, feeder_id=None, **fault_fields),
    ]
    lake.table(tables.SILVER).append(
        frames.silver(unique_key_rows + duplicate_key_rows)
    )
    silver = lake.read(tables.SILVER)
    gold = lake.table(tables.INTERVAL_USAGE)
    refine.refresh_gold(lake, silver, NOW)

    assert_results_equal(gold.read().drop("refreshed_at"), usage.interval_usage(silver))
    counts_by_file = (
        gold.read().selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    assert rows(counts_by_file, "count") == [(1,), (3,)]
