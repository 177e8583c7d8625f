"""Tests for model features, time-based splits, and the training and scoring pipelines."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from tests.builders import NOW, at, make_prediction, make_reading
from tests.compare import assert_results_equal, rows
from wattledger.models import classifiers, clustering
from wattledger.operators import customers, features
from wattledger.streaming import forecasts


def make_history(meter, count, **overrides):
    """Return consecutive readings with consumption of 1, 2, 3, ... kWh."""
    return [
        make_reading(meter, n, consumption_kwh=n + 1.0, **overrides)
        for n in range(count)
    ]


def make_stub_model(expression):
    """Return a stub model that evaluates the given SQL expression as its prediction."""
    statement = f"SELECT *, CAST({expression} AS DOUBLE) AS prediction FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])


def test_training_needs_98_readings_and_scoring_97(frames):
    silver = frames.silver(
        [r for count in (96, 97, 98) for r in make_history(f"m{count}", count)]
    )
    examples = features.training_examples(silver)
    columns = ("meter_id", *features.HISTORY_FEATURES, *features.CALENDAR_FEATURES)
    assert rows(examples, *columns, features.TARGET) == [
        ("m98", 96, 93, 1, 94.5, 0, 1, 1, 98)
    ]
    assert rows(
        features.scoring_rows(features.eligible_readings(silver)), *columns
    ) == [
        ("m97", 96, 93, 1, 94.5, 0, 1, 1),
        ("m98", 97, 94, 2, 95.5, 0, 1, 1),
    ]


def test_old_readings_are_fetched_only_for_meters_that_need_them(frames):
    counts = {"steady": 193, "short": 192, "silent": 96}
    readings = [
        r for meter, count in counts.items() for r in make_history(meter, count)
    ]
    silver = frames.silver([*readings, make_reading("silent", -5_000)])
    history = features.select_scoring_history(silver, since=at(100))
    fetched_counts = dict(rows(history.groupBy("meter_id").count()))
    assert fetched_counts == {"steady": 97, "short": 192, "silent": 97}
    assert_results_equal(
        *(
            features.scoring_rows(features.eligible_readings(df))
            for df in (history, silver)
        )
    )


def test_lag_and_lead_include_incomplete_readings_but_skip_ineligible_ones(frames):
    readings = make_history("m1", 101)
    readings[96]["voltage_v"] = math.nan
    readings[97]["tariff_code"] = None
    readings[98]["quality_code"] = "ESTIMATED"
    examples = features.training_examples(frames.silver(readings))
    assert rows(examples, "event_id", "lag_1_kwh", features.TARGET) == [
        ("m1@99", 98.0, 101.0)
    ]


def test_future_labels_do_not_leak_into_classifier(frames):
    def compute_scores(future_label):
        readings = [
            make_reading(
                slot=n, power_factor=0.8 if n % 4 else 0.95, tamper_flag=bool(n % 4)
            )
            for n in range(40)
        ]
        for reading in readings[31:]:
            reading["tamper_flag"] = future_label
        readings[-1] |= {"power_factor": None, "current_a": math.nan}
        return classifiers.tamper_scores(frames.silver(readings)).drop("tamper_flag")

    assert_results_equal(compute_scores(True), compute_scores(False))


def test_history_without_outages_scores_zero(frames):
    scored = classifiers.outage_scores(frames.silver(make_history("m1", 11)))
    assert rows(scored) == [(f"m1@{slot}", "m1", False, 0.0) for slot in (7, 8, 9)]


def test_load_shapes_require_complete_days_with_nonzero_consumption(frames):
    zero_usage = [r | {"consumption_kwh": 0.0} for r in make_history("idle", 96)]
    ineligible = zero_usage + make_history("short", 92)
    assert clustering.cluster_shapes(
        customers.load_shapes(frames.silver(ineligible))
    ).isEmpty()
    shapes = customers.load_shapes(
        frames.silver(ineligible + make_history("whole", 96))
    )
    assert rows(clustering.cluster_shapes(shapes), "meter_id", "distance") == [
        ("whole", 0.0)
    ]


@pytest.mark.parametrize("scale", [1e-9, 0.1, 1e6])
def test_anomaly_detection_is_scale_invariant(frames, scale):
    def make_scaled_readings(meter, values):
        return [
            make_reading(meter, n, consumption_kwh=kwh * scale)
            for n, kwh in enumerate(values)
        ]

    readings = [
        *make_scaled_readings("varied", [3, 3.000001] * 48 + [3.001]),
        *make_scaled_readings("constant", [3] * 96 + [90]),
        *make_scaled_readings("short", [1, 2] * 47 + [1, 90]),
    ]
    flagged = customers.unusual_intervals(frames.silver(readings))
    assert rows(flagged, "event_id") == [("varied@96",)]
