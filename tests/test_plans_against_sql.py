"""Tests that each plan with an equivalent SQL query returns the same rows as DuckDB."""

import importlib

import pytest

from tests import compare
from wattledger.plans.catalog import all_plans

SQL = {
    name: statement
    for name, plan in all_plans().items()
    if (
        statement := getattr(
            importlib.import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}

ORDERED_PLANS = (
    "usage_trend",
    "segment_breakdown",
    "bronze_categories",
    "dashboard_segments",
    "top_forecasts",
    "recent_predictions",
    "forecast_preview",
)


def assert_plan_matches_sql(runs, name):
    with compare.connect(runs.folder) as conn:
        compare.assert_results_equal(
            runs[name].rows, conn.sql(SQL[name]), ordered=name in ORDERED_PLANS
        )


@pytest.mark.parametrize("name", SQL)
def test_plan_matches_sql_on_sample_snapshot(on_sample, name):
    assert_plan_matches_sql(on_sample, name)


@pytest.mark.parametrize("name", SQL)
def test_plan_matches_sql_on_edge_cases_with_skewed_groups_split(on_odd_rows, name):
    assert_plan_matches_sql(on_odd_rows, name)
