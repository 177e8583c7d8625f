"""Plans for KPIs and dashboard queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs import reporting
from wattledger.operators import dashboards, kpis, usage
from wattledger.plans.sandbox import DEFAULT_RUN_TIME, sandbox
from wattledger.scratch import checkpoint
from wattledger.sources import tables
from wattledger.sources.lakehouse import Lakehouse
from wattledger.sources.snapshot import Snapshot

_LAYERS = (tables.BRONZE, tables.SILVER, tables.PREDICTIONS)


def _latest_usage(snapshot: Snapshot) -> DataFrame:
    """Derive Gold usage for the latest interval from Silver.

    Snapshots contain no Gold tables, and reports only need the latest interval.
    """
    return usage.interval_usage(kpis.at_latest_interval(snapshot.read(tables.SILVER)))


def _reporting_sandbox(snapshot: Snapshot) -> Lakehouse:
    gold_tables = {tables.INTERVAL_USAGE: checkpoint(_latest_usage(snapshot))}
    return sandbox(snapshot, mount=_LAYERS, derived=gold_tables)


def bronze_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return Bronze event, meter and partition counts and the latest ingestion time."""
    return kpis.bronze_kpis(Snapshot(spark, folder).read(tables.BRONZE))


def silver_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return coverage, electrical and quality metrics for all Silver readings."""
    return kpis.silver_kpis(Snapshot(spark, folder).read(tables.SILVER))


def gold_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return energy and network coverage metrics for the latest interval."""
    return kpis.gold_kpis(_latest_usage(Snapshot(spark, folder)))


def forecast_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, value range and time range of the stored forecasts."""
    return kpis.forecast_kpis(Snapshot(spark, folder).read(tables.PREDICTIONS))


def refresh_layer_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and return the layer KPI table."""
    lake = _reporting_sandbox(Snapshot(spark, folder))
    reporting.refresh_layer_kpis(lake)
    return lake.read(tables.LAYER_KPIS)


def refresh_dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the four dashboard tables and return the summary metrics."""
    lake = _reporting_sandbox(Snapshot(spark, folder))
    reporting.refresh_dashboard_tables(lake)
    return lake.read(tables.DASHBOARD_METRICS)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts per layer and fleet metrics for the latest interval."""
    bronze_df, silver_df, predictions_df = map(Snapshot(spark, folder).read, _LAYERS)
    return dashboards.latest_snapshot(
        dashboards.layer_counts(bronze_df, silver_df, predictions_df), silver_df
    )


def usage_trend(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return total consumption and maximum demand per interval over the last 24 hours."""
    return dashboards.usage_trend(Snapshot(spark, folder).read(tables.SILVER), run_at)


def segment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the latest interval's readings by customer segment."""
    return dashboards.segment_breakdown(Snapshot(spark, folder).read(tables.SILVER))


def bronze_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Count Bronze events and meters by meter type and customer segment."""
    return dashboards.bronze_categories(Snapshot(spark, folder).read(tables.BRONZE))


def dashboard_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customer segments by energy consumption in the latest interval."""
    return dashboards.dashboard_segments(_latest_usage(Snapshot(spark, folder)))


def top_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 largest forecasts with their rank."""
    return dashboards.top_forecasts(Snapshot(spark, folder).read(tables.PREDICTIONS))


def recent_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 25 most recently scored forecasts."""
    return dashboards.recent_predictions(
        Snapshot(spark, folder).read(tables.PREDICTIONS)
    )


def forecast_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic preview of 100 forecasts."""
    return dashboards.forecast_preview(Snapshot(spark, folder).read(tables.PREDICTIONS))
