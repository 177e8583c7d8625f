"""Aggregate meter load and forecasts to the feeder and transformer levels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    unix_micros,
    when,
)

from wattledger.event import INTERVALS_PER_HOUR
from wattledger.functions import metering, utc
from wattledger.functions.decimals import exact_sum
from wattledger.operators import joins, usage
from wattledger.operators.ordered import OrderedGroups, top_per_group
from wattledger.scratch import checkpoint

ASSET_COLUMNS = {"FEEDER": "feeder_id", "TRANSFORMER": "transformer_id"}
_ASSET_INTERVAL_KEYS = ("level", "asset_id", "interval_start_utc")


def _explode_by_asset(df: DataFrame, levels: Sequence[str], *columns: str) -> DataFrame:
    """Explode each row into one row per level in `levels`, dropping null asset IDs."""
    assets = [
        struct(lit(level).alias("level"), col(ASSET_COLUMNS[level]).alias("asset_id"))
        for level in levels
    ]
    exploded = df.select(inline(array(*assets)), "interval_start_utc", *columns)
    return exploded.filter(col("asset_id").isNotNull())


def _asset_peaks(readings: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return each asset's peak load interval (earliest on ties), with `peak_kw` and `mean_kw`."""
    # Pre-aggregate the meters once for all levels so there are fewer rows to explode.
    branch_loads = (
        usage.interval_usage(readings)
        .groupBy(*[ASSET_COLUMNS[level] for level in levels], "interval_start_utc")
        .agg(exact_sum(col("demand_kw")).alias("kw"))
    )
    loads = _explode_by_asset(branch_loads, levels, "kw")
    if len(levels) > 1:
        loads = loads.groupBy(*_ASSET_INTERVAL_KEYS).agg(
            exact_sum(col("kw")).alias("kw")
        )
    peak_sort_key = struct("kw", -unix_micros("interval_start_utc"))
    return checkpoint(
        loads.groupBy("level", "asset_id").agg(
            max_by("interval_start_utc", peak_sort_key).alias("interval_start_utc"),
            F.max("kw").alias("peak_kw"),
            avg("kw").alias("mean_kw"),
        )
    )


def network_peaks(readings: DataFrame) -> DataFrame:
    """Return the peak interval, load and meter count for each feeder and transformer.

    Load is the total demand of the asset's `interval_usage` rows. Meters are counted in a second
    pass over the peak intervals only, which avoids a distinct count for every interval.
    """
    levels = list(ASSET_COLUMNS)
    peaks = _asset_peaks(readings, levels)
    meter_counts = (
        joins.look_up(
            _explode_by_asset(readings, levels, "meter_id"), peaks, _ASSET_INTERVAL_KEYS
        )
        .groupBy("level", "asset_id")
        .agg(count_distinct("meter_id").alias("meters"))
    )
    return peaks.join(meter_counts, ["level", "asset_id"]).select(
        "level",
        "asset_id",
        col("interval_start_utc").alias("peak_interval"),
        "peak_kw",
        "meters",
        "mean_kw",
    )


def peak_contributors(readings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` meters by demand at each feeder's peak, with their share of the load."""
    peaks = _asset_peaks(readings, ["FEEDER"]).withColumnRenamed(
        "asset_id", "feeder_id"
    )
    peak_keys = ["feeder_id", "interval_start_utc"]
    meter_demand = (
        usage.interval_usage(joins.look_up(readings, peaks, peak_keys))
        .groupBy(*peak_keys, "meter_id")
        .agg(exact_sum(col("demand_kw")).alias("demand_kw"))
    )
    order_by = [desc("demand_kw"), asc("meter_id")]
    return (
        top_per_group(meter_demand, peak_keys, order_by, top_n, "contributor_rank")
        .join(peaks, peak_keys)
        .select(
            "feeder_id",
            "contributor_rank",
            col("interval_start_utc").alias("peak_interval"),
            "meter_id",
            "demand_kw",
            try_divide("demand_kw", "peak_kw").alias("share"),
        )
    )


def feeder_load(readings: DataFrame) -> DataFrame:
    """Aggregate energy, demand and flag counts per feeder and 15-minute slot. All are additive."""
    slot_start = utc.floor_to_interval("interval_start_utc").alias("slot_start")
    return readings.groupBy("feeder_id", slot_start).agg(
        count("*").alias("readings"),
        F.sum("consumption_kwh").alias("total_kwh"),
        F.sum("demand_kw").alias("total_demand_kw"),
        count_if("tamper_flag").alias("tamper_readings"),
        count_if(metering.is_outage()).alias("outage_readings"),
    )


def feeder_forecast(predictions: DataFrame, readings: DataFrame) -> DataFrame:
    """Sum meter forecasts by the feeder each meter last reported before the forecast interval.

    This is a sort-based as-of join: readings and forecasts share one timeline per meter, and the
    latest feeder assignment is forward-filled, so each forecast matches at most one reading.
    """
    feeder_assignments = readings.filter(col("feeder_id").isNotNull()).select(
        "meter_id", "interval_start_utc", "event_id", "feeder_id"
    )
    forecasts = predictions.select(
        "meter_id", "interval_start_utc", "model_version", "prediction_kwh"
    )
    timeline = joins.union_all(feeder_assignments, forecasts)
    # Forecasts have a null event_id, so they sort before readings in the same interval.
    order_by = ["interval_start_utc", "event_id", "model_version"]
    assignment = when(
        col("event_id").isNotNull(),
        struct("interval_start_utc", "event_id", "feeder_id"),
    )
    return (
        OrderedGroups.measure(timeline, ["meter_id"], order_by)
        .with_running_max(timeline, "wiring", assignment)
        .filter(col("event_id").isNull())
        .groupBy("model_version", "wiring.feeder_id", "interval_start_utc")
        .agg(count("*").alias("meters"), F.sum("prediction_kwh").alias("forecast_kwh"))
        .withColumn("forecast_kw", col("forecast_kwh") * INTERVALS_PER_HOUR)
    )
