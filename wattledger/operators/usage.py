"""Gold aggregations: usage per meter and interval, and per service point and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from wattledger.event import INTERVAL_MINUTES
from wattledger.functions import metering, utc
from wattledger.operators import joins, runs

SITE_KEYS = ("service_point_id", "region_code", "feeder_id", "transformer_id")
DAILY_KEYS = ("reading_date", *SITE_KEYS)
_METER_KEYS = ("meter_id", *SITE_KEYS, "customer_segment", "tariff_code")

# Event fields required by the usage aggregations.
USAGE_FIELDS = (
    *_METER_KEYS,
    "interval_start_utc",
    "consumption_kwh",
    "demand_kw",
    "voltage_v",
    "power_factor",
    "quality_code",
    "outage_minutes",
    "tamper_flag",
)


def sum_kwh_where(condition: Column) -> Column:
    """Sum consumption over the rows matching `condition`, returning 0 if none match."""
    return coalesce(F.sum(when(condition, col("consumption_kwh"))), lit(0.0))


def readings_during(
    readings: DataFrame, reference: DataFrame, lookback_minutes: int = 0
) -> DataFrame:
    """Filter readings to the range of interval start times in `reference`.

    The lower bound is moved back by `lookback_minutes`. The bounds are collected first and applied
    as literals to enable date partition and Parquet row group pruning.
    """
    micros = unix_micros("interval_start_utc")
    bounds = reference.agg(F.min(micros), F.max(micros)).first()
    start, end = (timestamp_micros(lit(bound).cast("bigint")) for bound in bounds)
    start = utc.add_minutes(start, -lookback_minutes)
    in_date_range = col("reading_date").between(utc.date_of(start), utc.date_of(end))
    return readings.filter(
        in_date_range & col("interval_start_utc").between(start, end)
    )


def _usage_aggregates() -> list[Column]:
    return [
        F.sum("consumption_kwh").alias("consumption_kwh"),
        F.max("demand_kw").alias("demand_kw"),
        avg("voltage_v").alias("avg_voltage_v"),
        avg("power_factor").alias("avg_power_factor"),
        count("*").alias("reading_count"),
        count_if(metering.is_actual()).alias("actual_reading_count"),
        count_if(metering.is_suspect()).alias("suspect_reading_count"),
        count_if("tamper_flag").alias("tamper_reading_count"),
        count_if(metering.is_outage()).alias("outage_reading_count"),
    ]


def _single_reading_metrics() -> list[Column]:
    """Return single-row equivalents of `_usage_aggregates`, normalizing -0.0 as a sum does."""

    def indicator(condition: Column) -> Column:
        return when(condition, 1).otherwise(0).cast("bigint")

    return [
        (col("consumption_kwh") + 0.0).alias("consumption_kwh"),
        col("demand_kw"),
        (col("voltage_v") + 0.0).alias("avg_voltage_v"),
        (col("power_factor") + 0.0).alias("avg_power_factor"),
        indicator(lit(True)).alias("reading_count"),
        indicator(metering.is_actual()).alias("actual_reading_count"),
        indicator(metering.is_suspect()).alias("suspect_reading_count"),
        indicator(col("tamper_flag")).alias("tamper_reading_count"),
        indicator(metering.is_outage()).alias("outage_reading_count"),
    ]


def _aggregate_daily(
    partial_aggregates: DataFrame, interval_count: Column
) -> DataFrame:
    tariff = col("tariff_code")
    return partial_aggregates.groupBy(*DAILY_KEYS).agg(
        F.sum("consumption_kwh").alias("total_kwh"),
        sum_kwh_where(tariff == "PEAK").alias("peak_kwh"),
        sum_kwh_where(tariff == "OFF_PEAK").alias("off_peak_kwh"),
        F.max("demand_kw").alias("max_demand_kw"),
        F.sum(interval_count).alias("interval_count"),
        F.sum("actual_reading_count").alias("actual_interval_count"),
        F.sum("tamper_reading_count").alias("tamper_interval_count"),
        (F.sum("outage_reading_count") * INTERVAL_MINUTES).alias("outage_minutes"),
    )


def interval_usage(readings: DataFrame, in_place: bool = False) -> DataFrame:
    """Aggregate usage per meter and interval, with network attributes and data quality counts.

    Multiple events for the same meter and interval are all included, as shown by `reading_count`.

    `in_place` returns the same rows and suits stored readings, which are cheap to rescan. It
    shuffles a hash of each reading's meter and interval to find duplicate keys, then aggregates
    only those readings. The rest are not shuffled, which preserves any clustering by date.
    """
    keys = ["reading_date", "interval_start_utc", *_METER_KEYS]
    if not in_place:
        return readings.groupBy(*keys).agg(*_usage_aggregates())
    hashed = readings.withColumn(
        "_interval", xxhash64("meter_id", "interval_start_utc")
    )
    duplicate_keys = hashed.groupBy("_interval").count().filter(col("count") > 1)
    possible_duplicates, unique_readings = joins.bloom_split(
        hashed, duplicate_keys, ["_interval"]
    )
    grouped = interval_usage(possible_duplicates).hint("rebalance", "reading_date")
    return unique_readings.select(*keys, *_single_reading_metrics()).unionByName(
        grouped
    )


def daily_usage(intervals: DataFrame) -> DataFrame:
    """Aggregate `interval_usage` rows by service point and UTC day.

    `peak_kwh` is the energy labelled with the peak tariff, not a maximum. An interval with any
    outage counts as a full interval of outage, so `outage_minutes` is a multiple of 15.
    """
    return _aggregate_daily(intervals, lit(1))


def combine_daily_usage(*partial_aggregates: DataFrame) -> DataFrame:
    """Merge `daily_usage` results computed from disjoint sets of intervals."""
    combined = joins.union_all(*partial_aggregates)
    aggregates = [
        (F.max(name) if name == "max_demand_kw" else F.sum(name)).alias(name)
        for name in combined.columns
        if name not in DAILY_KEYS
    ]
    return combined.groupBy(*DAILY_KEYS).agg(*aggregates)


def daily_usage_from_readings(readings: DataFrame) -> DataFrame:
    """Compute `daily_usage` directly from readings, without building the interval rows.

    Distinct intervals are counted with bitmaps, so the first aggregation greatly reduces the data
    instead of shuffling every reading twice. Unaligned interval starts get separate bitmap words.
    """
    start_col = "interval_start_utc"
    offset_micros = unix_micros(start_col) - unix_micros(
        utc.floor_to_interval(start_col)
    )
    keys = [
        "reading_date",
        runs.word_start(),
        offset_micros.alias("off_grid"),
        *_METER_KEYS,
    ]
    partials = readings.groupBy(*keys).agg(
        *_usage_aggregates(), runs.slot_bitmap().alias("bits")
    )
    return _aggregate_daily(partials, bit_count("bits"))


def affected_daily_groups(silver: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct daily keys of incoming readings and the stored readings they replace."""
    replaced = joins.look_up(silver, incoming, ["event_id"])
    return incoming.select(*DAILY_KEYS).union(replaced.select(*DAILY_KEYS)).distinct()


def with_daily_metrics(groups: DataFrame, daily: DataFrame, prefix: str) -> DataFrame:
    """Add each group's total energy and interval count from `daily`, or null if unmatched."""
    metrics = [
        col(name).alias(f"{prefix}_{name}") for name in ("total_kwh", "interval_count")
    ]
    return joins.join_null_safe(
        groups, daily.select(*DAILY_KEYS, *metrics), DAILY_KEYS, "left"
    )


def classify_restatements(daily_metrics: DataFrame) -> DataFrame:
    """Classify groups as added, removed or restated from their `old` and `new` daily metrics."""
    change_kind = (
        when(col("old_interval_count").isNull(), "ADDED")
        .when(col("new_interval_count").isNull(), "REMOVED")
        .otherwise("RESTATED")
    )
    return daily_metrics.select(
        *DAILY_KEYS,
        change_kind.alias("change_kind"),
        "old_total_kwh",
        "new_total_kwh",
        "old_interval_count",
        "new_interval_count",
    )
