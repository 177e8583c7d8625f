"""Customer consumption analytics: load profiles, tariff usage, and theft and fault indicators."""

import math
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from wattledger.event import TARIFF_CODES
from wattledger.functions import metering, utc
from wattledger.operators import joins
from wattledger.operators.features import READING_KEYS
from wattledger.operators.ordered import OrderedGroups
from wattledger.operators.quantiles import exact_median
from wattledger.operators.usage import sum_kwh_where

HOURS_PER_DAY = 24

# Factors of 96, the number of intervals in a day.
_DAY_FACTORS = (4, 4, 6)


def segment_load_profiles(readings: DataFrame) -> DataFrame:
    """Compute weekday and weekend load profiles per customer segment, in 15-minute slots."""
    keys = ["customer_segment", "is_weekend", "slot_of_day"]
    eligible = readings.filter(metering.is_eligible()).withColumns(
        {
            "is_weekend": utc.is_weekend("interval_start_utc"),
            "slot_of_day": utc.slot_of_day("interval_start_utc"),
        }
    )
    stats = eligible.groupBy(*keys).agg(
        count("*").alias("readings"),
        count_distinct("meter_id").alias("meters"),
        avg("consumption_kwh").alias("mean_kwh"),
        F.max("demand_kw").alias("max_demand_kw"),
    )
    medians = exact_median(eligible, keys, "consumption_kwh")
    return joins.join_null_safe(stats, medians, keys, "inner").select(
        *keys,
        "readings",
        "meters",
        "mean_kwh",
        col("median").alias("median_kwh"),
        "max_demand_kw",
    )


def tariff_usage(readings: DataFrame) -> DataFrame:
    """Sum each service point's energy by time-of-use band, and count `tariff_code` mismatches."""
    band = col("band")
    off_peak, shoulder, peak = (sum_kwh_where(band == code) for code in TARIFF_CODES)
    return (
        readings.filter(col("service_point_id").isNotNull())
        .withColumn("band", metering.tariff_band("interval_start_utc"))
        .groupBy("service_point_id")
        .agg(
            count("*").alias("readings"),
            peak.alias("peak_kwh"),
            shoulder.alias("shoulder_kwh"),
            off_peak.alias("off_peak_kwh"),
            try_divide(peak, peak + shoulder + off_peak).alias("peak_share"),
            count_if(~band.eqNullSafe(col("tariff_code"))).alias(
                "mislabelled_readings"
            ),
        )
    )


def load_shapes(readings: DataFrame) -> DataFrame:
    """Compute each meter's load `shape`: the share of average daily energy in each UTC hour.

    Meters with a missing hour, or without a finite, positive daily total, are excluded.
    """
    hourly = readings.groupBy(
        "meter_id", utc.hour_of("interval_start_utc").alias("hour")
    ).agg(avg("consumption_kwh").alias("kwh"))
    total = col("total")
    return (
        hourly.groupBy("meter_id")
        .agg(
            sort_array(collect_list(struct("hour", "kwh"))).alias("day"),
            F.sum("kwh").alias("total"),
        )
        .filter((size("day") == HOURS_PER_DAY) & (total > 0) & (total < float("inf")))
        .select(
            "meter_id", transform("day", lambda hour: hour.kwh / total).alias("shape")
        )
    )


def revenue_assurance_signals(readings: DataFrame) -> DataFrame:
    """Summarize meters with tamper signals or suspect readings.

    Mean consumption is reported separately for readings with and without a tamper signal.
    """
    is_flagged = col("tamper_flag").eqNullSafe(True)
    is_tamper = col("is_tamper")
    kwh = col("consumption_kwh")
    tamper_start = when(is_tamper, col("interval_start_utc"))
    return (
        readings.withColumn(
            "is_tamper", is_flagged | metering.has_device_event(metering.TAMPER_ALERT)
        )
        .groupBy("meter_id")
        .agg(
            count("*").alias("readings"),
            count_if(is_tamper).alias("tamper_readings"),
            count_if(metering.is_suspect()).alias("suspect_readings"),
            count_distinct(utc.date_of(tamper_start)).alias("tamper_days"),
            F.min(tamper_start).alias("first_tamper_at"),
            F.max(tamper_start).alias("last_tamper_at"),
            avg(when(is_tamper, kwh)).alias("tamper_mean_kwh"),
            avg(when(~is_tamper, kwh)).alias("other_mean_kwh"),
        )
        .filter((col("tamper_readings") > 0) | (col("suspect_readings") > 0))
    )


def _with_rolling_day_stats(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `mean_kwh` and `stddev_kwh` over the 96 preceding rows, or null if there are fewer.

    Spark recomputes a sliding window frame for every row. Merging moments hierarchically (4 rows,
    then 4 such blocks, then 6 of those) reads a quarter as many values and is as numerically
    stable as the two-pass algorithm.
    """
    previous_kwh = lag("consumption_kwh").over(window)
    rows = rows.withColumns({"mean_kwh": previous_kwh, "_variance": lit(0.0)})
    mean, block_size = col("mean_kwh"), 1
    for num_blocks in _DAY_FACTORS:
        lags = range(block_size, num_blocks * block_size, block_size)
        # Offsets from the current row's mean are exactly 0 when all values are equal.
        offsets = {f"_offset_{n}": lag(mean, n).over(window) - mean for n in lags}
        variance_sum = sum(
            (lag("_variance", n).over(window) for n in lags), col("_variance")
        )
        shift = col("_shift")
        deviations = [shift, *[col(name) - shift for name in offsets]]
        second_moment_sum = sum(
            (deviation * deviation for deviation in deviations), col("_variance")
        )
        rows = (
            rows.withColumns(offsets | {"_variance": variance_sum})
            .withColumn("_shift", reduce(add, map(col, offsets)) / num_blocks)
            .withColumns(
                {"mean_kwh": mean + shift, "_variance": second_moment_sum / num_blocks}
            )
            .drop("_shift", *offsets)
        )
        block_size *= num_blocks
    stddev = sqrt(col("_variance") * block_size / (block_size - 1))
    return rows.withColumn("stddev_kwh", stddev).drop("_variance")


def unusual_intervals(readings: DataFrame, z_threshold: float = 4.0) -> DataFrame:
    """Return eligible readings whose absolute z-score exceeds `z_threshold`.

    The baseline is the meter's 96 preceding eligible readings (one day). A reading with a shorter
    or constant history has no score and is not flagged.
    """
    eligible = readings.filter(metering.is_eligible()).select(
        *READING_KEYS, "consumption_kwh"
    )
    by_meter = OrderedGroups.measure(
        readings, ["meter_id"], ["interval_start_utc", "event_id"]
    )
    z_score = try_divide(col("consumption_kwh") - col("mean_kwh"), col("stddev_kwh"))
    return (
        by_meter.with_neighbours(
            eligible, _with_rolling_day_stats, before=math.prod(_DAY_FACTORS)
        )
        .withColumn("z_score", z_score)
        .filter(F.abs("z_score") > z_threshold)
    )
