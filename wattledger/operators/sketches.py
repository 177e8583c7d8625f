"""Approximate aggregations using fixed-size, mergeable sketches, for low-latency dashboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_micros,
    xxhash64,
)

from wattledger.event import INTERVAL_MINUTES
from wattledger.functions import utc

FRESHNESS_GOAL_SECONDS = 900

# 2^14 HLL registers give a standard error of 0.8%; the quantile sketch has a rank error of 0.1%.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1_000
_PERCENTILES = (50, 95, 99)

# The name of each grouping set of date and region, indexed by its grouping id.
_GRAINS = ["DATE_REGION", "DATE", "REGION", "ALL"]


def _percentiles(value_col: str, unit: str) -> list[Column]:
    fractions = [percentile / 100 for percentile in _PERCENTILES]
    quantiles = percentile_approx(value_col, fractions, _QUANTILE_ACCURACY)
    return [
        quantiles[i].alias(f"p{percentile}_{unit}")
        for i, percentile in enumerate(_PERCENTILES)
    ]


def approx_active_meters(readings: DataFrame) -> DataFrame:
    """Estimate active meters by day and region. Totals merge HLL sketches instead of rescanning rows."""
    base_sketches = readings.groupBy("reading_date", "region_code").agg(
        count("*").alias("readings"),
        hll_sketch_agg(xxhash64("meter_id"), _DISTINCT_SKETCH_BITS).alias("meters"),
    )
    return (
        base_sketches.cube("reading_date", "region_code")
        .agg(
            lit(_GRAINS)[grouping_id()].alias("grain"),
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("meters")).alias("active_meters"),
        )
        .select("grain", "reading_date", "region_code", "readings", "active_meters")
    )


def approx_feeder_demand_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the maximum of meter demand for each feeder."""
    return (
        readings.filter(col("feeder_id").isNotNull())
        .groupBy("feeder_id")
        .agg(
            count("*").alias("readings"),
            *_percentiles("demand_kw", "kw"),
            F.max("demand_kw").alias("max_demand_kw"),
        )
    )


def approx_ingest_latency(readings: DataFrame) -> DataFrame:
    """Summarize latency from interval end to ingestion, in whole seconds, by day and region."""
    interval_end = utc.add_minutes("interval_start_utc", INTERVAL_MINUTES)
    latency = floor(
        (unix_micros("ingested_at") - unix_micros(interval_end)) / 1_000_000
    )
    return (
        readings.withColumn("delay", latency)
        .groupBy("reading_date", "region_code")
        .agg(
            count("*").alias("readings"),
            count_if(col("delay") <= FRESHNESS_GOAL_SECONDS).alias("on_time_readings"),
            *_percentiles("delay", "seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )
