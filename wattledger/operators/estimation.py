"""Estimate missing readings by linear interpolation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, explode, lead, lit, sequence, when

from wattledger.event import INTERVALS_PER_HOUR
from wattledger.functions import metering, utc

# Beyond about two hours, linear interpolation is a poor approximation of the load curve.
MAX_INTERPOLATED_GAP = 2 * INTERVALS_PER_HOUR


def estimate_missing_intervals(
    readings: DataFrame, max_gap_slots: int = MAX_INTERPOLATED_GAP
) -> DataFrame:
    """Linearly interpolate consumption for each missing slot in gaps of up to `max_gap_slots`.

    Both ends of a gap must have an actual reading, so that no estimate is derived from another.
    Longer and open-ended gaps need a backfill and are listed by `reading_gaps`.
    """
    actual_kwh = avg(when(metering.is_actual(), col("consumption_kwh")))
    slots = readings.groupBy(
        "meter_id", utc.interval_index("interval_start_utc").alias("slot")
    ).agg(actual_kwh.alias("kwh"))
    # Each meter now has one row per slot, so the time range bounds the window partition size.
    window = Window.partitionBy("meter_id").orderBy("slot")
    gap_columns = {
        "gap_slots": lead("slot").over(window) - col("slot") - 1,
        "rise": lead("kwh").over(window) - col("kwh"),
    }
    step = col("step")
    gap_slots = col("gap_slots")
    interval_start = utc.slot_start(col("slot") + step)
    return (
        slots.withColumns(gap_columns)
        .filter(gap_slots.between(1, max_gap_slots) & col("rise").isNotNull())
        .withColumn("step", explode(sequence(lit(1), gap_slots)))
        .select(
            "meter_id",
            interval_start.alias("interval_start_utc"),
            metering.tariff_band(interval_start).alias("tariff_code"),
            (col("kwh") + col("rise") * step / (gap_slots + 1)).alias("estimated_kwh"),
            "gap_slots",
        )
    )
