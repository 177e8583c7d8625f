"""Supply quality metrics derived from meter readings: outages, reliability and voltage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    sequence,
    try_divide,
)

from wattledger.functions import metering, utc
from wattledger.operators import runs

NOMINAL_VOLTS = 230.0
VOLTAGE_TOLERANCE = 0.05


def outage_episodes(readings: DataFrame) -> DataFrame:
    """Return one row per transformer and run of consecutive slots where any meter reported an outage."""
    outages = readings.filter(metering.is_outage() & col("transformer_id").isNotNull())
    # Every slot in an episode has an outage reading, so the explode cannot exceed the input row count.
    episode_slots = runs.slot_runs(outages, "transformer_id").withColumn(
        "slot", explode(sequence("first_slot", "last_slot"))
    )
    episode_keys = ["transformer_id", "first_slot", "last_slot"]
    return (
        outages.withColumn("slot", utc.interval_index("interval_start_utc"))
        .join(episode_slots, ["transformer_id", "slot"])
        .groupBy(*episode_keys, "meter_id")
        .agg(
            bool_or(col("meter_status") == "FAULT").alias("has_fault"),
            F.sum("outage_minutes").alias("minutes"),
        )
        .groupBy(*episode_keys)
        .agg(
            count("*").alias("meters"),
            count_if("has_fault").alias("fault_meters"),
            F.sum("minutes").alias("reported_minutes"),
        )
        .select(
            "transformer_id",
            utc.slot_start(col("first_slot")).alias("started_at"),
            utc.slot_start(col("last_slot") + 1).alias("ended_at"),
            "meters",
            "fault_meters",
            "reported_minutes",
            (col("last_slot") == runs.latest_slot(readings)).alias("is_ongoing"),
        )
    )


def reliability_indices(readings: DataFrame) -> DataFrame:
    """Compute regulatory reliability indices per feeder and day, counting meters as customers.

    `saidi` is outage minutes per reporting meter, `saifi` is interruptions per reporting meter,
    and `caidi` is minutes per interruption. An interruption is a run of consecutive outage slots
    for one meter. It is attributed to its start date, while its minutes count on the days they occur.
    """
    feeder_readings = readings.filter(col("feeder_id").isNotNull())
    group_keys = ["feeder_id", "reading_date"]
    meter_counts = feeder_readings.groupBy(*group_keys).agg(
        count_distinct("meter_id").alias("meters")
    )

    # The first aggregation leaves one row per meter and slot, so the time range bounds the window size.
    prev_slot = lag("slot").over(
        Window.partitionBy("feeder_id", "meter_id").orderBy("slot")
    )
    interruptions = (
        feeder_readings.filter(metering.is_outage())
        .groupBy(
            *group_keys,
            "meter_id",
            utc.interval_index("interval_start_utc").alias("slot")
        )
        .agg(F.max("outage_minutes").alias("minutes"))
        .withColumn("begins", ~col("slot").eqNullSafe(prev_slot + 1))
        .groupBy(*group_keys)
        .agg(
            count_if("begins").alias("interruptions"),
            F.sum("minutes").alias("lost_minutes"),
        )
    )
    indices = {
        "saidi": col("lost_minutes") / col("meters"),
        "saifi": col("interruptions") / col("meters"),
        "caidi": try_divide("lost_minutes", "interruptions"),
    }
    return (
        meter_counts.join(interruptions, group_keys, "left")
        .fillna(0)
        .withColumns(indices)
    )


def voltage_quality(
    readings: DataFrame,
    nominal_volts: float = NOMINAL_VOLTS,
    tolerance: float = VOLTAGE_TOLERANCE,
) -> DataFrame:
    """Compute voltage statistics and out-of-tolerance counts per transformer and day.

    Outage intervals are excluded because their readings do not reflect voltage regulation.
    """
    volts = col("voltage_v")
    margin = nominal_volts * tolerance
    sags = count_if(volts < nominal_volts - margin)
    swells = count_if(volts > nominal_volts + margin)
    return (
        readings.dropna(subset=["transformer_id", "voltage_v"])
        .filter(~metering.is_outage().eqNullSafe(True))
        .groupBy("transformer_id", "reading_date")
        .agg(
            count("*").alias("readings"),
            F.min(volts).alias("min_voltage_v"),
            avg(volts).alias("mean_voltage_v"),
            F.max(volts).alias("max_voltage_v"),
            sags.alias("sags"),
            swells.alias("swells"),
            (1 - (sags + swells) / count("*")).alias("share_in_band"),
        )
    )
