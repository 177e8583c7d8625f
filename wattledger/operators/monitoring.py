"""Platform health monitoring: consumer lag, quarantine rates, missing readings and alerts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from wattledger.event import INTERVAL_MINUTES, POSITION_COLUMNS
from wattledger.functions import metering, utc
from wattledger.operators import joins, offsets, publishing, refinement, runs
from wattledger.operators.features import MIN_TRAINING_READINGS
from wattledger.scratch import checkpoint


@dataclass(frozen=True)
class AlertThresholds:
    """An alert is raised when its metric is strictly above the threshold."""

    lag_minutes: float = 15
    stall_minutes: float = 15
    quarantine_rate: float = 0.03
    error_growth: float = 1.25


DEFAULT_THRESHOLDS = AlertThresholds()


def ingest_health(
    messages: DataFrame,
    resume_offsets: DataFrame,
    validated: DataFrame,
    quarantine: DataFrame,
) -> DataFrame:
    """Compute the quarantine rate and consumer lag for each stream partition.

    `resume_offsets` covers a single consumer group, and `validated` is Bronze after validation.
    """
    quarantined_positions = quarantine.select(
        *POSITION_COLUMNS, lit(True).alias("is_held")
    )
    bronze_counts = (
        validated.select(
            *POSITION_COLUMNS, (~refinement.is_valid()).alias("is_invalid")
        )
        .join(quarantined_positions, list(POSITION_COLUMNS), "left")
        .groupBy("stream_partition")
        .agg(
            count("*").alias("bronze_rows"),
            count_if(col("is_invalid") | col("is_held")).alias("quarantined_rows"),
        )
    )
    is_waiting = col("is_waiting")
    lag = (
        offsets.mark_waiting(messages, resume_offsets)
        .groupBy("stream_partition")
        .agg(
            F.max("stream_offset").alias("head_offset"),
            count_distinct(when(is_waiting, col("stream_offset"))).alias(
                "lag_messages"
            ),
            F.min(when(is_waiting, col("appended_at"))).alias("oldest_waiting_at"),
        )
    )
    metrics = joins.union_all(bronze_counts, resume_offsets, lag)
    return (
        metrics.groupBy("stream_partition")
        .agg(
            *[
                F.max(name).alias(name)
                for name in metrics.columns
                if name != "stream_partition"
            ]
        )
        .fillna(0, ["bronze_rows", "quarantined_rows", "lag_messages"])
        .select(
            "stream_partition",
            "bronze_rows",
            "quarantined_rows",
            try_divide("quarantined_rows", "bronze_rows").alias("quarantine_rate"),
            "resume_offset",
            "head_offset",
            "lag_messages",
            "oldest_waiting_at",
            "committed_at",
        )
    )


def _unpivot_measures(
    df: DataFrame, subject_col: str, measures: dict[str, Column]
) -> DataFrame:
    """Unpivot `measures` into one row per subject and alert, dropping null measures."""
    alert_structs = [
        struct(
            lit(alert).alias("alert"),
            col(subject_col).alias("subject"),
            measure.cast("double").alias("measure"),
        )
        for alert, measure in measures.items()
    ]
    return df.select(inline(array(*alert_structs))).filter(col("measure").isNotNull())


def operations_alerts(
    health: DataFrame, errors: DataFrame, now: Column, thresholds: AlertThresholds
) -> DataFrame:
    """Return the alerts active at `now`, based on `ingest_health` and the daily forecast errors."""
    lag_minutes = utc.minutes_between("oldest_waiting_at", "now")
    idle_minutes = utc.minutes_between("committed_at", "now")
    lag_messages = col("lag_messages")
    quarantine_rate = col("quarantine_rate")
    is_stalled = (lag_messages > 0) & (
        idle_minutes.isNull() | (idle_minutes > thresholds.stall_minutes)
    )
    partition_measures = {
        "CONSUMER_LAG": when(lag_minutes > thresholds.lag_minutes, lag_minutes),
        "CONSUMER_STALLED": when(is_stalled, lag_messages),
        "QUARANTINE_RATE": when(
            quarantine_rate > thresholds.quarantine_rate, quarantine_rate
        ),
    }

    mae_growth = try_divide(
        max_by("mae", "forecast_date"), min_by("mae", "forecast_date")
    )
    growth_by_version = (
        errors.filter(col("mae").isNotNull())
        .groupBy("model_version")
        .agg(mae_growth.alias("growth"))
    )
    drift = when(col("growth") > thresholds.error_growth, col("growth"))
    return joins.union_all(
        _unpivot_measures(
            health.withColumn("now", now), "stream_partition", partition_measures
        ),
        _unpivot_measures(growth_by_version, "model_version", {"MODEL_DRIFT": drift}),
    )


def meter_completeness(readings: DataFrame) -> DataFrame:
    """Compute each meter's freshness, completeness and whether it has enough history for training."""
    slot = utc.interval_index("interval_start_utc")
    bitmaps = checkpoint(
        readings.groupBy("meter_id", runs.word_start()).agg(
            F.min(slot).alias("first"),
            F.max(slot).alias("last"),
            bit_count(runs.slot_bitmap()).alias("observed_slots"),
            runs.slot_bitmap(metering.is_eligible()).alias("usable"),
        )
    )
    coverage = bitmaps.groupBy("meter_id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("observed_slots").alias("observed_slots"),
    )
    longest_runs = (
        runs.runs_from_bitmaps(bitmaps, "meter_id", "usable")
        .groupBy("meter_id")
        .agg(F.max(col("last_slot") - col("first_slot") + 1).alias("longest_run"))
    )
    expected_slots = col("latest") - col("first") + 1
    return (
        coverage.join(longest_runs, "meter_id", "left")
        .fillna(0, ["longest_run"])
        .withColumn("latest", bitmaps.agg(F.max("last")).scalar())
        .select(
            "meter_id",
            utc.slot_start(col("first")).alias("first_slot"),
            utc.slot_start(col("last")).alias("last_slot"),
            "observed_slots",
            expected_slots.alias("expected_slots"),
            (col("observed_slots") / expected_slots).alias("completeness"),
            ((col("latest") - col("last")) * INTERVAL_MINUTES).alias("stale_minutes"),
            "longest_run",
            (col("longest_run") >= MIN_TRAINING_READINGS).alias("can_train"),
        )
    )


def reading_gaps(readings: DataFrame, outbound_reads: DataFrame) -> DataFrame:
    """Find each meter's runs of missing slots and count how many are pending publication."""
    next_run_start = lead("first_slot").over(
        Window.partitionBy("meter_id").orderBy("first_slot")
    )
    gap = struct(
        (col("last_slot") + 1).alias("first"),
        coalesce(col("next_run") - 1, runs.latest_slot(readings)).alias("last"),
        col("next_run").isNull().alias("is_open"),
    )
    gaps = (
        runs.slot_runs(readings, "meter_id")
        .withColumn("next_run", next_run_start)
        .select("meter_id", (col("last_slot") + 1).alias("slot"), gap.alias("gap"))
    )
    pending_slots = (
        outbound_reads.filter(publishing.is_addressable())
        .select(
            "meter_id",
            utc.interval_index(utc.last_completed_interval("read_at")).alias("slot"),
        )
        .distinct()
        .withColumn("is_waiting", lit(True))
    )
    # Sort gaps and pending slots together so each slot is matched only to the preceding gap. A
    # meter has at most two rows per slot here, so the time range bounds the window partition size.
    preceding_gap = F.max("gap").over(Window.partitionBy("meter_id").orderBy("slot"))
    return (
        joins.union_all(gaps, pending_slots)
        .withColumn("gap", preceding_gap)
        .filter(col("slot") <= col("gap.last"))
        .groupBy("meter_id", "gap.first", "gap.last", "gap.is_open")
        .agg(count("is_waiting").alias("waiting_slots"))
        .select(
            "meter_id",
            utc.slot_start(col("first")).alias("gap_start"),
            utc.slot_start(col("last")).alias("gap_end"),
            (col("last") - col("first") + 1).alias("missing_slots"),
            "is_open",
            "waiting_slots",
        )
    )
