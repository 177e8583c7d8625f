"""Plans for the individual Bronze-to-Gold steps and the end-to-end pipeline."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wattledger.event import EVENT_COLUMNS, POSITION_COLUMNS
from wattledger.functions import utc
from wattledger.jobs import refine
from wattledger.operators import refinement, usage
from wattledger.plans.sandbox import DEFAULT_RUN_TIME, sandbox
from wattledger.scratch import checkpoint
from wattledger.sources import tables
from wattledger.sources.lakehouse import Lakehouse
from wattledger.sources.snapshot import Snapshot

DEFAULT_BOUNDARY = datetime(2025, 3, 10, 0, 5, tzinfo=UTC)
_REFINED_TABLES = (
    tables.QUARANTINE,
    tables.SILVER,
    tables.DEVICES,
    tables.SERVICE_POINTS,
)

# Columns commonly used to inspect Silver rows.
SILVER_SUMMARY = (
    "event_id",
    "meter_id",
    "service_point_id",
    "interval_start_utc",
    "consumption_kwh",
    "demand_kw",
    "voltage_v",
    "quality_code",
    "tariff_code",
    *POSITION_COLUMNS,
    "ingested_at",
    "reading_date",
    "is_actual",
)


def _validate_bronze(snapshot: Snapshot) -> DataFrame:
    return refinement.validate_readings(snapshot.read(tables.BRONZE))


def _validate_rule_fields(snapshot: Snapshot) -> DataFrame:
    return refinement.validate_readings(
        snapshot.read(tables.BRONZE), refinement.RULE_FIELDS
    )


def parse_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each Bronze payload into typed event fields."""
    parsed_df = refinement.parse_payloads(Snapshot(spark, folder).read(tables.BRONZE))
    return parsed_df.select(*POSITION_COLUMNS, *EVENT_COLUMNS)


def validate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failed validation rules for each Bronze message."""
    return _validate_rule_fields(Snapshot(spark, folder)).select(
        *POSITION_COLUMNS, "validation_reason"
    )


def dedup_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid Bronze record for each event, in the Silver schema."""
    return refinement.dedup_readings(_validate_bronze(Snapshot(spark, folder)))


def merge_quarantine(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Insert new invalid messages into the quarantine table and return the table."""
    snapshot = Snapshot(spark, folder)
    quarantine = sandbox(snapshot, load=[tables.QUARANTINE]).table(tables.QUARANTINE)
    quarantine.insert_missing(
        checkpoint(refinement.quarantine_rows(_validate_rule_fields(snapshot), run_at))
    )
    return quarantine.read()


def merge_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert deduplicated Bronze readings into Silver and return its summary columns."""
    snapshot = Snapshot(spark, folder)
    silver = sandbox(snapshot, load=[tables.SILVER]).table(tables.SILVER)
    silver.upsert(refinement.dedup_readings(_validate_bronze(snapshot)))
    return silver.read().select(*SILVER_SUMMARY)


def merge_devices(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Refresh the device dimension from Silver readings and return it."""
    lake = sandbox(
        Snapshot(spark, folder), load=[tables.DEVICES], mount=[tables.SILVER]
    )
    refine.refresh_devices(lake, run_at)
    return lake.read(tables.DEVICES)


def merge_service_points(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Refresh the service point dimension from Silver readings and return it."""
    lake = sandbox(
        Snapshot(spark, folder), load=[tables.SERVICE_POINTS], mount=[tables.SILVER]
    )
    refine.refresh_service_points(lake, run_at)
    return lake.read(tables.SERVICE_POINTS)


def merge_device_events(spark: SparkSession, folder: str) -> DataFrame:
    """Merge device events from Silver readings, then from incoming Bronze readings."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot)
    refine.record_device_events(lake, snapshot.read(tables.SILVER))
    refine.record_device_events(
        lake, refinement.dedup_readings(_validate_bronze(snapshot))
    )
    return lake.read(tables.DEVICE_EVENTS)


def interval_usage(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build and return the Gold table of usage per meter and interval."""
    snapshot = Snapshot(spark, folder)
    gold = sandbox(snapshot).table(tables.INTERVAL_USAGE)
    gold.replace(
        refine.add_refresh_timestamp(
            usage.interval_usage(snapshot.read(tables.SILVER)), run_at
        )
    )
    return gold.read().drop("refreshed_at")


def daily_usage(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build and return the Gold table of usage per service point and day."""
    snapshot = Snapshot(spark, folder)
    gold = sandbox(snapshot).table(tables.DAILY_USAGE)
    daily_df = usage.daily_usage_from_readings(snapshot.read(tables.SILVER))
    gold.replace(refine.add_refresh_timestamp(daily_df, run_at))
    return gold.read().drop("refreshed_at")


def refine_silver_gold(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the full refinement pipeline on the snapshot and return the daily Gold table."""
    lake = sandbox(Snapshot(spark, folder), load=_REFINED_TABLES, mount=[tables.BRONZE])
    refine.refine(lake, run_at)
    return lake.read(tables.DAILY_USAGE)


def refine_increment(
    spark: SparkSession,
    folder: str,
    run_at: datetime = DEFAULT_RUN_TIME,
    boundary: datetime = DEFAULT_BOUNDARY,
) -> DataFrame:
    """Refine Bronze in two increments split at `boundary` and return daily usage after each."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot, load=_REFINED_TABLES, mount=[tables.BRONZE])

    def read_daily_usage(run_no: int) -> DataFrame:
        daily_df = lake.read(tables.DAILY_USAGE).drop("refreshed_at")
        seen_at_cols = ("first_seen_at", "last_seen_at")
        sites_df = lake.read(tables.SERVICE_POINTS).select(
            "service_point_id", *seen_at_cols
        )
        joined_df = daily_df.join(sites_df, "service_point_id", "left")
        return joined_df.select(
            lit(run_no).alias("run_no"), *daily_df.columns, *seen_at_cols
        )

    first_batch_df = lake.read(tables.BRONZE).filter(
        col("ingested_at") <= utc.timestamp_literal(boundary)
    )
    refine.refine(
        Lakehouse(
            spark, lake.namespace, lake.location, {tables.BRONZE: first_batch_df}
        ),
        run_at,
    )
    first_result_df = checkpoint(read_daily_usage(1))
    refine.refine_ingested_after(lake, boundary, run_at)
    return first_result_df.union(read_daily_usage(2))


def refresh_touched_dates(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Upsert incoming readings, recompute only the affected Gold dates and return the changes."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot, load=[tables.SILVER])
    silver_df = lake.read(tables.SILVER)
    refine.refresh_gold(lake, silver_df, run_at)

    readings_df = checkpoint(refinement.dedup_readings(_validate_bronze(snapshot)))
    affected_groups_df = usage.affected_daily_groups(silver_df, readings_df)
    gold = lake.table(tables.DAILY_USAGE)
    old_metrics_df = checkpoint(
        usage.with_daily_metrics(affected_groups_df, gold.read(), "old")
    )
    affected_dates = refine.upsert_silver_and_gold(lake, readings_df, run_at)
    return usage.classify_restatements(
        usage.with_daily_metrics(old_metrics_df, gold.read(affected_dates), "new")
    )


def quarantine_late(
    spark: SparkSession,
    folder: str,
    run_at: datetime = DEFAULT_RUN_TIME,
    hours: int = refinement.LATE_AFTER_HOURS,
) -> DataFrame:
    """Quarantine late or invalid rows, upsert the rest into Silver and return each destination."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot)
    validated_df = refinement.reject_late_readings(_validate_bronze(snapshot), hours)
    validated_df = checkpoint(refinement.drop_valid_raw_values(validated_df))
    lake.table(tables.QUARANTINE).insert_missing(
        refinement.quarantine_rows(validated_df, run_at)
    )
    lake.table(tables.SILVER).upsert(refinement.dedup_readings(validated_df))
    destination = when(refinement.is_valid(), "SILVER").otherwise("QUARANTINE")
    return validated_df.select(
        *POSITION_COLUMNS,
        "event_id",
        "validation_reason",
        destination.alias("destination")
    )


def replay_quarantine(
    spark: SparkSession,
    folder: str,
    reasons: Sequence[str] = (refinement.LATE_ARRIVAL,),
) -> DataFrame:
    """Replay readings quarantined for `reasons` into Silver and return each row's outcome."""
    lake = sandbox(
        Snapshot(spark, folder), load=[tables.SILVER], mount=[tables.QUARANTINE]
    )
    return refine.replay_quarantine(lake, reasons)
