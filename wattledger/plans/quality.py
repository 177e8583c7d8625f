"""Plans for data quality audits and platform health monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.jobs.ingest import BRONZE_LOADER
from wattledger.operators import (
    audit,
    estimation,
    evaluation,
    monitoring,
    offsets,
    refinement,
)
from wattledger.sources import tables
from wattledger.sources.snapshot import Snapshot


def _validate_bronze(snapshot: Snapshot) -> DataFrame:
    return refinement.validate_readings(
        snapshot.read(tables.BRONZE), refinement.RULE_FIELDS
    )


def _compute_ingest_health(snapshot: Snapshot, group: str) -> DataFrame:
    resume_offsets_df = offsets.resume_points(snapshot.read(tables.CHECKPOINTS), group)
    quarantine_df = snapshot.read(tables.QUARANTINE)
    return monitoring.ingest_health(
        snapshot.messages(),
        resume_offsets_df,
        _validate_bronze(snapshot),
        quarantine_df,
    )


def contract_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count event contract violations in Bronze messages by field."""
    return audit.contract_audit(Snapshot(spark, folder).read(tables.BRONZE))


def quarantine_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize quarantined messages by day and reason, including the most frequent meter."""
    return audit.quarantine_reasons(Snapshot(spark, folder).read(tables.QUARANTINE))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count each meter's Bronze messages by outcome: invalid, superseded, update or insert."""
    snapshot = Snapshot(spark, folder)
    return audit.layer_reconciliation(
        _validate_bronze(snapshot), snapshot.read(tables.SILVER)
    )


def correction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading correction with its source message and previous values."""
    snapshot = Snapshot(spark, folder)
    return audit.correction_history(
        _validate_bronze(snapshot), snapshot.read(tables.SILVER)
    )


def forecast_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each stored forecast to its source message and flag inputs restated after scoring."""
    snapshot = Snapshot(spark, folder)
    return audit.forecast_lineage(
        snapshot.read(tables.PREDICTIONS), snapshot.read(tables.SILVER)
    )


def meter_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each meter's freshness, completeness and longest run of eligible intervals."""
    return monitoring.meter_completeness(Snapshot(spark, folder).read(tables.SILVER))


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the gaps to backfill in each meter's readings."""
    snapshot = Snapshot(spark, folder)
    return monitoring.reading_gaps(
        snapshot.read(tables.SILVER), snapshot.outbound_reads()
    )


def estimate_missing_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate energy consumption for missing intervals in gaps of up to two hours."""
    return estimation.estimate_missing_intervals(
        Snapshot(spark, folder).read(tables.SILVER)
    )


def ingest_health(
    spark: SparkSession, folder: str, group: str = BRONZE_LOADER
) -> DataFrame:
    """Compute the quarantine rate and consumer lag per partition."""
    return _compute_ingest_health(Snapshot(spark, folder), group).drop("committed_at")


def operations_alerts(
    spark: SparkSession,
    folder: str,
    group: str = BRONZE_LOADER,
    thresholds: monitoring.AlertThresholds = monitoring.DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return alerts for lagging or stalled partitions, high quarantine rates and model drift.

    The latest message timestamp is used as "now", so alerts are evaluated as of snapshot time.
    """
    snapshot = Snapshot(spark, folder)
    predictions_df = snapshot.read(tables.PREDICTIONS)
    readings_df = snapshot.read(tables.SILVER)
    errors_df = evaluation.forecast_error(predictions_df, readings_df)
    now = snapshot.messages().agg(F.max("appended_at")).scalar()
    return monitoring.operations_alerts(
        _compute_ingest_health(snapshot, group), errors_df, now, thresholds
    )
