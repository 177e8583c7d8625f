"""Streaming jobs that update the Silver, Gold, device state and feeder load tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions import utc
from wattledger.jobs import refine
from wattledger.operators import dimensions, network
from wattledger.operators.refinement import arrival_order
from wattledger.sources import tables
from wattledger.sources.lakehouse import Lakehouse
from wattledger.streaming.batches import Progress, add_to_totals, for_each_batch


def stream_refine(
    lake: Lakehouse,
    bronze: DataFrame,
    progress: Progress,
    late_after_hours: int | None = None,
) -> StreamingQuery:
    """Upsert valid readings into Silver, updating a row only if newer, and quarantine invalid ones."""

    def upsert_batch(batch: DataFrame, _: int) -> None:
        with refine.accepted_readings(
            lake, batch, datetime.now(UTC), late_after_hours
        ) as readings:
            refine.upsert_silver(lake, readings, arrival_order())

    return for_each_batch(bronze, upsert_batch, progress)


def stream_usage(
    lake: Lakehouse,
    bronze: DataFrame,
    progress: Progress,
    late_after_hours: int | None = None,
) -> StreamingQuery:
    """Like `stream_refine`, but also recompute both Gold usage tables for the affected dates."""

    def upsert_batch(batch: DataFrame, _: int) -> None:
        now = datetime.now(UTC)
        with refine.accepted_readings(lake, batch, now, late_after_hours) as readings:
            refine.upsert_silver_and_gold(lake, readings, now, arrival_order())

    return for_each_batch(bronze, upsert_batch, progress)


def stream_device_state(
    lake: Lakehouse, readings: DataFrame, progress: Progress
) -> StreamingQuery:
    """Update each device's state. Readings must already be deduplicated but may be out of order.

    The state store holds one row per device, so its size is bounded by the number of devices.
    """

    def upsert_device_state(updated_states: DataFrame, _: int) -> None:
        lake.table(tables.DEVICE_STATE).upsert(updated_states)

    return for_each_batch(
        dimensions.device_state(readings), upsert_device_state, progress, "update"
    )


def stream_feeder_load(
    lake: Lakehouse, readings: DataFrame, progress: Progress
) -> StreamingQuery:
    """Update each feeder's 15-minute load totals. Readings must already be deduplicated."""

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        feeder_load = network.feeder_load(batch).withColumn(
            "reading_date", utc.date_of("slot_start")
        )
        add_to_totals(lake.table(tables.FEEDER_LOAD), feeder_load, batch_id)

    return for_each_batch(readings, update_totals, progress)
