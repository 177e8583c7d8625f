"""Refine Bronze into quarantine, Silver, the dimensions and Gold."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wattledger.concurrency import run_concurrently
from wattledger.functions import utc
from wattledger.jobs import history
from wattledger.operators import dimensions, joins, refinement, usage
from wattledger.scratch import checkpoint, staged
from wattledger.sources import tables
from wattledger.sources.lakehouse import Lakehouse
from wattledger.sources.table import MergeResult, Partitions, Table


def refine(
    lake: Lakehouse, run_at: datetime, late_after_hours: int | None = None
) -> None:
    """Refine all of Bronze and rebuild the tables derived from Silver.

    Bronze is the source of truth: each event's latest valid record overwrites the stored reading.
    """
    silver = lake.table(tables.SILVER)
    with accepted_readings(
        lake, lake.read(tables.BRONZE), run_at, late_after_hours
    ) as readings:
        # Record device events from existing readings before corrections can overwrite them.
        record_device_events(lake, silver.read())
        run_concurrently(
            lake.spark,
            lambda: upsert_silver(lake, readings),
            lambda: record_device_events(lake, readings),
        )
    rebuild_summaries(lake, run_at)


def rebuild_summaries(lake: Lakehouse, run_at: datetime) -> None:
    """Rebuild both Gold tables and both dimensions from all of Silver."""
    run_concurrently(
        lake.spark,
        lambda: refresh_gold(lake, lake.read(tables.SILVER), run_at),
        lambda: refresh_devices(lake, run_at),
        lambda: refresh_service_points(lake, run_at),
    )


def refine_ingested_after(
    lake: Lakehouse,
    watermark: datetime,
    run_at: datetime,
    late_after_hours: int | None = None,
) -> Partitions:
    """Incrementally refine the Bronze rows ingested after `watermark`.

    The result matches a full `refine` if Bronze was already refined up to `watermark`. Rows are
    timestamped before they are written, so choose a watermark earlier than any running ingest.
    """
    new_rows = lake.read(tables.BRONZE).filter(
        col("ingested_at") > utc.timestamp_literal(watermark)
    )
    return refine_increment(lake, new_rows, run_at, late_after_hours, is_newest=True)


def refine_increment(
    lake: Lakehouse,
    landed: DataFrame,
    run_at: datetime,
    late_after_hours: int | None = None,
    is_newest: bool = False,
) -> Partitions:
    """Apply a batch of Bronze rows to the downstream tables and return the affected dates.

    The tables must otherwise be up to date. Conflicts with stored readings are resolved by arrival
    order, so batches can be replayed or applied out of order. Set `is_newest` if the batch holds
    everything ingested since the last run; its rows then overwrite stored readings unconditionally.
    """
    version = None if is_newest else refinement.arrival_order()
    devices = lake.table(tables.DEVICES)
    service_points = lake.table(tables.SERVICE_POINTS)
    with (
        accepted_readings(lake, landed, run_at, late_after_hours) as readings,
        _silver_upsert_context(lake, readings, version) as merge,
    ):
        if merge.partitions:
            run_concurrently(
                lake.spark,
                lambda: _restate_gold(lake, merge, run_at),
                lambda: record_device_events(lake, merge.changes),
                lambda: _update_dimension(
                    devices, dimensions.device_dimension, merge, run_at
                ),
                lambda: _update_dimension(
                    service_points, dimensions.service_point_dimension, merge, run_at
                ),
            )
    return merge.partitions


def _get_affected_readings(
    merge: MergeResult, changes: DataFrame, key: str
) -> DataFrame:
    """Return the post-merge readings that match `changes` on `key` and interval start."""
    is_affected_date = col("reading_date").cast("string").isin(list(merge.partitions))
    candidates = usage.readings_during(merge.rows.filter(is_affected_date), changes)
    return joins.look_up(candidates, changes, [key, "interval_start_utc"])


def _update_dimension(
    table: Table,
    build_dimension: Callable[[DataFrame, datetime], DataFrame],
    merge: MergeResult,
    run_at: datetime,
) -> None:
    """Incrementally update a dimension table from a Silver merge.

    Full history is read only for keys that had a reading moved to another key or interval.
    """
    (key,) = table.spec.keys
    table.recover()
    affected_readings = _get_affected_readings(merge, merge.changes, key)
    updates = checkpoint(affected_readings.select(*dimensions.DIMENSION_FIELDS))
    readings = dimensions.with_summarised_history(updates, table.read(), key)
    if merge.rewritten:
        moved_readings = joins.without(
            merge.replaced, merge.changes, ["event_id", key, "interval_start_utc"]
        )
        stale_keys = checkpoint(moved_readings.select(key).dropna().distinct())
        if not stale_keys.isEmpty():
            full_history = joins.look_up(merge.rows, stale_keys, [key])
            readings = joins.union_all(
                joins.without(readings, stale_keys, [key]), full_history
            )
    table.upsert(build_dimension(readings, run_at))


@contextmanager
def accepted_readings(
    lake: Lakehouse,
    landed: DataFrame,
    run_at: datetime,
    late_after_hours: int | None = None,
) -> Iterator[DataFrame]:
    """Quarantine invalid rows and yield the latest valid record for each event.

    The input is parsed once for both outputs. If `late_after_hours` is set, late readings are
    also quarantined.
    """
    validated = refinement.validate_readings(landed)
    if late_after_hours is not None:
        validated = refinement.reject_late_readings(validated, late_after_hours)
    with staged(refinement.drop_valid_raw_values(validated)) as validated:
        lake.table(tables.QUARANTINE).insert_missing(
            refinement.quarantine_rows(validated, run_at)
        )
        yield refinement.dedup_readings(validated)


@contextmanager
def _silver_upsert_context(
    lake: Lakehouse, readings: DataFrame, version: Column | None
) -> Iterator[MergeResult]:
    with lake.table(tables.SILVER).upserting(readings, version) as merge:
        yield merge
        history.follow(lake, merge)


def upsert_silver(
    lake: Lakehouse, readings: DataFrame, version: Column | None = None
) -> None:
    """Upsert readings into Silver and update the scoring history if it is enabled."""
    if history.is_kept(lake):
        with _silver_upsert_context(lake, readings, version):
            pass
    else:
        lake.table(tables.SILVER).upsert(readings, version)


def upsert_silver_and_gold(
    lake: Lakehouse,
    readings: DataFrame,
    run_at: datetime,
    version: Column | None = None,
) -> Partitions:
    """Upsert readings into Silver and restate Gold for both their old and new dates."""
    with _silver_upsert_context(lake, readings, version) as merge:
        _restate_gold(lake, merge, run_at)
    return merge.partitions


def _restate_gold(lake: Lakehouse, merge: MergeResult, run_at: datetime) -> None:
    """Rebuild Gold for new or rewritten dates; for the rest, upsert only the affected intervals."""
    if not merge.partitions:
        return
    interval_table = lake.table(tables.INTERVAL_USAGE)
    append_dates = (
        interval_table.partitions()
        .intersection(merge.partitions)
        .difference(merge.rewritten)
    )
    if rebuild_dates := set(merge.partitions) - append_dates:
        _refresh_interval_usage(
            lake,
            merge.rows.filter(interval_table.is_in(rebuild_dates)),
            run_at,
            rebuild_dates,
        )
    if not append_dates:
        _refresh_daily_usage(lake, run_at, merge.partitions)
        return
    new_readings = merge.changes.filter(interval_table.is_in(append_dates))
    with staged(
        usage.interval_usage(_get_affected_readings(merge, new_readings, "meter_id"))
    ) as interval_updates:
        interval_table.upsert(add_refresh_timestamp(interval_updates, run_at))
        _extend_daily_usage(lake, interval_updates, run_at, merge.partitions)


def _extend_daily_usage(
    lake: Lakehouse, interval_updates: DataFrame, run_at: datetime, dates: Partitions
) -> None:
    """Add the just-written `interval_updates` to daily usage where safe; recompute other `dates`.

    A date is updated incrementally only if its aggregated and newly written interval counts sum
    to the stored count. Replaced intervals and replayed batches fail this check, which prevents
    double counting.
    """
    interval_table = lake.table(tables.INTERVAL_USAGE)
    daily_table = lake.table(tables.DAILY_USAGE)
    daily_table.recover()
    counts = joins.union_all(
        daily_table.read(dates).select(
            "reading_date", col("interval_count").alias("summed")
        ),
        interval_updates.select("reading_date", lit(1).alias("written")),
        interval_table.read(dates).select("reading_date", lit(1).alias("stored")),
    )
    counts_match = F.sum("summed") + F.sum("written") == F.sum("stored")
    count_checks = (
        counts.groupBy(daily_table.partition_value()).agg(counts_match).collect()
    )
    incremental_dates = {
        date for date, is_match in count_checks if is_match
    }.intersection(dates)

    existing_usage = daily_table.read(incremental_dates).drop("refreshed_at")
    added_usage = usage.daily_usage(
        interval_updates.filter(interval_table.is_in(incremental_dates))
    )
    recomputed_usage = usage.daily_usage(
        interval_table.read(set(dates) - incremental_dates)
    )
    daily_table.replace(
        add_refresh_timestamp(
            usage.combine_daily_usage(existing_usage, added_usage, recomputed_usage),
            run_at,
        ),
        dates,
    )


def refresh_devices(lake: Lakehouse, run_at: datetime) -> None:
    """Upsert each device in Silver into the device dimension."""
    lake.table(tables.DEVICES).upsert(
        dimensions.device_dimension(lake.read(tables.SILVER), run_at)
    )


def refresh_service_points(lake: Lakehouse, run_at: datetime) -> None:
    """Upsert each service point in Silver into the service point dimension."""
    service_points = dimensions.service_point_dimension(
        lake.read(tables.SILVER), run_at
    )
    lake.table(tables.SERVICE_POINTS).upsert(service_points)


def record_device_events(lake: Lakehouse, readings: DataFrame) -> None:
    """Insert new device events from `readings`. Corrections never delete recorded alerts."""
    with staged(dimensions.device_events(readings)) as events:
        lake.table(tables.DEVICE_EVENTS).insert_missing(events)


def add_refresh_timestamp(gold_rows: DataFrame, run_at: datetime) -> DataFrame:
    """Add a `refreshed_at` column set to `run_at`."""
    return gold_rows.withColumn("refreshed_at", utc.timestamp_literal(run_at))


def refresh_gold(
    lake: Lakehouse,
    readings: DataFrame,
    run_at: datetime,
    dates: Partitions | None = None,
) -> None:
    """Overwrite both usage tables, or only the partitions in `dates`.

    `readings` must contain every reading for the partitions being overwritten.
    """
    _refresh_interval_usage(lake, readings, run_at, dates)
    _refresh_daily_usage(lake, run_at, dates)


def _refresh_interval_usage(
    lake: Lakehouse, readings: DataFrame, run_at: datetime, dates: Partitions | None
) -> None:
    """Overwrite interval usage without repartitioning, as Silver and Gold share date partitions."""
    intervals = add_refresh_timestamp(
        usage.interval_usage(readings, in_place=True), run_at
    )
    lake.table(tables.INTERVAL_USAGE).replace(intervals, dates, is_clustered=True)


def _refresh_daily_usage(
    lake: Lakehouse, run_at: datetime, dates: Partitions | None
) -> None:
    daily_usage = usage.daily_usage(lake.table(tables.INTERVAL_USAGE).read(dates))
    lake.table(tables.DAILY_USAGE).replace(
        add_refresh_timestamp(daily_usage, run_at), dates
    )


def replay_quarantine(
    lake: Lakehouse,
    reasons: Sequence[str] = (refinement.LATE_ARRIVAL,),
    restate_gold_at: datetime | None = None,
) -> DataFrame:
    """Merge quarantined rows that now pass validation into Silver and return each row's outcome.

    The quarantine table is not modified. Gold is also restated if `restate_gold_at` is set.
    """
    silver = lake.table(tables.SILVER)
    silver.recover()
    revalidated = refinement.revalidate_quarantined(
        lake.read(tables.QUARANTINE), reasons
    )
    with staged(revalidated.drop("raw_value")) as revalidated:
        outcomes = checkpoint(refinement.replay_outcomes(revalidated, silver.read()))
        readings = refinement.dedup_readings(revalidated)
        version = refinement.arrival_order()
        if restate_gold_at is None:
            upsert_silver(lake, readings, version)
        else:
            upsert_silver_and_gold(lake, readings, restate_gold_at, version)
    return outcomes
