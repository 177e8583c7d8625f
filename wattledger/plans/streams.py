"""Plans that replay a snapshot through each streaming query, stopping and restarting it."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs import forecast
from wattledger.jobs.ingest import Consumer
from wattledger.models import forecaster
from wattledger.operators import features, routing, splits
from wattledger.plans.refining import SILVER_SUMMARY
from wattledger.plans.sandbox import DEFAULT_RUN_TIME, sandbox
from wattledger.scratch import staged
from wattledger.sources import tables
from wattledger.sources.lakehouse import Lakehouse
from wattledger.sources.snapshot import Snapshot
from wattledger.streaming import forecasts, messages, readings
from wattledger.streaming.batches import Handler, Progress
from wattledger.streaming.replay import replay


def _replay(lake: Lakehouse, df: DataFrame, arrival_column: str) -> Iterator[DataFrame]:
    return replay(df, arrival_column, f"{lake.location}/feed_by_{arrival_column}")


def _replay_readings(
    lake: Lakehouse, snapshot: Snapshot, *columns: str
) -> Iterator[DataFrame]:
    """Replay Silver readings in ingestion order, copying only the columns the stream needs."""
    projected_df = snapshot.read(tables.SILVER).select(*columns, "ingested_at")
    return _replay(lake, projected_df, "ingested_at")


def _replay_bronze(lake: Lakehouse, snapshot: Snapshot) -> Iterator[DataFrame]:
    return _replay(
        lake, snapshot.read(tables.BRONZE).drop("payload_json"), "ingested_at"
    )


def _progress(lake: Lakehouse) -> Progress:
    return Progress(f"{lake.location}/progress")


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the message log into an empty Bronze table, and return that table."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot)
    for stream in _replay(lake, snapshot.messages(), "appended_at"):
        messages.stream_ingest(
            lake, stream, Consumer(), _progress(lake)
        ).awaitTermination()
    return lake.read(tables.BRONZE).drop("payload_json")


class _InjectedError(RuntimeError):
    """A failure injected to test recovery."""


def _fail_once(handler: Handler) -> Handler:
    """Wrap `handler` to fail once, after the first batch is written but before it is committed."""
    has_failed = False

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal has_failed
        handler(batch_df, batch_id)
        if not has_failed:
            has_failed = True
            raise _InjectedError(f"Recovery drill: batch {batch_id} fails on purpose.")

    return handle_batch


def stream_apply_handler(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic per key, injecting a batch failure and retrying to test recovery."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot)
    handler = _fail_once(messages.create_traffic_counter(lake))
    for stream in _replay(lake, snapshot.messages(), "appended_at"):
        job = messages.create_message_handler_job(stream, handler, _progress(lake))
        try:
            job.run()
        except _InjectedError:
            job.run()
    return lake.read(tables.KEY_TRAFFIC).drop("batch_id")


def stream_route_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the application events to their subscribers, and return the delivery totals."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot)
    subscriptions = snapshot.subscriptions()
    for stream in _replay(lake, snapshot.topic_events(), "created_at"):
        query = messages.stream_route_topics(
            lake, stream, subscriptions, _progress(lake)
        )
        query.awaitTermination()
    return routing.delivery_totals(lake.read(tables.DELIVERIES))


def stream_refine(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Bronze into empty Silver and quarantine tables, and return Silver."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot)
    for stream in _replay_bronze(lake, snapshot):
        readings.stream_refine(lake, stream, _progress(lake)).awaitTermination()
    return lake.read(tables.SILVER).select(*SILVER_SUMMARY)


def stream_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Bronze through Silver into both Gold tables, and return the daily usage table."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot)
    for stream in _replay_bronze(lake, snapshot):
        readings.stream_usage(lake, stream, _progress(lake)).awaitTermination()
    return lake.read(tables.DAILY_USAGE).drop("refreshed_at")


def stream_device_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the readings, and return each device's final state and alert counts."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot)
    columns = (
        "device_id",
        "service_point_id",
        "firmware_version",
        "meter_status",
        "device_events",
    )
    for stream in _replay_readings(lake, snapshot, *features.READING_KEYS, *columns):
        readings.stream_device_state(lake, stream, _progress(lake)).awaitTermination()
    return lake.read(tables.DEVICE_STATE)


def stream_feeder_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the readings, and return each feeder's totals per 15-minute window."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot)
    metrics = ("consumption_kwh", "demand_kw", "tamper_flag", "outage_minutes")
    for stream in _replay_readings(
        lake, snapshot, "feeder_id", "interval_start_utc", *metrics
    ):
        readings.stream_feeder_load(lake, stream, _progress(lake)).awaitTermination()
    return lake.read(tables.FEEDER_LOAD).drop("reading_date", "batch_id")


def stream_score(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a model, score the stream of readings, and return the current forecasts."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot)
    silver = snapshot.read(tables.SILVER)
    examples = features.training_examples(silver).select(
        features.TARGET, *features.FEATURE_COLUMNS
    )
    with staged(examples) as examples:
        splits.require_examples(examples)
        model = forecaster.fit_forecaster(examples, forecaster.Ridge())
    path = forecast.save_model(model, f"{lake.location}/models", DEFAULT_RUN_TIME)

    version = forecast.DEFAULT_VERSION
    columns = (*tables.RECENT_READINGS.columns, "quality_code", "meter_status")
    for stream in _replay_readings(lake, snapshot, *columns):
        forecasts.stream_score(
            lake, stream, path, version, _progress(lake)
        ).awaitTermination()
    return forecasts.get_current_forecasts(lake, version).select(
        "meter_id",
        "event_id",
        "interval_start_utc",
        "lag_1_kwh",
        "lag_96_kwh",
        "rolling_4_kwh",
        "prediction_kwh",
    )


def stream_forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """Join the forecast and reading streams, and return the matched pairs with their error."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot)
    stream_pairs = zip(
        _replay(lake, snapshot.read(tables.PREDICTIONS), "scored_at"),
        _replay_readings(
            lake, snapshot, *features.READING_KEYS, "consumption_kwh", "quality_code"
        ),
        strict=True,
    )
    for predictions_df, actuals_df in stream_pairs:
        query = forecasts.stream_forecast_error(
            lake, predictions_df, actuals_df, _progress(lake)
        )
        query.awaitTermination()
    return lake.read(tables.FORECAST_PAIRS).drop("reading_date")
