"""Streaming jobs that score meters as readings arrive and track forecast error."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from wattledger.event import INTERVAL_MINUTES
from wattledger.functions import metering, utc
from wattledger.jobs import forecast
from wattledger.models import forecaster
from wattledger.operators import features, joins
from wattledger.scratch import staged
from wattledger.sources import tables
from wattledger.sources.lakehouse import Lakehouse
from wattledger.streaming.batches import Progress, for_each_batch

_JOIN_KEYS = ["reading_date", "interval_start_utc", "meter_id"]


@contextmanager
def _union_with_history(batch: DataFrame, history: DataFrame) -> Iterator[DataFrame]:
    """Yield the union of the batch and its meters' history, preferring batch rows by `event_id`.

    The meter IDs and resent event IDs are staged first. Both sets are usually small relative to
    the history, so they can be broadcast to avoid shuffling it.
    """
    with staged(batch.select("meter_id").distinct()) as meter_ids:
        meter_history = history.join(
            joins.broadcast_if_small(meter_ids), "meter_id", "left_semi"
        )
        with staged(
            joins.candidate_existing_keys(meter_history, batch, ["event_id"])
        ) as resent_ids:
            retained_history = joins.without(
                meter_history, joins.broadcast_if_small(resent_ids), ["event_id"]
            )
            yield retained_history.unionByName(batch)


def stream_score(
    lake: Lakehouse,
    readings: DataFrame,
    model_path: str,
    version: str,
    progress: Progress,
) -> StreamingQuery:
    """Update forecasts for the meters with an eligible reading in each micro-batch.

    Only the latest readings within the model's lookback window are retained for each meter. Late
    readings are merged into that window; any that predate it cannot affect the forecast.
    """
    forecast.require_version(version)
    model = forecast.load_model(model_path)

    def score_batch(batch: DataFrame, _: int) -> None:
        history_table = lake.table(tables.RECENT_READINGS)
        history_table.recover()
        with (
            _union_with_history(batch, history_table.read()) as combined_readings,
            history_table.upserting(
                features.scoring_history(combined_readings)
            ) as merge,
        ):
            feature_rows = features.scoring_rows(merge.changes)
            forecasts = forecaster.forecast_next_interval(
                model, feature_rows, version, datetime.now(UTC)
            )
            lake.table(tables.PREDICTIONS).upsert(forecasts)

    return for_each_batch(features.eligible_readings(readings), score_batch, progress)


def get_current_forecasts(lake: Lakehouse, version: str) -> DataFrame:
    """Return the stored next-interval forecast and features for each meter's latest streamed reading."""
    next_start = utc.add_minutes("interval_start_utc", INTERVAL_MINUTES)
    predictions = lake.read(tables.PREDICTIONS).filter(col("model_version") == version)
    return (
        features.scoring_rows(lake.read(tables.RECENT_READINGS))
        .filter("is_scorable")
        .withColumn("interval_start_utc", next_start)
        .join(predictions, ["meter_id", "interval_start_utc"])
    )


def _to_join_side(
    df: DataFrame, side: str, source_id_column: str, kwh_column: str
) -> DataFrame:
    return df.select(
        utc.date_of("interval_start_utc").alias("reading_date"),
        "interval_start_utc",
        "meter_id",
        lit(side).alias("side"),
        col(source_id_column).alias("source_id"),
        col(kwh_column).alias("kwh"),
    )


def _select_join_side(
    df: DataFrame, side: str, source_id_column: str, kwh_column: str
) -> DataFrame:
    side_rows = df.filter(col("side") == side)
    return side_rows.select(
        *_JOIN_KEYS,
        col("source_id").alias(source_id_column),
        col("kwh").alias(kwh_column),
    )


def stream_forecast_error(
    lake: Lakehouse, predictions: DataFrame, readings: DataFrame, progress: Progress
) -> StreamingQuery:
    """Join forecasts to actual readings by meter and interval, and write each pair with its error.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict its state.
    Both sides are buffered in a date-partitioned table instead, and a batch reads only its own dates.
    """
    forecast_side = ("FORECAST", "model_version", "prediction_kwh")
    reading_side = ("READING", "event_id", "consumption_kwh")

    def join_batch(batch: DataFrame, _: int) -> None:
        buffer_table = lake.table(tables.FORECAST_SIDES)
        buffer_table.insert_missing(batch)
        buffered_rows = buffer_table.read_near(batch, _JOIN_KEYS)
        pairs = joins.union_all(
            _select_join_side(batch, *forecast_side).join(
                _select_join_side(buffered_rows, *reading_side), _JOIN_KEYS
            ),
            _select_join_side(buffered_rows, *forecast_side).join(
                _select_join_side(batch, *reading_side), _JOIN_KEYS
            ),
        )
        error = col("prediction_kwh") - col("consumption_kwh")
        with staged(pairs.withColumn("error_kwh", error)) as pairs:
            lake.table(tables.FORECAST_PAIRS).insert_missing(pairs)

    actual_readings = readings.filter(metering.is_actual())
    combined_stream = _to_join_side(predictions, *forecast_side).unionByName(
        _to_join_side(actual_readings, *reading_side)
    )
    return for_each_batch(combined_stream, join_batch, progress)
