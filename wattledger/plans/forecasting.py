"""Plans for feature engineering, training, scoring and forecast evaluation."""

from datetime import datetime, timedelta

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattledger.event import INTERVALS_PER_HOUR
from wattledger.functions import utc
from wattledger.jobs import forecast, registry
from wattledger.models import forecaster
from wattledger.operators import evaluation, features, splits
from wattledger.plans.sandbox import DEFAULT_RUN_TIME, sandbox
from wattledger.scratch import checkpoint
from wattledger.sources import tables
from wattledger.sources.lakehouse import Lakehouse
from wattledger.sources.snapshot import Snapshot


def _load_examples(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Build and checkpoint the training examples for reuse, keeping only `columns` if given."""
    examples = features.training_examples(Snapshot(spark, folder).read(tables.SILVER))
    return checkpoint(examples.select(*columns) if columns else examples)


def _load_scoring_readings(
    spark: SparkSession, folder: str, run_at: datetime
) -> DataFrame:
    readings = Snapshot(spark, folder).read(tables.SILVER)
    return features.select_scoring_history(readings, run_at - features.DEFAULT_LOOKBACK)


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feature table, and return its rows with their event ids."""
    lake = sandbox(Snapshot(spark, folder), mount=[tables.SILVER])
    return forecast.refresh_features(lake).select(*features.TRAINING_COLUMNS)


def scoring_features(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each meter's latest eligible reading with its scoring features."""
    eligible = features.eligible_readings(_load_scoring_readings(spark, folder, run_at))
    return features.scoring_rows(eligible).select(
        "meter_id",
        "event_id",
        "interval_start_utc",
        *features.FEATURE_COLUMNS,
        "is_scorable",
    )


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Describe the train/test split at the approximate 80th percentile of interval start time."""
    split = splits.split_approximately(
        _load_examples(spark, folder, "meter_id", "interval_start_utc")
    )
    splits.training_side(split)
    return splits.describe_split(split)


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each example's category indexes (fitted on the training set) and its 13 features."""
    split = splits.split_exactly(_load_examples(spark, folder))
    encoder = forecaster.fit_encoder(split.filter(splits.is_training()))
    return encoder.transform(split).select(
        "event_id",
        "is_test",
        *[col(index_col).cast("int") for index_col in forecaster.CATEGORY_INDEXES],
        vector_to_array("features").alias("features"),
    )


def evaluate_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate four naive baseline forecasts on the test set."""
    required_columns = (
        "consumption_kwh",
        "rolling_4_kwh",
        "lag_96_kwh",
        features.TARGET,
    )
    examples = _load_examples(spark, folder, "interval_start_utc", *required_columns)
    return evaluation.evaluate_baselines(splits.split_exactly(examples))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the drift of each measurement feature between the training and test periods."""
    examples = _load_examples(
        spark, folder, "interval_start_utc", *evaluation.DRIFT_INPUTS
    )
    return evaluation.feature_drift(splits.split_exactly(examples))


def train_forecaster(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Train and save the production model, and return its test predictions with MAE and RMSE."""
    lake = sandbox(Snapshot(spark, folder), mount=[tables.SILVER])
    run = forecast.train(lake, f"{lake.location}/models", run_at)
    return run.test_predictions.withColumns(
        {"mae": lit(run.mae), "rmse": lit(run.rmse)}
    )


def score_next_interval(
    spark: SparkSession,
    folder: str,
    run_at: datetime = DEFAULT_RUN_TIME,
    model_path: str | None = None,
) -> DataFrame:
    """Score with a saved model, training one if none is given, and return this run's forecasts."""
    lake = sandbox(
        Snapshot(spark, folder), load=[tables.PREDICTIONS], mount=[tables.SILVER]
    )
    if model_path is None:
        model_path = forecast.train(lake, f"{lake.location}/models", run_at).model_path
    run = forecast.score(lake, model_path, forecast.DEFAULT_VERSION, run_at)
    return run.forecasts.select(*tables.PREDICTIONS.columns)


def promote_model(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run a champion/challenger comparison of yesterday's and today's models.

    Score with the approved model and return the test results for both.
    """
    lake = sandbox(
        Snapshot(spark, folder), load=[tables.PREDICTIONS], mount=[tables.SILVER]
    )
    model_dir = f"{lake.location}/models"
    yesterday = run_at - timedelta(days=1)
    history = lake.read(tables.SILVER).filter(
        col("ingested_at") < utc.timestamp_literal(yesterday)
    )
    lake_yesterday = Lakehouse(
        spark, lake.namespace, lake.location, {tables.SILVER: history}
    )

    registry.register(
        lake,
        forecast.train(lake_yesterday, model_dir, yesterday),
        "candidate-v1",
        yesterday,
    )
    test_results = registry.register(
        lake, forecast.train(lake, model_dir, run_at), "candidate-v2", run_at
    )
    registry.score_approved(lake, run_at)
    return test_results.join(lake.read(tables.MODEL_REGISTRY), "model_version").select(
        "model_version",
        "event_id",
        "meter_id",
        features.TARGET,
        "prediction_kwh",
        "train_rows",
        "mae",
        "rmse",
        "is_approved",
    )


def merge_predictions(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Upsert the last-value fallback forecast, and return the whole predictions table."""
    lake = sandbox(
        Snapshot(spark, folder), load=[tables.PREDICTIONS], mount=[tables.SILVER]
    )
    forecast.score_last_value(lake, run_at)
    return lake.read(tables.PREDICTIONS)


def forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the error and bias of stored forecasts by model version and day."""
    snapshot = Snapshot(spark, folder)
    predictions = snapshot.read(tables.PREDICTIONS)
    readings = snapshot.read(tables.SILVER)
    return evaluation.forecast_error(predictions, readings)


def compare_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each pair of model versions on the meter intervals that both predicted."""
    snapshot = Snapshot(spark, folder)
    predictions = snapshot.read(tables.PREDICTIONS)
    readings = snapshot.read(tables.SILVER)
    return evaluation.compare_model_versions(predictions, readings)


def backtest_daily_retraining(
    spark: SparkSession, folder: str, days: int = 2
) -> DataFrame:
    """Backtest the last `days` days, retraining for each on only the data available before it."""
    return forecaster.backtest(_load_examples(spark, folder), forecaster.Ridge(), days)


def forecast_next_hour(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Recursively forecast the next four intervals (one hour) for each meter."""
    examples = _load_examples(spark, folder, features.TARGET, *features.FEATURE_COLUMNS)
    splits.require_examples(examples)
    model = forecaster.fit_forecaster(examples, forecaster.Ridge())
    readings = _load_scoring_readings(spark, folder, run_at)
    return forecaster.roll_forward(model, readings, INTERVALS_PER_HOUR)
