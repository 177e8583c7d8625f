"""Features for the next-interval forecast, shared by training and scoring.

Lags are row offsets over a meter's eligible readings, not time offsets, so gaps shift them.
"""

from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, desc, forall, isnotnull, lead

from wattledger.functions import metering, utc
from wattledger.operators.joins import look_up
from wattledger.operators.ordered import OrderedGroups, top_per_group
from wattledger.scratch import checkpoint

# Lags of one interval, one hour and one day, and the window size of the rolling mean.
LAGS = (1, 4, 96)
ROLLING_READINGS = 4
MIN_SCORING_READINGS = max(LAGS) + 1
MIN_TRAINING_READINGS = MIN_SCORING_READINGS + 1
# Covers all the readings needed to score a meter that reports regularly.
DEFAULT_LOOKBACK = timedelta(days=2)

# Model features, in feature vector order.
HISTORY_FEATURES = ("lag_1_kwh", "lag_4_kwh", "lag_96_kwh", "rolling_4_kwh")
CALENDAR_FEATURES = ("hour", "day_of_week", "is_weekend")
SENSOR_FEATURES = ("temperature_c", "humidity_pct", "voltage_v")
NUMERIC_FEATURES = (
    *HISTORY_FEATURES,
    *CALENDAR_FEATURES,
    *SENSOR_FEATURES,
    "demand_kw",
)
CATEGORICAL_FEATURES = ("tariff_code", "customer_segment")
FEATURE_COLUMNS = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
TARGET = "target_next_kwh"

READING_KEYS = ("event_id", "meter_id", "interval_start_utc")
TRAINING_COLUMNS = (*READING_KEYS, "reading_date", TARGET, *FEATURE_COLUMNS)

_TIME_ORDER = ("interval_start_utc", "event_id")


def eligible_readings(readings: DataFrame) -> DataFrame:
    """Filter to measured readings from in-service meters and select the columns the model needs."""
    value_columns = (
        "consumption_kwh",
        *SENSOR_FEATURES,
        "demand_kw",
        *CATEGORICAL_FEATURES,
    )
    return readings.filter(metering.is_eligible()).select(*READING_KEYS, *value_columns)


def calendar_features(interval_start: Column | str) -> dict[str, Column]:
    """Build the calendar features for an interval."""
    return {
        "hour": utc.hour_of(interval_start),
        "day_of_week": utc.day_of_week(interval_start),
        "is_weekend": utc.is_weekend(interval_start),
    }


def history_features(get_lagged_kwh: Callable[[int], Column]) -> dict[str, Column]:
    """Build the lag and rolling mean features, given a function that maps a lag to consumption."""
    recent = [get_lagged_kwh(lag) for lag in range(ROLLING_READINGS, 0, -1)]
    rolling = {
        f"rolling_{ROLLING_READINGS}_kwh": reduce(add, recent) / ROLLING_READINGS
    }
    return {f"lag_{lag}_kwh": get_lagged_kwh(lag) for lag in LAGS} | rolling


def required_lags() -> set[int]:
    """Return the lags required by `history_features`."""
    return {*LAGS, *range(1, ROLLING_READINGS + 1)}


def training_examples(readings: DataFrame) -> DataFrame:
    """Build training examples from readings with all features and a next reading as the target.

    In addition to `TRAINING_COLUMNS`, each row has its own `consumption_kwh` and the target's
    timestamp, `target_start_utc`. Incomplete readings are dropped last, so they still provide lag
    and lead values for other rows.
    """

    def with_history_and_target(df: DataFrame, window: WindowSpec) -> DataFrame:
        history = history_features(
            lambda lag: F.lag("consumption_kwh", lag).over(window)
        )
        target = {
            TARGET: lead("consumption_kwh").over(window),
            "target_start_utc": lead("interval_start_utc").over(window),
        }
        return df.withColumns(history | target)

    eligible = eligible_readings(readings)
    by_meter = OrderedGroups.measure(readings, ["meter_id"], _TIME_ORDER)
    return (
        by_meter.with_neighbours(
            eligible, with_history_and_target, before=max(LAGS), after=1
        )
        .withColumns(calendar_features("interval_start_utc"))
        .withColumn("reading_date", utc.date_of("interval_start_utc"))
        .dropna(subset=[TARGET, *FEATURE_COLUMNS])
        .select(*TRAINING_COLUMNS, "consumption_kwh", "target_start_utc")
    )


def select_scoring_history(readings: DataFrame, since: datetime) -> DataFrame:
    """Select eligible readings from the date of `since`, plus older ones for meters with too few.

    Scoring this subset gives the same result as scoring all readings, regardless of `since`. Most
    meters report regularly, so even with years of history, little more than a count per meter is
    shuffled.
    """
    eligible = readings.filter(metering.is_eligible())
    is_recent = col("reading_date") >= utc.date_of(utc.timestamp_literal(since))
    counts = eligible.groupBy("meter_id").agg(count_if(is_recent).alias("recent"))
    sparse_meters = checkpoint(counts.filter(col("recent") < MIN_SCORING_READINGS))
    older_readings = look_up(eligible.filter(~is_recent), sparse_meters, ["meter_id"])
    return eligible.filter(is_recent).unionByName(older_readings)


def _newest_first() -> list[Column]:
    return [desc(name) for name in _TIME_ORDER]


def scoring_history(eligible: DataFrame) -> DataFrame:
    """Return each meter's latest readings, up to `MIN_SCORING_READINGS`, ranked by `recency`."""
    return top_per_group(
        eligible, ["meter_id"], _newest_first(), MIN_SCORING_READINGS, "recency"
    )


def latest_with_lags(eligible: DataFrame, lags: Iterable[int]) -> DataFrame:
    """Return the latest reading of each meter with a full history, adding `kwh_back_<lag>`."""
    window = Window.partitionBy("meter_id").orderBy(*_newest_first())
    lag_columns = {
        f"kwh_back_{n}": lead("consumption_kwh", n).over(window) for n in lags
    }
    has_history = lead("recency", MIN_SCORING_READINGS - 1).over(window).isNotNull()
    return (
        scoring_history(eligible)
        .withColumns(lag_columns | {"has_history": has_history})
        .filter(col("has_history"))
        .drop("recency", "has_history")
    )


def is_scorable() -> Column:
    """Check that all sensor features are non-null, as they are in every training example."""
    return forall(array(*SENSOR_FEATURES), isnotnull)


def scoring_rows(eligible: DataFrame) -> DataFrame:
    """Return each meter's latest eligible reading with its features and `is_scorable` flag."""
    lags = sorted(required_lags())
    return (
        latest_with_lags(eligible, lags)
        .withColumns(history_features(lambda lag: col(f"kwh_back_{lag}")))
        .withColumns(
            calendar_features("interval_start_utc") | {"is_scorable": is_scorable()}
        )
        .drop(*[f"kwh_back_{lag}" for lag in lags])
    )
