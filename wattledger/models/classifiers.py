"""Risk classifiers trained on labelled history and scored on a time-based holdout set."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    try_divide,
    when,
)

from wattledger.event import INTERVAL_MINUTES
from wattledger.functions import metering, utc
from wattledger.operators import splits
from wattledger.operators.features import READING_KEYS
from wattledger.scratch import checkpoint

_WATTS_PER_KW = 1_000


def _finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < float("inf"), value)


def _fit_and_score_holdout(
    labelled: DataFrame,
    label_column: str,
    features: dict[str, Column],
    score_column: str,
) -> DataFrame:
    """Fit a logistic regression on the earlier rows, and return the later rows with their scores.

    Missing features are imputed with the training mean, so they favour neither class. Class
    weights are balanced because the positive class is rare, so a score ranks risk but is not a
    calibrated probability.
    """
    feature_columns = [
        _finite_or_null(feature).alias(name) for name, feature in features.items()
    ]
    split = splits.split_exactly(
        checkpoint(labelled.select(*READING_KEYS, label_column, *feature_columns))
    )
    training = splits.training_side(split)
    positive_rate, *means = training.agg(
        avg(col(label_column).cast("int")), *map(avg, features)
    ).first()
    imputed = [
        coalesce(name, lit(mean or 0.0))
        for name, mean in zip(features, means, strict=True)
    ]
    feature_vector = array_to_vector(array(*imputed))

    holdout = split.filter("is_test")
    if positive_rate in (0.0, 1.0):
        return holdout.select(
            "event_id", "meter_id", label_column, lit(positive_rate).alias(score_column)
        )
    model = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4).fit(
        training.select(
            feature_vector.alias("features"),
            col(label_column).cast("double").alias("label"),
            when(col(label_column), 0.5 / positive_rate)
            .otherwise(0.5 / (1 - positive_rate))
            .alias("weight"),
        )
    )
    return model.transform(holdout.withColumn("features", feature_vector)).select(
        "event_id",
        "meter_id",
        label_column,
        vector_to_array("probability")[1].alias(score_column),
    )


def tamper_scores(readings: DataFrame) -> DataFrame:
    """Score holdout readings for tampering, using only their electrical measurements.

    A bypassed meter records less power than its own voltage and current imply, and interference
    with the measurement tends to lower the power factor.
    """
    implied_watts = col("voltage_v") * col("current_a") * F.abs("power_factor")
    recorded_share = try_divide(col("demand_kw") * _WATTS_PER_KW, implied_watts)
    features = {
        "unrecorded_share": when(recorded_share > 1, 0.0).otherwise(1 - recorded_share),
        "power_factor": F.abs("power_factor"),
    }
    labelled = readings.filter(col("tamper_flag").isNotNull())
    return _fit_and_score_holdout(labelled, "tamper_flag", features, "tamper_score")


def outage_examples(readings: DataFrame) -> DataFrame:
    """Label outage-free readings with `outage_next`, derived from the meter's next interval."""
    previous_start = utc.add_minutes("interval_start_utc", -INTERVAL_MINUTES)
    labels = readings.groupBy(
        "meter_id", previous_start.alias("interval_start_utc")
    ).agg((count_if(metering.is_outage()) > 0).alias("outage_next"))
    outage_free = readings.filter(col("outage_minutes") == 0)
    return outage_free.join(labels, ["meter_id", "interval_start_utc"])


def outage_scores(readings: DataFrame) -> DataFrame:
    """Score holdout readings for an outage in the next interval.

    Voltage and frequency are used as features because they tend to drop before an outage.
    """
    features = {"voltage_v": col("voltage_v"), "frequency_hz": col("frequency_hz")}
    return _fit_and_score_holdout(
        outage_examples(readings), "outage_next", features, "outage_score"
    )
