"""DuckDB reference queries for the forecasting plans that do not use a fitted model."""

from wattledger.operators.evaluation import DRIFT_INPUTS
from wattledger.operators.features import FEATURE_COLUMNS, NUMERIC_FEATURES
from wattledger.plans import common_sql as sql

_START = sql.utc_timestamp("interval_start_utc")

_WITH_FEATURES = f"""
SELECT *, {sql.date("interval_start_utc")} AS reading_date,
    lead(consumption_kwh) OVER meter AS target_next_kwh,
    lead(interval_start_utc) OVER meter AS target_start_utc,
    lag(consumption_kwh, 1) OVER meter AS lag_1_kwh,
    lag(consumption_kwh, 4) OVER meter AS lag_4_kwh,
    lag(consumption_kwh, 96) OVER meter AS lag_96_kwh,
    avg(consumption_kwh) OVER (meter ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_4_kwh,
    CAST(hour({_START}) AS INTEGER) AS hour,
    CAST(dayofweek({_START}) + 1 AS INTEGER) AS day_of_week,
    CAST(isodow({_START}) > 5 AS INTEGER) AS is_weekend
FROM ({sql.ELIGIBLE_READINGS})
WINDOW meter AS (PARTITION BY meter_id ORDER BY interval_start_utc, event_id)
"""

EXAMPLES = f"""
SELECT * FROM ({_WITH_FEATURES})
WHERE tariff_code IS NOT NULL AND customer_segment IS NOT NULL
    AND {" AND ".join(f"NOT isnan({name})" for name in ("target_next_kwh", *NUMERIC_FEATURES))}
"""


def split(source: str) -> str:
    """Add `is_test` to `source`, true for rows at or after the 80th percentile of start time."""
    return f"""
SELECT *, 5 * count(*) OVER (ORDER BY interval_start_utc) >= 4 * count(*) OVER () AS is_test
FROM ({source})
"""


TRAINING_FEATURES = f"""
SELECT event_id, meter_id, interval_start_utc, reading_date, target_next_kwh, {", ".join(FEATURE_COLUMNS)}
FROM ({EXAMPLES})
"""

SCORING_ROWS = f"""
SELECT *, temperature_c + humidity_pct + voltage_v IS NOT NULL AS is_scorable
FROM ({_WITH_FEATURES})
WHERE target_start_utc IS NULL AND lag_96_kwh IS NOT NULL
"""

SCORING_FEATURES = f"""
SELECT meter_id, event_id, interval_start_utc, {", ".join(FEATURE_COLUMNS)}, is_scorable
FROM ({SCORING_ROWS})
"""


def _category_codes(column: str) -> str:
    return f"""
SELECT {column}, row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS code
FROM examples WHERE NOT is_test GROUP BY {column}
"""


ENCODE_FEATURES = f"""
WITH examples AS MATERIALIZED ({split(EXAMPLES)}),
tariffs AS ({_category_codes("tariff_code")}),
segments AS ({_category_codes("customer_segment")}),
coded AS (
    SELECT examples.*,
        CAST(coalesce(tariffs.code, (SELECT count(*) FROM tariffs)) AS INTEGER) AS tariff_index,
        CAST(coalesce(segments.code, (SELECT count(*) FROM segments)) AS INTEGER) AS segment_index
    FROM examples LEFT JOIN tariffs USING (tariff_code) LEFT JOIN segments USING (customer_segment)
)
SELECT event_id, is_test, tariff_index, segment_index,
    [{", ".join(NUMERIC_FEATURES)}, tariff_index, segment_index] AS features
FROM coded
"""

EVALUATE_BASELINES = f"""
WITH examples AS MATERIALIZED ({split(EXAMPLES)}),
errors AS (
    SELECT baseline, event_id, target_next_kwh - CASE baseline
        WHEN 'LAST_VALUE' THEN consumption_kwh
        WHEN 'ROLLING_MEAN' THEN rolling_4_kwh
        WHEN 'PREVIOUS_DAY' THEN lag_96_kwh
        ELSE (SELECT avg(target_next_kwh) FROM examples WHERE NOT is_test) END AS error
    FROM (VALUES ('LAST_VALUE'), ('ROLLING_MEAN'), ('PREVIOUS_DAY'), ('TRAINING_MEAN')) b (baseline)
    LEFT JOIN examples ON is_test
)
SELECT baseline, count(event_id) AS test_rows, avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM errors
GROUP BY baseline
"""

FEATURE_DRIFT = f"""
WITH observed AS MATERIALIZED (
    UNPIVOT (SELECT is_test, {", ".join(DRIFT_INPUTS)} FROM ({split(EXAMPLES)}))
    ON {", ".join(DRIFT_INPUTS)} INTO NAME feature VALUE value
),
edges AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted
        FROM observed WHERE NOT is_test GROUP BY feature)
),
binned AS (
    SELECT feature, is_test, value, len([edge FOR edge IN edges IF edge < value]) AS own_bin
    FROM observed JOIN edges USING (feature)
),
shares AS (
    SELECT feature, bin,
        avg(value) FILTER (NOT is_test) AS train_mean, avg(value) FILTER (is_test) AS test_mean,
        (count(*) FILTER (own_bin = bin AND NOT is_test) + 1)
            / (count(*) FILTER (NOT is_test) + 10) AS train_share,
        (count(*) FILTER (own_bin = bin AND is_test) + 1)
            / (count(*) FILTER (is_test) + 10) AS test_share
    FROM (SELECT *, unnest(range(10)) AS bin FROM binned)
    GROUP BY feature, bin
)
SELECT feature, max(train_mean) AS train_mean, max(test_mean) AS test_mean,
    sum((test_share - train_share) * ln(test_share / train_share)) AS psi
FROM shares
GROUP BY feature
"""

MERGE_PREDICTIONS = f"""
WITH fallback AS (
    SELECT 'baseline' AS model_version, meter_id,
        interval_start_utc + INTERVAL 15 MINUTES AS interval_start_utc,
        greatest(consumption_kwh, 0) AS prediction_kwh, {sql.RUN_TIME} AS scored_at
    FROM ({SCORING_ROWS})
)
SELECT * FROM fallback
UNION ALL
SELECT * FROM meter_predictions
ANTI JOIN fallback USING (model_version, meter_id, interval_start_utc)
"""

_ERRORS = """
SELECT *, prediction_kwh - (
    SELECT sum(consumption_kwh) FROM interval_readings r
    WHERE r.meter_id = p.meter_id AND r.interval_start_utc = p.interval_start_utc
) AS error
FROM meter_predictions p
"""

FORECAST_ERROR = f"""
SELECT model_version, {sql.date("interval_start_utc")} AS forecast_date, count(*) AS forecasts,
    count(error) AS matched, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    avg(error) AS bias
FROM ({_ERRORS})
GROUP BY ALL
"""

COMPARE_MODEL_VERSIONS = f"""
WITH errors AS MATERIALIZED (SELECT * FROM ({_ERRORS}) WHERE error IS NOT NULL)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS shared_cases,
    count(DISTINCT meter_id) AS meters,
    avg(abs(a.error)) AS mae_a, sqrt(avg(a.error * a.error)) AS rmse_a,
    avg(abs(b.error)) AS mae_b, sqrt(avg(b.error * b.error)) AS rmse_b
FROM errors a JOIN errors b USING (meter_id, interval_start_utc)
WHERE a.model_version < b.model_version
GROUP BY ALL
"""
