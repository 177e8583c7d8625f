"""DuckDB reference queries for the data quality plans."""

from wattledger.event import FIELDS, Field
from wattledger.plans import common_sql as sql
from wattledger.plans.forecasting_sql import FORECAST_ERROR

_TYPE_CHECKS = {
    "string": "kind = 'VARCHAR'",
    "int": "kind IN ('BIGINT', 'UBIGINT')",
    "double": "kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')",
    "boolean": "kind = 'BOOLEAN'",
    "timestamp": """kind = 'VARCHAR' AND TRY_CAST(text AS TIMESTAMPTZ) IS NOT NULL
        AND regexp_full_match(text, '[0-9-]{10}T[0-9:.]+(Z|[+-][0-9:]+)')""",
    "array<string>": "kind = 'ARRAY' AND len([k FOR k IN element_kinds IF k <> 'VARCHAR']) = 0",
}


def _field_audit(field: Field) -> str:
    value_expr = "text" if field.sql_type == "string" else "TRY_CAST(text AS DOUBLE)"
    constraints = ["true"]
    if field.allowed:
        constraints.append(f"{value_expr} IN ({', '.join(map(repr, field.allowed))})")
    if field.minimum is not None:
        constraints.append(f"{value_expr} >= {field.minimum}")
    if field.maximum is not None:
        constraints.append(f"{value_expr} <= {field.maximum}")
    type_check = f"({_TYPE_CHECKS[field.sql_type]})"
    return f"""
SELECT '{field.name}', count(*) FILTER (kind = 'NULL' AND {field.required}),
    count(*) FILTER (kind <> 'NULL' AND NOT {type_check}),
    count(*) FILTER ({type_check} AND NOT ({" AND ".join(constraints)}))
FROM (
    SELECT coalesce(json_type(body, '$.{field.name}'), 'NULL') AS kind,
        json_extract_string(body, '$.{field.name}') AS text,
        json_type(body, '$.{field.name}[*]') AS element_kinds
    FROM bodies WHERE json_type(body) = 'OBJECT'
)
"""


CONTRACT_AUDIT = f"""
WITH bodies AS MATERIALIZED (
    SELECT if(json_valid(raw_value), raw_value, 'null') AS body FROM bronze_readings
)
SELECT '(body)' AS field_name, 0 AS missing,
    count(*) FILTER (json_type(body) <> 'OBJECT') AS wrong_type, 0 AS bad_value
FROM bodies
UNION ALL {"UNION ALL".join(map(_field_audit, FIELDS))}
"""

QUARANTINE_REASONS = f"""
WITH held AS (
    SELECT {sql.date("quarantined_at")} AS quarantine_date, stream_key,
        list_distinct([code FOR code IN split(validation_reason, '; ') IF code <> '']) AS codes,
        count(*) OVER (PARTITION BY quarantine_date) AS day_rows
    FROM quarantined_readings
),
coded AS (
    SELECT *, count(*) OVER (PARTITION BY quarantine_date, reason_code, stream_key) AS key_rows
    FROM (SELECT *, unnest(codes) AS reason_code FROM held)
)
SELECT quarantine_date, reason_code, count(*) AS messages,
    count(*) FILTER (len(codes) = 1) AS sole_reason_messages,
    count(DISTINCT stream_key) AS meters,
    first(stream_key ORDER BY key_rows DESC, stream_key)
        FILTER (stream_key IS NOT NULL) AS top_stream_key,
    count(*) / max(day_rows) AS share
FROM coded
GROUP BY quarantine_date, reason_code
"""

LAYER_RECONCILIATION = f"""
WITH winners AS (
    SELECT stream_partition, stream_offset,
        event_id IN (SELECT event_id FROM interval_readings) AS is_stored
    FROM ({sql.LANDED_READINGS})
)
SELECT stream_key, count(*) AS bronze_rows, count(*) FILTER (reason <> '') AS invalid_rows,
    count(*) FILTER (reason = '' AND is_stored IS NULL) AS superseded_rows,
    count(*) FILTER (is_stored) AS replacing_rows, count(*) FILTER (NOT is_stored) AS inserted_rows,
    coalesce(sum(consumption_kwh) FILTER (is_stored IS NOT NULL), 0) AS kept_kwh
FROM ({sql.VALIDATED_BRONZE}) LEFT JOIN winners USING (stream_partition, stream_offset)
GROUP BY stream_key
"""

_VERSION_COLUMNS = """
event_id, stream_partition, stream_offset, ingested_at, meter_id, interval_start_utc,
consumption_kwh, demand_kw
"""

CORRECTION_HISTORY = f"""
WITH versions AS (
    SELECT 0 AS origin, {_VERSION_COLUMNS} FROM interval_readings
    UNION ALL
    SELECT 1, {_VERSION_COLUMNS} FROM ({sql.VALIDATED_BRONZE}) WHERE reason = ''
),
compared AS (
    SELECT *, row_number() OVER event AS place, lag(demand_kw) OVER event AS previous_kw,
        lag(interval_start_utc) OVER event AS previous_start_utc,
        lag(consumption_kwh) OVER event AS previous_kwh
    FROM versions
    WINDOW event AS (
        PARTITION BY event_id
        ORDER BY origin, ingested_at, CAST(stream_offset AS BIGINT), stream_partition
    )
)
SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY place) AS revision,
    stream_partition, stream_offset, ingested_at, meter_id, interval_start_utc, consumption_kwh,
    previous_start_utc, previous_kwh
FROM compared
WHERE consumption_kwh <> previous_kwh OR demand_kw <> previous_kw
    OR interval_start_utc <> previous_start_utc
"""

FORECAST_LINEAGE = f"""
SELECT model_version, p.meter_id, p.interval_start_utc, prediction_kwh, event_id, stream_partition,
    stream_offset,
    CASE WHEN ingested_at <= scored_at THEN 'TRACED' WHEN ingested_at > scored_at THEN 'RESTATED'
        ELSE 'UNTRACED' END AS lineage
FROM meter_predictions p
LEFT JOIN ({sql.ELIGIBLE_READINGS}) r ON r.meter_id = p.meter_id
    AND r.interval_start_utc + INTERVAL 15 MINUTES = p.interval_start_utc
QUALIFY 1 = row_number() OVER (
    PARTITION BY model_version, p.meter_id, p.interval_start_utc ORDER BY event_id DESC
)
"""

_SLOT = sql.slot("interval_start_utc")

METER_COMPLETENESS = f"""
WITH usable AS (SELECT DISTINCT meter_id, {_SLOT} AS slot FROM ({sql.ELIGIBLE_READINGS})),
runs AS (
    SELECT meter_id, count(*) AS length
    FROM (SELECT *, slot - row_number() OVER (PARTITION BY meter_id ORDER BY slot) AS run
        FROM usable)
    GROUP BY meter_id, run
),
meters AS (
    SELECT meter_id, min({_SLOT}) AS low, max({_SLOT}) AS high,
        count(DISTINCT {_SLOT}) AS observed_slots, {sql.LATEST_SLOT} AS latest
    FROM interval_readings
    GROUP BY meter_id
)
SELECT meter_id, to_timestamp(low * 900) AS first_slot, to_timestamp(high * 900) AS last_slot,
    observed_slots, latest - low + 1 AS expected_slots,
    observed_slots / expected_slots AS completeness, (latest - high) * 15 AS stale_minutes,
    coalesce(longest, 0) AS longest_run, longest_run >= 98 AS can_train
FROM meters
LEFT JOIN (SELECT meter_id, max(length) AS longest FROM runs GROUP BY meter_id) USING (meter_id)
"""

READING_GAPS = f"""
WITH seen AS (SELECT DISTINCT meter_id, {_SLOT} AS slot FROM interval_readings),
expected AS (
    SELECT meter_id, unnest(generate_series(min(slot), {sql.LATEST_SLOT})) AS slot
    FROM seen GROUP BY meter_id
),
missing AS (
    SELECT *, slot - row_number() OVER (PARTITION BY meter_id ORDER BY slot) AS gap
    FROM expected ANTI JOIN seen USING (meter_id, slot)
),
waiting AS (
    SELECT DISTINCT meter_id, {sql.slot("read_at")} - 1 AS slot, true AS is_waiting
    FROM outbound_readings
)
SELECT meter_id, to_timestamp(min(slot) * 900) AS gap_start,
    to_timestamp(max(slot) * 900) AS gap_end, count(*) AS missing_slots,
    max(slot) = {sql.LATEST_SLOT} AS is_open, count(is_waiting) AS waiting_slots
FROM missing LEFT JOIN waiting USING (meter_id, slot)
GROUP BY meter_id, gap
"""

ESTIMATE_MISSING_INTERVALS = f"""
WITH seen AS MATERIALIZED (
    SELECT meter_id, {_SLOT} AS slot, avg(consumption_kwh) FILTER (quality_code = 'ACTUAL') AS kwh
    FROM interval_readings GROUP BY ALL
),
missing AS (
    SELECT meter_id, unnest(generate_series(min(slot), max(slot))) AS slot
    FROM seen GROUP BY meter_id
    EXCEPT SELECT meter_id, slot FROM seen
)
SELECT m.meter_id, to_timestamp(m.slot * 900) AS interval_start_utc,
    {sql.tariff_band("interval_start_utc")} AS tariff_code,
    (a.kwh * (b.slot - m.slot) + b.kwh * (m.slot - a.slot)) / (b.slot - a.slot) AS estimated_kwh,
    b.slot - a.slot - 1 AS gap_slots
FROM missing m
ASOF JOIN seen a ON a.meter_id = m.meter_id AND m.slot > a.slot
ASOF JOIN seen b ON b.meter_id = m.meter_id AND m.slot < b.slot
WHERE gap_slots <= 8 AND estimated_kwh IS NOT NULL
"""

_HEALTH = f"""
WITH resume AS ({sql.LOADER_RESUME_POINTS}),
landed AS (
    SELECT stream_partition, count(*) AS all_rows,
        count(*) FILTER (reason <> '' OR quarantined_at IS NOT NULL) AS bad_rows
    FROM ({sql.VALIDATED_BRONZE})
    LEFT JOIN quarantined_readings USING (stream_partition, stream_offset)
    GROUP BY stream_partition
),
behind AS (
    SELECT stream_partition, max(stream_offset) AS head_offset,
        count(DISTINCT stream_offset) FILTER (is_waiting) AS waiting,
        min(appended_at) FILTER (is_waiting) AS oldest_waiting_at
    FROM (
        SELECT *, resume_offset IS NULL OR stream_offset > resume_offset AS is_waiting
        FROM stream_messages LEFT JOIN resume USING (stream_partition)
    )
    GROUP BY stream_partition
)
SELECT stream_partition, coalesce(all_rows, 0) AS bronze_rows,
    coalesce(bad_rows, 0) AS quarantined_rows, bad_rows / all_rows AS quarantine_rate,
    resume_offset, head_offset, coalesce(waiting, 0) AS lag_messages, oldest_waiting_at,
    committed_at
FROM landed FULL JOIN behind USING (stream_partition) FULL JOIN resume USING (stream_partition)
"""

INGEST_HEALTH = f"SELECT * EXCLUDE (committed_at) FROM ({_HEALTH})"

OPERATIONS_ALERTS = f"""
WITH health AS MATERIALIZED (
    SELECT *, (SELECT epoch_us(max(appended_at)) FROM stream_messages) AS now FROM ({_HEALTH})
),
waits AS (SELECT *, (now - epoch_us(oldest_waiting_at)) / 60e6 AS minutes FROM health),
growth AS (
    SELECT model_version,
        last(mae ORDER BY forecast_date) / nullif(first(mae ORDER BY forecast_date), 0) AS ratio
    FROM ({FORECAST_ERROR}) WHERE mae IS NOT NULL GROUP BY model_version
)
SELECT 'CONSUMER_LAG' AS alert, stream_partition AS subject, minutes AS measure
FROM waits WHERE minutes > 15
UNION ALL
SELECT 'CONSUMER_STALLED', stream_partition, lag_messages FROM health
WHERE lag_messages > 0 AND (committed_at IS NULL OR now - epoch_us(committed_at) > 15 * 60e6)
UNION ALL
SELECT 'QUARANTINE_RATE', stream_partition, quarantine_rate FROM health WHERE quarantine_rate > 0.03
UNION ALL
SELECT 'MODEL_DRIFT', model_version, ratio FROM growth WHERE ratio > 1.25
"""
