"""DuckDB SQL fragments shared by the `_sql` modules.

The SQL reads a snapshot's exports as views named after their files. It is written for clarity, with
plain windows and joins, and shares no logic with the Spark code that it checks.
"""

from wattledger.event import EVENT_COLUMNS


def utc_timestamp(timestamp: str) -> str:
    """Convert a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def date(timestamp: str) -> str:
    """Extract the UTC date from a timestamp."""
    return f"CAST({utc_timestamp(timestamp)} AS DATE)"


def slot(timestamp: str) -> str:
    """Convert a timestamp to its 15-minute slot index since the Unix epoch."""
    return f"CAST(floor(epoch_us({timestamp}) / 900e6) AS BIGINT)"


def tariff_band(timestamp: str) -> str:
    """Map a timestamp to its time-of-use band."""
    hour = f"hour({utc_timestamp(timestamp)})"
    return f"""CASE WHEN {hour} < 7 OR {hour} > 21 THEN 'OFF_PEAK'
        WHEN {hour} < 17 THEN 'SHOULDER' ELSE 'PEAK' END"""


def decimal(value: str) -> str:
    """Cast a double to a decimal via its shortest string representation."""
    return f"CAST(CAST({value} AS VARCHAR) AS DECIMAL(30, 14))"


def as_double(value: str) -> str:
    """Cast a decimal to the nearest double."""
    return f"CAST(CAST({value} AS VARCHAR) AS DOUBLE)"


def rounded(value: str, scale: int) -> str:
    """Round a double half up using its decimal representation."""
    return as_double(f"round({decimal(value)}, {scale})")


def rounded_sum(value: str, scale: int) -> str:
    """Sum doubles as decimals and round half up."""
    return as_double(f"round(sum({decimal(value)}), {scale})")


def rounded_mean(value: str, scale: int) -> str:
    """Average doubles as decimals and round half up using integer arithmetic."""
    unscaled = (
        f"CAST(replace(CAST(sum({decimal(value)}) AS VARCHAR), '.', '') AS HUGEINT)"
    )
    divisor = f"(CAST(count({value}) AS HUGEINT) * {10 ** (14 - scale)})"
    return f"sign({unscaled}) * ((2 * abs({unscaled}) + {divisor}) // (2 * {divisor})) / 1e{scale}"


def _base64_bytes(text: str) -> str:
    stripped = f"regexp_replace({text}, '\\s', '', 'g')"
    char_class = "[A-Za-z0-9+/]"
    pattern = f"({char_class}{{4}})*({char_class}{{2}}(==)?|{char_class}{{3}}=?)?"
    padded = f"{stripped} || repeat('=', (4 - length({stripped}) % 4) % 4)"
    return f"CASE WHEN regexp_full_match({stripped}, '{pattern}') THEN TRY(from_base64({padded})) END"


DECODED_MESSAGES = f"""
SELECT *, nullif(TRY(decode(key_bytes)), '') AS stream_key, TRY(decode(body)) AS raw_value
FROM (
    SELECT *, {_base64_bytes("message_key")} AS key_bytes, {_base64_bytes("message_value")} AS body
    FROM stream_messages
)
"""

RESUME_POINTS = """
SELECT consumer_group, stream_partition, committed_at, CAST(last_offset AS BIGINT) AS resume_offset,
    max(CAST(last_offset AS BIGINT)) OVER commits AS largest_offset
FROM consumer_checkpoints
WINDOW commits AS (PARTITION BY consumer_group, stream_partition)
QUALIFY row_number() OVER (commits ORDER BY committed_at DESC, resume_offset DESC) = 1
"""

LOADER_RESUME_POINTS = (
    f"SELECT * FROM ({RESUME_POINTS}) WHERE consumer_group = 'bronze_loader'"
)


def _field(name: str, sql_type: str) -> str:
    json_type = f"json_type(body, '$.{name}')"
    text = f"json_extract_string(body, '$.{name}')"
    has_timezone = f"regexp_matches({text}, ':.*(Z|[+-][0-9:]+)$')"
    text_with_tz = f"CASE WHEN {has_timezone} THEN {text} ELSE {text} || 'Z' END"
    is_int = f"{json_type} IN ('BIGINT', 'UBIGINT')"
    expr_by_type = {
        "string": text,
        "int": f"CASE WHEN {is_int} THEN TRY_CAST({text} AS INTEGER) END",
        "double": f"CASE WHEN {is_int} OR {json_type} = 'DOUBLE' THEN TRY_CAST({text} AS DOUBLE) END",
        "boolean": f"CASE WHEN {json_type} = 'BOOLEAN' THEN {text} = 'true' END",
        "timestamp": f"""CASE WHEN {is_int} THEN to_timestamp(TRY_CAST({text} AS BIGINT))
            WHEN {json_type} = 'VARCHAR' THEN TRY_CAST({text_with_tz} AS TIMESTAMPTZ) END""",
        "array<string>": f"""CASE WHEN {json_type} = 'ARRAY'
            THEN json_extract_string(body, '$.{name}[*]') END""",
    }
    return f"{expr_by_type[sql_type]} AS {name}"


EVENT_FIELDS = ", ".join(EVENT_COLUMNS)


def validated_readings(source: str) -> str:
    """Parse and validate the rows of `source`, listing failed rules in `reason`."""
    fields = ",\n".join(
        _field(name, sql_type) for name, sql_type in EVENT_COLUMNS.items()
    )
    return f"""
SELECT *, concat_ws('; ',
    if(regexp_matches(raw_value, '[^ \\t\\r\\n]'), NULL, 'INVALID_JSON_OR_SCHEMA'),
    if(schema_version <> '2.0', 'UNSUPPORTED_SCHEMA_VERSION', NULL),
    if(event_id || meter_id || interval_start_utc || consumption_kwh || demand_kw IS NULL,
        'MISSING_REQUIRED_FIELD', NULL),
    if(event_type <> 'INTERVAL_READING', 'UNSUPPORTED_EVENT_TYPE', NULL),
    if(interval_minutes <> 15, 'INVALID_INTERVAL_MINUTES', NULL),
    if(consumption_kwh NOT BETWEEN 0 AND 1000 OR demand_kw < 0,
        'INVALID_CONSUMPTION_OR_DEMAND', NULL),
    if(power_factor NOT BETWEEN -1 AND 1, 'INVALID_POWER_FACTOR', NULL),
    if(epoch_us(interval_end_utc) - epoch_us(interval_start_utc) <> 900000000,
        'INVALID_INTERVAL_BOUNDARY', NULL),
    if(quality_code NOT IN ('ACTUAL', 'ESTIMATED', 'SUBSTITUTED', 'SUSPECT'),
        'INVALID_QUALITY_CODE', NULL)
) AS reason
FROM (
    SELECT * EXCLUDE (body), {fields}
    FROM (SELECT *, if(json_valid(raw_value), raw_value, NULL) AS body FROM {source})
)
"""


def deduplicated_readings(source: str) -> str:
    """Deduplicate the valid Bronze rows in `source` to one Silver row per event."""
    return f"""
SELECT {EVENT_FIELDS}, stream_partition, stream_offset, stream_key, ingested_at,
    {date("interval_start_utc")} AS reading_date, quality_code = 'ACTUAL' AS is_actual
FROM ({validated_readings(source)})
WHERE reason = ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingested_at DESC, CAST(stream_offset AS BIGINT) DESC, stream_partition DESC
)
"""


def interval_usage(source: str) -> str:
    """Aggregate the readings in `source` by meter and interval."""
    return f"""
SELECT {date("interval_start_utc")} AS reading_date, interval_start_utc, meter_id,
    service_point_id, region_code, feeder_id, transformer_id, customer_segment, tariff_code,
    sum(consumption_kwh) AS consumption_kwh,
    max(demand_kw) AS demand_kw,
    avg(voltage_v) AS avg_voltage_v,
    avg(power_factor) AS avg_power_factor,
    count(*) AS reading_count,
    count(*) FILTER (quality_code = 'ACTUAL') AS actual_reading_count,
    count(*) FILTER (quality_code = 'SUSPECT') AS suspect_reading_count,
    count(*) FILTER (tamper_flag) AS tamper_reading_count,
    count(*) FILTER (outage_minutes > 0) AS outage_reading_count
FROM {source}
GROUP BY ALL
"""


def daily_usage(source: str) -> str:
    """Aggregate energy by service point and day directly from the readings in `source`."""
    return f"""
SELECT {date("interval_start_utc")} AS reading_date,
    service_point_id, region_code, feeder_id, transformer_id,
    sum(consumption_kwh) AS total_kwh,
    coalesce(sum(consumption_kwh) FILTER (tariff_code = 'PEAK'), 0) AS peak_kwh,
    coalesce(sum(consumption_kwh) FILTER (tariff_code = 'OFF_PEAK'), 0) AS off_peak_kwh,
    max(demand_kw) AS max_demand_kw,
    count(DISTINCT (interval_start_utc, meter_id, customer_segment, tariff_code)) AS interval_count,
    count(*) FILTER (quality_code = 'ACTUAL') AS actual_interval_count,
    count(*) FILTER (tamper_flag) AS tamper_interval_count,
    15 * count(*) FILTER (outage_minutes > 0) AS outage_minutes
FROM {source}
GROUP BY ALL
"""


RUN_TIME = "TIMESTAMPTZ '2025-03-10 08:00:00+00'"
VALIDATED_BRONZE = validated_readings("bronze_readings")
LANDED_READINGS = deduplicated_readings("bronze_readings")
ELIGIBLE_READINGS = """
SELECT * FROM interval_readings WHERE quality_code = 'ACTUAL' AND meter_status = 'ACTIVE'
"""
LATEST_SLOT = f"(SELECT max({slot('interval_start_utc')}) FROM interval_readings)"
