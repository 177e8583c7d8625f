"""DuckDB reference queries for the messaging plans."""

from wattledger.plans import common_sql as sql

DECODE_MESSAGES = f"""
SELECT stream_partition, stream_offset, stream_key, raw_value,
    CASE WHEN message_value IS NULL THEN 'NO_VALUE' WHEN body IS NULL THEN 'BAD_BASE64'
        WHEN raw_value IS NULL THEN 'BAD_UTF8' ELSE 'OK' END AS decode_status
FROM ({sql.DECODED_MESSAGES})
"""

CLASSIFY_PAYLOADS = f"""
SELECT stream_partition, stream_offset,
    CASE WHEN raw_value IS NULL THEN 'UNDECODABLE' WHEN value IS NULL THEN 'TEXT'
        WHEN json_type(value) IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN json_type(value)
        WHEN json_type(value) = 'VARCHAR' THEN 'STRING'
        WHEN json_type(value) = 'NULL' THEN 'JSON_NULL' ELSE 'NUMBER' END AS payload_kind,
    CAST(CASE json_type(value) WHEN 'OBJECT' THEN len(json_keys(value))
        WHEN 'ARRAY' THEN json_array_length(value) END AS INTEGER) AS member_count,
    if(value IS NULL, raw_value, NULL) AS plain_text
FROM (SELECT *, if(json_valid(raw_value), raw_value, NULL) AS value FROM ({sql.DECODED_MESSAGES}))
"""

LATEST_OFFSETS = f"""
SELECT *, resume_offset < largest_offset AS is_rewound FROM ({sql.RESUME_POINTS})
"""

_BACKLOG = f"""
SELECT *, row_number() OVER (PARTITION BY stream_partition ORDER BY stream_offset) AS place,
    NOT EXISTS (
        FROM bronze_readings b
        WHERE b.stream_partition = waiting.stream_partition
            AND b.stream_offset = CAST(waiting.stream_offset AS VARCHAR)
    ) AS is_new
FROM (
    SELECT DISTINCT stream_partition, stream_offset, stream_key, raw_value
    FROM ({sql.DECODED_MESSAGES}) LEFT JOIN ({sql.LOADER_RESUME_POINTS}) USING (stream_partition)
    WHERE resume_offset IS NULL OR stream_offset > resume_offset
) waiting
"""

INGEST_BRONZE = f"""
SELECT stream_partition, stream_offset, stream_key, raw_value, ingested_at FROM bronze_readings
UNION ALL
SELECT stream_partition, CAST(stream_offset AS VARCHAR), stream_key, raw_value, {sql.RUN_TIME}
FROM ({_BACKLOG})
WHERE is_new AND place <= 100000
"""

DRAIN_BACKLOG = f"""
SELECT stream_partition, (place - 1) // 10000 + 1 AS batch_no, (place - 1) // 100000 + 1 AS run_no,
    count(*) AS messages, count(*) FILTER (is_new) AS landed,
    min(stream_offset) AS first_offset, max(stream_offset) AS last_offset
FROM ({_BACKLOG})
GROUP BY ALL
"""

_EVENTS = """
SELECT DISTINCT event_uid, topic, created_at, strlen(payload) AS payload_bytes FROM topic_events
"""

MESSAGE_SIZE_AUDIT = f"""
SELECT topic, (place - 1) // 250 + 1 AS batch_no, count(*) AS messages,
    CAST(sum(strlen(topic) + body_bytes) AS BIGINT) AS request_bytes,
    max(body_bytes) AS largest_body_bytes,
    count(*) FILTER (body_bytes > 1048576) AS oversize_bodies,
    sum(strlen(topic) + body_bytes) > 1048576 AS is_oversize_request
FROM (
    SELECT topic, coalesce(payload_bytes, 4) AS body_bytes,
        row_number() OVER (PARTITION BY topic ORDER BY created_at, event_uid) AS place
    FROM ({_EVENTS})
)
GROUP BY ALL
"""

ROUTE_TOPICS = f"""
SELECT event_uid, subscriber, topic_pattern, topic, created_at, payload_bytes
FROM ({_EVENTS})
JOIN (SELECT DISTINCT subscriber, topic_pattern FROM topic_subscriptions WHERE is_active)
    ON if(ends_with(topic_pattern, '.*'), starts_with(topic, left(topic_pattern, -1)),
        topic = topic_pattern)
"""

DELIVERY_COUNTS = f"""
SELECT event_uid, events.topic, count(subscriber) AS recipients
FROM ({_EVENTS}) events LEFT JOIN ({ROUTE_TOPICS}) USING (event_uid)
GROUP BY ALL
"""
