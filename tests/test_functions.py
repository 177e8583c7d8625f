import math
import random
import uuid
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.builders import at, b64
from tests.compare import rows
from wattledger.functions import codec, metering, utc

# Covers pre-epoch times, both DST transitions in the session time zone, and times in between.
TIMES = sorted(
    base + timedelta(minutes=7 * step, microseconds=step % 3 - 1)
    for base in (
        datetime(1969, 12, 31, tzinfo=UTC),
        at(80),
        datetime(2025, 11, 2, tzinfo=UTC),
    )
    for step in range(300)
)


def floor_to_quarter_hour(timestamp):
    return timestamp.replace(
        minute=timestamp.minute // 15 * 15, second=0, microsecond=0
    )


def test_calendar_functions_ignore_session_time_zone(frames):
    calendar = frames.of({"t": "timestamp"}, zip(TIMES)).select(
        "t",
        utc.date_of("t"),
        utc.hour_of("t"),
        utc.day_of_week("t"),
        utc.is_weekend("t"),
        utc.slot_of_day("t"),
        utc.floor_to_interval("t"),
        utc.last_completed_interval("t"),
        utc.add_minutes("t", 48 * 60),
        utc.format_timestamp("t"),
    )
    assert rows(calendar) == [
        (
            t,
            t.date(),
            t.hour,
            t.isoweekday() % 7 + 1,
            int(t.isoweekday() > 5),
            t.hour * 4 + t.minute // 15,
            floor_to_quarter_hour(t),
            floor_to_quarter_hour(t - timedelta(minutes=15)),
            t + timedelta(hours=48),
            f"{t:%Y-%m-%d %H:%M:%S.%f}".rstrip("0").rstrip("."),
        )
        for t in TIMES
    ]


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        utc.timestamp_literal(at(0).replace(tzinfo=None))


def test_tariff_bands(frames):
    hours = frames.of(
        {"t": "timestamp"}, [(None,), *((at(4 * hour + 3),) for hour in range(24))]
    )
    bands = [band for _, band in rows(hours.select("t", metering.tariff_band("t")))]
    assert bands == [
        None,
        *["OFF_PEAK"] * 7,
        *["SHOULDER"] * 10,
        *["PEAK"] * 5,
        *["OFF_PEAK"] * 2,
    ]


def test_event_ids_are_version_5_uuids(frames):
    pairs = sorted(
        (meter, at(slot)) for meter in ("m1", "", "zähler|7") for slot in range(96, 136)
    )
    ids = frames.of({"m": "string", "t": "timestamp"}, pairs).select(
        "*", metering.event_id(col("m"), col("t"))
    )
    namespace = metering.EVENT_ID_NAMESPACE
    expected = [
        (m, t, str(uuid.uuid5(namespace, f"{m}|{t.isoformat()}"))) for m, t in pairs
    ]
    assert rows(ids) == expected


def test_base64_round_trips_without_line_wrapping(frames):
    texts = sorted(["", "a", "é" * 500, "line\r\nbreak"])
    encoded = codec.to_base64(col("text"))
    actual = frames.of({"text": "string"}, zip(texts)).select(
        codec.from_utf8(codec.from_base64(encoded)), encoded
    )
    assert rows(actual) == [(text, b64(text)) for text in texts]


@pytest.mark.parametrize(
    ("value", "sent"),
    [
        (
            "named_struct('order', 7, 'note', CAST(NULL AS STRING))",
            b'{"order":7,"note":null}',
        ),
        ("'say \"é\"'", 'say "é"'.encode()),
        ("X'FF00'", b"\xff\x00"),
        ("array(1, 2)", b"[1,2]"),
        ("map('k', true)", b'{"k":true}'),
        ("2.5D", b"2.5"),
        ("CAST(NULL AS STRING)", b"null"),
        ("CAST(NULL AS INT)", b"null"),
    ],
)
def test_encodes_message_body(spark, value, sent):
    source = spark.sql(f"SELECT {value} AS value")
    body = codec.encode_message_body(col("value"), source.schema["value"].dataType)
    assert rows(source.select(body)) == [(sent,)]
