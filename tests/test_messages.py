"""Tests for decoding, offsets, routing and publishing. Malformed messages are intentional."""

import base64
import json

import pytest
from pyspark.sql.functions import lit, nvl2
from tests.builders import (
    NOW,
    at,
    b64,
    make_offset_commit,
    make_message,
    make_meter_read,
    make_subscription,
    make_topic_event,
)
from tests.compare import rows
from wattledger.operators import routing
from wattledger.sources import message_log, tables


@pytest.mark.parametrize(
    ("pattern", "matches"),
    [
        ("meter.*", ["meter.", "meter.*", "meter.a", "meter.a.b"]),
        ("meter.a", ["meter.a"]),
        ("meter", ["meter"]),
        ("*", ["*"]),
        (".*", [".hidden"]),
        ("meter*", []),
        ("meter.*.b", []),
        ("%.*", []),
        ("mete_.a", []),
    ],
)
def test_topic_patterns(frames, pattern, matches):
    topics = [
        "meter",
        "meter.",
        "meter.*",
        "meter.a",
        "meter.a.b",
        "meters.a",
        "Meter.a",
    ]
    events = [make_topic_event(topic, topic) for topic in [*topics, "*", ".hidden", ""]]
    routed_df = routing.route_topics(
        frames.of(tables.TOPIC_EVENT_COLUMNS, events * 2),
        frames.of(
            tables.SUBSCRIPTION_COLUMNS, [make_subscription("desk", pattern)] * 2
        ),
    )
    assert rows(routed_df, "topic", "payload", "metadata") == [
        (topic, "{}", [("origin", topic)]) for topic in matches
    ]


def test_delivery_counts_include_only_active_subscriptions(frames):
    active_flags = {"on": [True, False], "off": [False], "unknown": [None]}
    counts_df = routing.delivery_counts(
        frames.of(
            tables.TOPIC_EVENT_COLUMNS,
            [make_topic_event(topic, topic) for topic in active_flags],
        ),
        frames.of(
            tables.SUBSCRIPTION_COLUMNS,
            [
                make_subscription("desk", topic, flag)
                for topic in active_flags
                for flag in active_flags[topic]
            ],
        ),
    )
    assert rows(counts_df, "topic", "recipients") == [
        ("off", 0),
        ("on", 1),
        ("unknown", 0),
    ]


def test_kafka_records_round_trip(frames):
    messages_df = frames.messages(
        [make_message(7, "é" * 100, "3"), make_message(8, None, "3", key=None)]
    )
    offset = nvl2("key", lit(7), lit(8))
    records_df = message_log.to_kafka_records(messages_df).withColumns(
        {"partition": lit(3), "offset": offset, "timestamp": lit(NOW)}
    )
    assert rows(records_df, "key", "value") == [
        (None, None),
        (b"m1", "é".encode() * 100),
    ]
    assert rows(message_log.from_kafka_records(records_df)) == rows(messages_df)
