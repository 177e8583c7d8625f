"""Plans for publishing, consuming and routing messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length

from wattledger.event import POSITION_COLUMNS
from wattledger.jobs import ingest, publish
from wattledger.operators import joins, messages, offsets, publishing, routing
from wattledger.plans.sandbox import DEFAULT_RUN_TIME, sandbox
from wattledger.sources import tables
from wattledger.sources.message_log import MessageLog
from wattledger.sources.snapshot import Snapshot

_MESSAGE = ("message_key", "message_value", *POSITION_COLUMNS)


def publish_readings(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Publish pending readings as events with deterministic IDs and return the message log."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot)
    log = MessageLog(spark, f"{lake.location}/log", headers=publish.READING_HEADERS)
    publish.publish_readings(lake, snapshot.outbound_reads(), log, run_at)
    return log.read().select(*publish.READING_HEADERS, *_MESSAGE)


def publish_topic_events(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Publish application events and return the published messages and rejected events."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot)
    log = MessageLog(spark, f"{lake.location}/log", headers=publish.TOPIC_HEADERS)
    publish.publish_topic_events(lake, snapshot.topic_events(), log, run_at)
    published_df = log.read().withColumn("is_published", lit(True))
    rejected_df = lake.read(tables.REJECTED_EVENTS).withColumns(
        {"body_bytes": octet_length("payload"), "is_published": lit(False)}
    )
    return joins.union_all(published_df, rejected_df).select(
        *publish.TOPIC_HEADERS, "is_published", *_MESSAGE
    )


def message_size_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size of each request needed to publish the application events."""
    return publishing.message_size_audit(Snapshot(spark, folder).topic_events())


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each message's key and body to text and report its decode status."""
    decoded_df = messages.decode_messages(Snapshot(spark, folder).messages())
    return decoded_df.select(
        *POSITION_COLUMNS, "stream_key", "raw_value", "decode_status"
    )


def classify_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each message payload as a JSON type, plain text or undecodable."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot)
    ingest.sort_payloads(lake, snapshot.messages())
    payloads_df = lake.read(tables.PAYLOADS)
    return payloads_df.select(
        *POSITION_COLUMNS, "payload_kind", "member_count", "plain_text"
    )


def latest_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the resume offset for each consumer group and partition."""
    return offsets.latest_offsets(Snapshot(spark, folder).read(tables.CHECKPOINTS))


def ingest_bronze(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the Bronze consumer once from its committed offsets and return all Bronze rows."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot, load=[tables.BRONZE, tables.CHECKPOINTS])
    ingest.ingest(lake, snapshot.messages(), ingest.Consumer(), run_at)
    return lake.read(tables.BRONZE).drop("payload_json")


def drain_backlog(
    spark: SparkSession, folder: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the Bronze consumer until it has caught up and return one row per commit."""
    snapshot = Snapshot(spark, folder)
    lake = sandbox(snapshot, load=[tables.BRONZE, tables.CHECKPOINTS])
    return ingest.drain(lake, snapshot.messages(), ingest.Consumer(), run_at).select(
        "stream_partition",
        "batch_no",
        "run_no",
        "messages",
        "landed",
        "first_offset",
        "last_offset",
    )


def route_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per application event and matching subscription, with the payload size."""
    snapshot = Snapshot(spark, folder)
    events_df = snapshot.topic_events().withColumn(
        "payload_bytes", octet_length("payload").cast("bigint")
    )
    return routing.route_topics(events_df, snapshot.subscriptions()).select(
        "event_uid",
        "subscriber",
        "topic_pattern",
        "topic",
        "created_at",
        "payload_bytes",
    )


def delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the subscriptions that receive each application event."""
    snapshot = Snapshot(spark, folder)
    return routing.delivery_counts(snapshot.topic_events(), snapshot.subscriptions())
