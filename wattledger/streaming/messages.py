"""Streaming jobs that consume the message log and route application events."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions import utc
from wattledger.jobs.ingest import Consumer
from wattledger.operators import offsets, routing
from wattledger.operators.messages import bronze_rows, decode_messages
from wattledger.scratch import staged
from wattledger.sources import tables
from wattledger.sources.lakehouse import Lakehouse
from wattledger.streaming.batches import (
    Handler,
    HandlerJob,
    Progress,
    add_to_totals,
    for_each_batch,
)


def stream_ingest(
    lake: Lakehouse, messages: DataFrame, consumer: Consumer, progress: Progress
) -> StreamingQuery:
    """Insert each batch's new messages into Bronze, then commit the last offset per partition."""

    def ingest_batch(batch: DataFrame, _: int) -> None:
        now = datetime.now(UTC)
        lake.table(tables.BRONZE).insert_missing(bronze_rows(batch, now))
        commits = offsets.commit_rows(
            offsets.last_offsets(batch), consumer.group, utc.timestamp_literal(now)
        )
        lake.table(tables.CHECKPOINTS).append(commits)

    return for_each_batch(consumer.assigned(messages), ingest_batch, progress)


def create_message_handler_job(
    messages: DataFrame, handler: Handler, progress: Progress
) -> HandlerJob:
    """Create a job that passes each batch of decoded messages and its ID to `handler` at least once."""
    return HandlerJob(decode_messages(messages), handler, progress)


def create_traffic_counter(lake: Lakehouse) -> Handler:
    """Create a handler that aggregates traffic per key, deduplicating by partition and offset.

    A ledger table records the batch in which each message first appeared. Only the current batch's
    ledger rows are added to the totals, and those rows are the same on every retry.
    """

    def count_traffic(decoded_messages: DataFrame, batch_id: int) -> None:
        ledger_table = lake.table(tables.HANDLED_MESSAGES)
        entries = decoded_messages.withColumns(
            {
                "body_bytes": octet_length("raw_value"),
                "batch_id": lit(batch_id),
                "appended_date": utc.date_of("appended_at"),
            }
        )
        ledger_table.insert_missing(entries)
        traffic = (
            ledger_table.read_near(entries, ledger_table.spec.keys)
            .filter(col("batch_id") == batch_id)
            .groupBy("stream_key")
            .agg(
                count("*").alias("messages"),
                count_if(col("body_bytes").isNull()).alias("undecodable"),
                coalesce(F.sum("body_bytes"), lit(0)).alias("body_bytes"),
                F.max("appended_at").alias("last_appended_at"),
            )
        )
        add_to_totals(
            lake.table(tables.KEY_TRAFFIC), traffic, batch_id, ("last_appended_at",)
        )

    return count_traffic


def stream_route_topics(
    lake: Lakehouse, events: DataFrame, subscriptions: DataFrame, progress: Progress
) -> StreamingQuery:
    """Write each event once per matching subscription, skipping duplicates however late they arrive."""
    deliveries = routing.match_subscriptions(events, subscriptions).withColumn(
        "created_date", utc.date_of("created_at")
    )

    def write_deliveries(batch: DataFrame, _: int) -> None:
        with staged(batch) as staged_deliveries:
            lake.table(tables.DELIVERIES).insert_missing(staged_deliveries)

    return for_each_batch(deliveries, write_deliveries, progress)
