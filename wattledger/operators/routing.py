"""Route application events to their subscribers.

A pattern ending in `.*` matches every topic that starts with the prefix before the `*`; any other
pattern requires an exact match. Each topic can therefore be expanded into the few patterns that
match it, which makes routing an equi-join regardless of the number of subscriptions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    size,
    split,
    transform,
    when,
)

from wattledger.operators.joins import broadcast_if_small


def _matching_patterns(topic: Column) -> Column:
    """Return all patterns that match `topic`, e.g. `a.*`, `a.b.*` and `a.b.c` for `a.b.c`."""
    levels = split(topic, r"\.")

    def build_pattern(depth: Column) -> Column:
        wildcard = concat(array_join(F.slice(levels, 1, depth), "."), lit(".*"))
        return when(depth < size(levels), wildcard).otherwise(topic)

    return array_distinct(transform(sequence(lit(1), size(levels)), build_pattern))


def _with_patterns(events: DataFrame) -> DataFrame:
    return events.withColumn("topic_pattern", explode(_matching_patterns(col("topic"))))


def active_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return the distinct subscriber and pattern pairs that have an active row."""
    return (
        subscriptions.filter("is_active")
        .select("subscriber", "topic_pattern")
        .distinct()
    )


def match_subscriptions(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return each event row once per matching active subscription. Supports streaming `events`."""
    active_df = broadcast_if_small(active_subscriptions(subscriptions))
    return _with_patterns(events).join(active_df, "topic_pattern")


def route_topics(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Deduplicate events and return one delivery per event and matching subscription."""
    return match_subscriptions(events.dropDuplicates(["event_uid"]), subscriptions)


def delivery_counts(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count the `recipients` of each distinct event, with 0 if no subscription matches."""
    subscriber_counts = (
        active_subscriptions(subscriptions).groupBy("topic_pattern").count()
    )
    return (
        _with_patterns(events.select("event_uid", "topic").distinct())
        .join(broadcast_if_small(subscriber_counts), "topic_pattern", "left")
        .groupBy("event_uid", "topic")
        .agg(coalesce(F.sum("count"), lit(0)).alias("recipients"))
    )


def delivery_totals(deliveries: DataFrame) -> DataFrame:
    """Aggregate delivery count, payload bytes and creation time range per subscription and topic."""
    return deliveries.groupBy("subscriber", "topic_pattern", "topic").agg(
        count("*").alias("deliveries"),
        coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
