"""Parse, validate and deduplicate raw Bronze payloads into one typed reading per event."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    inline_outer,
    struct,
    when,
)

from wattledger import event
from wattledger.event import EVENT_COLUMNS, POSITION_COLUMNS
from wattledger.functions import codec, metering, utc
from wattledger.operators.joins import look_up
from wattledger.operators.ordered import top_per_group

# Validation requirements beyond the constants in `event`, and the format of failure reasons.
REQUIRED_FIELDS = (
    "event_id",
    "meter_id",
    "interval_start_utc",
    "consumption_kwh",
    "demand_kw",
)
MAX_INTERVAL_KWH = 1000
LATE_AFTER_HOURS = 48
LATE_ARRIVAL = "LATE_ARRIVAL"
REASON_SEPARATOR = "; "

ALL_FIELDS = tuple(EVENT_COLUMNS)
RULE_FIELDS = (
    *REQUIRED_FIELDS,
    "schema_version",
    "event_type",
    "interval_end_utc",
    "interval_minutes",
    "power_factor",
    "quality_code",
)


def parse_payloads(bronze: DataFrame, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """Parse the event `fields` from `raw_value` into columns. Unparseable values become null."""
    columns = {
        name: sql_type for name, sql_type in EVENT_COLUMNS.items() if name in fields
    }
    parsed = inline_outer(codec.parse_object("raw_value", columns))
    return bronze.select("*", parsed).drop(codec.CORRUPT_RECORD_COLUMN)


def _validation_rules() -> dict[str, Column]:
    """Map each error code, in reporting order, to the condition a valid reading must satisfy."""
    missing_required = reduce(or_, [col(name).isNull() for name in REQUIRED_FIELDS])
    expected_end = utc.add_minutes("interval_start_utc", event.INTERVAL_MINUTES)
    consumption_in_range = col("consumption_kwh").between(0, MAX_INTERVAL_KWH)
    return {
        "INVALID_JSON_OR_SCHEMA": ~codec.is_blank(col("raw_value")),
        "UNSUPPORTED_SCHEMA_VERSION": col("schema_version") == event.SCHEMA_VERSION,
        "MISSING_REQUIRED_FIELD": ~missing_required,
        "UNSUPPORTED_EVENT_TYPE": col("event_type") == event.EVENT_TYPE,
        "INVALID_INTERVAL_MINUTES": col("interval_minutes") == event.INTERVAL_MINUTES,
        "INVALID_CONSUMPTION_OR_DEMAND": consumption_in_range & (col("demand_kw") >= 0),
        "INVALID_POWER_FACTOR": F.abs("power_factor") <= 1,
        "INVALID_INTERVAL_BOUNDARY": col("interval_end_utc") == expected_end,
        "INVALID_QUALITY_CODE": col("quality_code").isin(*event.QUALITY_CODES),
    }


def validate_readings(
    bronze: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Parse each row and add `validation_reason`: the codes of all failed rules, or ''.

    A rule that evaluates to null passes; only the required fields must be present. Callers that
    mainly need the validation result can request fewer `fields` to reduce parsing cost.
    """
    failures = [
        when(~condition, code) for code, condition in _validation_rules().items()
    ]
    reason = array_join(array(*failures), REASON_SEPARATOR)
    return parse_payloads(bronze, (*fields, *RULE_FIELDS)).withColumn(
        "validation_reason", reason
    )


def is_valid() -> Column:
    """Return a predicate that is true for validated rows that passed every rule."""
    return col("validation_reason") == ""


def reject_late_readings(
    validated: DataFrame, hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Mark valid rows as late arrivals if ingested more than `hours` after their interval start."""
    is_late = col("ingested_at") > utc.add_minutes("interval_start_utc", hours * 60)
    reason = when(is_valid() & is_late, LATE_ARRIVAL).otherwise(
        col("validation_reason")
    )
    return validated.withColumn("validation_reason", reason)


def drop_valid_raw_values(validated: DataFrame) -> DataFrame:
    """Keep the raw payload only for rows to be quarantined, making the batch cheaper to persist."""
    raw_if_invalid = when(~is_valid(), col("raw_value"))
    return validated.drop("payload_json").withColumn("raw_value", raw_if_invalid)


def quarantine_rows(validated: DataFrame, quarantined_at: datetime) -> DataFrame:
    """Return invalid rows with their stream position, key, raw payload and failure reason."""
    return validated.filter(~is_valid()).select(
        *POSITION_COLUMNS,
        "stream_key",
        "raw_value",
        "validation_reason",
        utc.timestamp_literal(quarantined_at).alias("quarantined_at"),
    )


def to_silver(readings: DataFrame) -> DataFrame:
    """Project typed readings to the Silver schema: event fields, lineage and derived columns."""
    input_columns = set(readings.columns)
    fields = [name for name in EVENT_COLUMNS if name in input_columns]
    derived = {
        "reading_date": utc.date_of("interval_start_utc"),
        "is_actual": metering.is_actual(),
    }
    return readings.selectExpr(
        *fields, *POSITION_COLUMNS, "stream_key", "ingested_at"
    ).withColumns(derived)


def arrival_order() -> Column:
    """Return the sort key for duplicate events: ingestion time, numeric offset, then partition."""
    offset = col("stream_offset").cast("bigint").alias("offset")
    return struct("ingested_at", offset, "stream_partition")


def keep_latest_per_event(df: DataFrame) -> DataFrame:
    """Keep the latest record per event by arrival order. Retry storms are reduced before the shuffle."""
    return top_per_group(df, ["event_id"], [arrival_order().desc()], 1, "_rank").drop(
        "_rank"
    )


def dedup_readings(validated: DataFrame) -> DataFrame:
    """Deduplicate to one Silver row per event, keeping the latest valid record."""
    return to_silver(keep_latest_per_event(validated.filter(is_valid())))


def revalidate_quarantined(quarantine: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Revalidate rows quarantined for exactly one of `reasons`, skipping the late-arrival check.

    Replayed rows use their quarantine time as `ingested_at` rather than the current time, so they
    cannot overwrite a correction that arrived in between.
    """
    to_replay = quarantine.filter(col("validation_reason").isin(*reasons))
    ingested_at = col("quarantined_at").alias("ingested_at")
    return validate_readings(
        to_replay.select(*POSITION_COLUMNS, "stream_key", "raw_value", ingested_at)
    )


def replay_outcomes(revalidated: DataFrame, silver: DataFrame) -> DataFrame:
    """Classify each revalidated row by the `outcome` of merging it into `silver`."""
    latest = keep_latest_per_event(revalidated.filter(is_valid()))
    existing = look_up(silver, latest, ["event_id"]).select(
        "event_id", arrival_order().alias("stored_order")
    )
    action = when(col("stored_order").isNull(), "INSERTED").when(
        arrival_order() > col("stored_order"), "REPLACED"
    )
    actions = latest.join(existing, "event_id", "left").select(
        *POSITION_COLUMNS, action.alias("effect")
    )
    skip_reason = when(is_valid(), "SUPERSEDED").otherwise("STILL_INVALID")
    return revalidated.join(actions, list(POSITION_COLUMNS), "left").select(
        *POSITION_COLUMNS,
        "event_id",
        col("validation_reason").alias("new_reason"),
        coalesce("effect", skip_reason).alias("outcome"),
    )
