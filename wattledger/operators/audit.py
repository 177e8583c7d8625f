"""Data quality audits: event contract violations, layer reconciliation and message lineage."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lag,
    lit,
    min_by,
    posexplode_outer,
    schema_of_variant,
    size,
    sort_array,
    split,
    struct,
    when,
)

from wattledger.event import FIELDS, INTERVAL_MINUTES, POSITION_COLUMNS
from wattledger.functions import codec, metering, utc
from wattledger.operators import joins, refinement, usage
from wattledger.operators.ordered import OrderedGroups, top_per_group
from wattledger.operators.refinement import is_valid
from wattledger.scratch import checkpoint

BODY_FIELD = "(body)"
_VIOLATION_TYPES = ("missing", "wrong_type", "bad_value")
_TIMESTAMP_TZ_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def _field_attribute(attribute: str, sql_type: str) -> Column:
    """Look up an attribute of the field definition indexed by the `place` column."""
    values = [getattr(field, attribute) for field in FIELDS]
    literals = [
        list(map(str, value)) if isinstance(value, tuple) else value for value in values
    ]
    return lit(literals).cast(f"array<{sql_type}>")[col("place")]


def _has_declared_type() -> Column:
    """Check that the variant `member`, of type `kind`, is the JSON form of its declared type."""
    value = col("member")
    actual_type = col("kind")
    declared_type = _field_attribute("sql_type", "string")
    text = value.try_cast("string")
    codes = value.try_cast("array<string>")
    is_timestamp = (
        text.rlike(_TIMESTAMP_TZ_PATTERN) & text.try_cast("timestamp").isNotNull()
    )
    # Nulls sort first, so only the first element needs checking.
    has_no_nulls = (size(codes) == 0) | get(sort_array(codes), 0).isNotNull()
    return (
        when(declared_type == "string", actual_type == "STRING")
        .when(
            declared_type == "double",
            actual_type.startswith("DECIMAL") | actual_type.isin("BIGINT", "DOUBLE"),
        )
        .when(declared_type == "timestamp", (actual_type == "STRING") & is_timestamp)
        .when(declared_type == "int", actual_type == "BIGINT")
        .when(declared_type == "boolean", actual_type == "BOOLEAN")
        .otherwise(actual_type.isin("ARRAY<STRING>", "ARRAY<VOID>") & has_no_nulls)
    )


def _first_violation() -> Column:
    """Return the first contract violation for the `member` column, or null if it is valid."""
    value = col("member")
    actual_type = col("kind")
    allowed = _field_attribute("allowed", "array<string>")
    is_disallowed = (size(allowed) > 0) & ~array_contains(
        allowed, value.try_cast("string")
    )
    number = value.try_cast("double")
    is_out_of_range = (_field_attribute("minimum", "double") > number) | (
        _field_attribute("maximum", "double") < number
    )
    return (
        when(
            actual_type.isNull() | (actual_type == "VOID"),
            when(_field_attribute("required", "boolean"), "missing"),
        )
        .when(~_has_declared_type(), "wrong_type")
        .when(is_disallowed | is_out_of_range, "bad_value")
    )


def contract_audit(bronze: DataFrame) -> DataFrame:
    """Count missing values, type mismatches and invalid values for each event field.

    Bodies that are not JSON objects are counted once, under `(body)`. The event contract is
    stricter than Silver's validation, so this reveals producer errors that reach Silver undetected.
    """
    field_names = [field.name for field in FIELDS]
    # Any JSON value parses as a variant, so a parse failure means the body itself is malformed.
    body = codec.parse_json_fields("raw_value", dict.fromkeys(field_names, "variant"))
    is_object = (
        col("body").isNotNull() & col("body")[codec.CORRUPT_RECORD_COLUMN].isNull()
    )
    field_values = when(is_object, array(*[f"body.{name}" for name in field_names]))
    # Explode objects to one row per field, indexed by `place`. The last index represents the body.
    violations = (
        bronze.select(body.alias("body"))
        .select(
            is_object.alias("is_object"),
            posexplode_outer(field_values).alias("place", "member"),
        )
        .withColumn("kind", schema_of_variant("member"))
        .select(
            when(col("is_object"), col("place"))
            .otherwise(len(field_names))
            .alias("place"),
            when(col("is_object"), _first_violation())
            .otherwise("wrong_type")
            .alias("finding"),
        )
    )
    field_indexes = bronze.sparkSession.range(
        len(field_names) + 1, numPartitions=1
    ).toDF("place")
    return (
        joins.union_all(violations, field_indexes)
        .groupBy("place")
        .agg(
            *[
                count_if(col("finding") == violation).alias(violation)
                for violation in _VIOLATION_TYPES
            ]
        )
        .select(
            lit([*field_names, BODY_FIELD])[col("place")].alias("field_name"),
            *_VIOLATION_TYPES,
        )
    )


def quarantine_reasons(quarantine: DataFrame) -> DataFrame:
    """Summarize quarantined messages by day and reason code: counts, daily share and top key."""
    reason_codes = split("validation_reason", refinement.REASON_SEPARATOR)
    # Pre-aggregate so that the codes are split once per key and reason rather than per row.
    counts = checkpoint(
        quarantine.groupBy(
            utc.date_of("quarantined_at").alias("quarantine_date"),
            "stream_key",
            "validation_reason",
        ).agg(count("*").alias("rows"))
    )
    daily_counts = counts.groupBy("quarantine_date").agg(
        F.sum("rows").alias("day_rows")
    )
    key_counts = (
        counts.withColumn("codes", array_distinct(array_remove(reason_codes, "")))
        .withColumn("reason_code", explode("codes"))
        .groupBy("quarantine_date", "reason_code", "stream_key")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(when(size("codes") == 1, col("rows")).otherwise(0)).alias(
                "sole_rows"
            ),
        )
    )
    key = col("stream_key")
    by_count_desc = when(key.isNotNull(), struct(-col("rows"), key))
    return (
        key_counts.groupBy("quarantine_date", "reason_code")
        .agg(
            F.sum("rows").alias("messages"),
            F.sum("sole_rows").alias("sole_reason_messages"),
            count(key).alias("meters"),
            min_by(key, by_count_desc).alias("top_stream_key"),
        )
        .join(daily_counts, "quarantine_date")
        .withColumn("share", col("messages") / col("day_rows"))
        .drop("day_rows")
    )


def layer_reconciliation(validated: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile Bronze rows against Silver for each stream key.

    The invalid, superseded, replacing and inserted row counts sum to `bronze_rows`.
    """
    messages = checkpoint(
        validated.select(
            *POSITION_COLUMNS,
            "stream_key",
            "ingested_at",
            "event_id",
            "consumption_kwh",
            "validation_reason",
        )
    )
    bronze_counts = messages.groupBy("stream_key").agg(
        count("*").alias("landed"), count_if(is_valid()).alias("valid")
    )
    latest = refinement.keep_latest_per_event(messages.filter(is_valid()))
    existing = joins.look_up(silver, latest, ["event_id"]).select(
        "event_id", lit(True).alias("is_stored")
    )
    upsert_totals = (
        latest.join(existing, "event_id", "left")
        .groupBy("stream_key")
        .agg(
            count("*").alias("kept"),
            count("is_stored").alias("replacing"),
            F.sum("consumption_kwh").alias("kept_kwh"),
        )
    )
    return (
        joins.join_null_safe(bronze_counts, upsert_totals, ["stream_key"], "left")
        .fillna(0, ["kept", "replacing", "kept_kwh"])
        .select(
            "stream_key",
            col("landed").alias("bronze_rows"),
            (col("landed") - col("valid")).alias("invalid_rows"),
            (col("valid") - col("kept")).alias("superseded_rows"),
            col("replacing").alias("replacing_rows"),
            (col("kept") - col("replacing")).alias("inserted_rows"),
            "kept_kwh",
        )
    )


def correction_history(validated: DataFrame, silver: DataFrame) -> DataFrame:
    """Return messages that changed a reading's energy, demand or interval, with previous values.

    An event's versions are its existing Silver row, then its valid incoming messages in arrival
    order. Identical resends do not count as corrections.
    """
    lag_columns = {
        "interval_start_utc": "previous_start_utc",
        "consumption_kwh": "previous_kwh",
        "demand_kw": "previous_kw",
    }
    columns = ["event_id", *POSITION_COLUMNS, "ingested_at", "meter_id", *lag_columns]
    incoming = checkpoint(validated.filter(is_valid()).select(*columns))
    event_ids = incoming.select("event_id").distinct()
    existing = joins.look_up(silver.select(*columns), event_ids, ["event_id"])
    versions = (
        existing.withColumn("is_landed", lit(False))
        .unionByName(incoming.withColumn("is_landed", lit(True)))
        .withColumn("arrival", refinement.arrival_order())
    )

    def with_previous_values(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {lagged: lag(name).over(window) for name, lagged in lag_columns.items()}
        )

    by_event = OrderedGroups.measure(
        incoming, ["event_id"], ["is_landed", "arrival", "stream_offset"]
    )
    has_changed = reduce(
        or_, [col(name) != col(lagged) for name, lagged in lag_columns.items()]
    )
    corrections = by_event.with_neighbours(
        versions, with_previous_values, before=1
    ).filter(has_changed)
    return by_event.with_row_number(corrections, "revision").select(
        "event_id",
        "revision",
        *POSITION_COLUMNS,
        "ingested_at",
        "meter_id",
        "interval_start_utc",
        "consumption_kwh",
        "previous_start_utc",
        "previous_kwh",
    )


def forecast_lineage(predictions: DataFrame, silver: DataFrame) -> DataFrame:
    """Trace each forecast to the stream position of its source reading.

    The source is the meter's eligible reading one interval earlier. `lineage` is TRACED if it had
    been ingested by scoring time, RESTATED if the current Silver row was ingested afterwards, and
    UNTRACED if Silver has no such reading.
    """
    join_keys = ["meter_id", "interval_start_utc"]
    sources = (
        usage.readings_during(silver, predictions, INTERVAL_MINUTES)
        .filter(metering.is_eligible())
        .withColumn(
            "interval_start_utc",
            utc.add_minutes("interval_start_utc", INTERVAL_MINUTES),
        )
        .select(*join_keys, "event_id", *POSITION_COLUMNS, "ingested_at")
    )
    lineage = (
        when(col("event_id").isNull(), "UNTRACED")
        .when(col("ingested_at") > col("scored_at"), "RESTATED")
        .otherwise("TRACED")
    )
    deduplicated_sources = top_per_group(
        sources, join_keys, [desc("event_id")], 1, "rank"
    )
    return predictions.join(deduplicated_sources, join_keys, "left").select(
        "model_version",
        *join_keys,
        "prediction_kwh",
        "event_id",
        *POSITION_COLUMNS,
        lineage.alias("lineage"),
    )
