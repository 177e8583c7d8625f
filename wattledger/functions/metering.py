"""Business rules for tariff bands, event ids, outages and reading eligibility."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    lit,
    sha1,
    substring,
    translate,
    unhex,
    when,
)

from wattledger.functions import utc

# UUID namespace for all event ids. Changing it would break deduplication of resent events.
EVENT_ID_NAMESPACE = uuid.UUID("7ea59664-2b40-4b4d-a739-29406c3c25ae")

# Inclusive UTC hour ranges of the time-of-use bands; all other hours are off-peak.
SHOULDER_HOURS = (7, 16)
PEAK_HOURS = (17, 21)

# Codes that a meter reports in `device_events`.
OUTAGE_RESTORED = "OUTAGE_RESTORED"
TAMPER_ALERT = "TAMPER_ALERT"


def tariff_band(start: Column | str) -> Column:
    """Return an interval's time-of-use band. Bands are the same on every day of the week."""
    hour = utc.hour_of(start)
    return (
        when(hour.between(*SHOULDER_HOURS), "SHOULDER")
        .when(hour.between(*PEAK_HOURS), "PEAK")
        .when(hour.isNotNull(), "OFF_PEAK")
    )


def uuid5(namespace: uuid.UUID, name: Column) -> Column:
    """Compute an RFC 4122 version 5 (name-based) UUID inside the JVM."""
    digest = sha1(concat(unhex(lit(namespace.hex)), name.cast("binary")))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    dash = lit("-")
    return concat(
        *(substring(digest, 1, 8), dash),
        *(substring(digest, 9, 4), dash),
        *(lit("5"), substring(digest, 14, 3), dash),
        *(variant, substring(digest, 18, 3), dash),
        substring(digest, 21, 12),
    )


def event_id(meter_id: Column, start: Column) -> Column:
    """Build a deterministic id from the meter and interval start so resends are deduplicated."""
    start_iso = concat(translate(utc.format_timestamp(start), " ", "T"), lit("+00:00"))
    return uuid5(EVENT_ID_NAMESPACE, concat(meter_id, lit("|"), start_iso))


def is_actual() -> Column:
    """Check whether the reading was measured rather than estimated."""
    return col("quality_code") == "ACTUAL"


def is_suspect() -> Column:
    """Check whether the head-end system flagged the reading as suspect."""
    return col("quality_code") == "SUSPECT"


def is_eligible() -> Column:
    """Check whether the reading is eligible for modelling: an actual value from an active meter."""
    return is_actual() & (col("meter_status") == "ACTIVE")


def is_outage() -> Column:
    """Check whether an outage occurred during the interval."""
    return col("outage_minutes") > 0


def has_device_event(code: str) -> Column:
    """Check whether `device_events` contains an exact match for `code`. Never returns null."""
    return coalesce(array_contains("device_events", code), lit(False))
