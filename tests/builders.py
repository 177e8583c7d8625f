"""Test data builders. All meters, messages and values are synthetic."""

import base64
import itertools
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wattledger.event import ddl
from wattledger.operators.refinement import to_silver
from wattledger.sources import tables
from wattledger.sources.message_log import MESSAGE_COLUMNS

START = datetime(2025, 3, 8, tzinfo=UTC)
NOW = datetime(2025, 3, 10, 8, tzinfo=UTC)
MINUTE = timedelta(minutes=1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def at(slot: float) -> datetime:
    """Return the timestamp `slot` 15-minute intervals after START (Saturday 8 March)."""
    return START + slot * 15 * MINUTE


def make_event(meter="m1", slot=0, **overrides) -> dict:
    """Build an event that satisfies the data contract, unless `overrides` violate it."""
    return {
        "schema_version": "2.0",
        "event_id": f"{meter}@{slot}",
        "event_type": "INTERVAL_READING",
        "event_ts_utc": at(slot + 1),
        "meter_id": meter,
        "device_id": f"device-{meter}",
        "service_point_id": f"site-{meter}",
        "service_point_type": "ELECTRIC",
        "interval_start_utc": at(slot),
        "interval_end_utc": at(slot + 1),
        "interval_minutes": 15,
        "consumption_kwh": 1.0,
        "demand_kw": 4.0,
        "voltage_v": 230.0,
        "current_a": 18.3,
        "power_factor": 0.95,
        "frequency_hz": 50.0,
        "temperature_c": 10.0,
        "humidity_pct": 60.0,
        "quality_code": "ACTUAL",
        "tariff_code": "OFF_PEAK",
        "meter_status": "ACTIVE",
        "firmware_version": "1.0",
        "region_code": "north",
        "feeder_id": "f1",
        "transformer_id": "t1",
        "customer_segment": "RESIDENTIAL",
        "outage_minutes": 0,
        "tamper_flag": False,
        "measurement_events": [],
        "device_events": [],
    } | overrides


def body(meter="m1", slot=0, **overrides) -> str:
    """Build an event and serialize it to JSON."""
    return json.dumps(make_event(meter, slot, **overrides), default=datetime.isoformat)


def make_reading(meter="m1", slot=0, **overrides) -> dict:
    """Build a stored reading ingested five minutes after the end of its interval."""
    lineage = {
        "stream_partition": "0",
        "stream_offset": "1",
        "stream_key": meter,
        "ingested_at": at(slot + 1) + 5 * MINUTE,
    }
    return make_event(meter, slot) | lineage | overrides


def landed(offset, text, partition="0", key="m1", time=NOW) -> dict:
    """Build a Bronze row."""
    return {
        "stream_partition": partition,
        "stream_offset": str(offset),
        "stream_key": key,
        "raw_value": text,
        "ingested_at": time,
        "payload_json": text,
    }


def held(offset, text, reason="LATE_ARRIVAL", time=NOW, **overrides) -> dict:
    """Build a quarantined row."""
    return landed(offset, text, **overrides) | {
        "validation_reason": reason,
        "quarantined_at": time,
    }


def b64(data: str | bytes | None) -> str | None:
    """Encode text or bytes as standard base64."""
    if data is None:
        return None
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


def make_message(offset, text, partition="0", key="m1", time=NOW) -> dict:
    """Build a message in the broker's storage format."""
    return {
        "stream_partition": partition,
        "stream_offset": offset,
        "message_key": b64(key),
        "message_value": b64(text),
        "appended_at": time,
    }


def make_offset_commit(
    offset, partition="0", group="bronze_loader", time=START
) -> dict:
    """Build a checkpoint log row."""
    return {
        "consumer_group": group,
        "stream_partition": partition,
        "last_offset": str(offset),
        "committed_at": time,
    }


def make_meter_read(read_id, meter="m1", time=NOW, **overrides) -> dict:
    """Build an unpublished meter read."""
    return make_event(meter) | {"read_id": read_id, "read_at": time} | overrides


def make_prediction(model_version, meter, slot, kwh, time=START) -> dict:
    """Build a stored forecast row."""
    return {
        "model_version": model_version,
        "meter_id": meter,
        "interval_start_utc": at(slot),
        "prediction_kwh": kwh,
        "scored_at": time,
    }


def make_topic_event(uid, topic, payload="{}", time=START) -> dict:
    """Build an application event."""
    metadata = [("origin", uid)]
    return dict(
        zip(
            tables.TOPIC_EVENT_COLUMNS,
            (uid, topic, payload, metadata, time),
            strict=True,
        )
    )


def make_subscription(subscriber, pattern, is_active=True) -> dict:
    """Build a subscription table row."""
    return {"subscriber": subscriber, "topic_pattern": pattern, "is_active": is_active}


def write_parquet(path: Path, columns: dict[str, str], rows: list[dict]) -> None:
    """Write the given columns of `rows` to a single Parquet file."""
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


class DataFrameFactory:
    """Creates Parquet-backed DataFrames so that Spark plans them like real tables."""

    def __init__(self, spark, directory: Path) -> None:
        self._spark = spark
        self._paths = (directory / f"{index}.parquet" for index in itertools.count())

    def of(self, columns, rows):
        path = next(self._paths)
        records = [
            r if isinstance(r, dict) else dict(zip(columns, r, strict=True))
            for r in rows
        ]
        write_parquet(path, columns, records)
        return self._spark.read.schema(ddl(columns)).parquet(str(path))

    def table(self, spec, rows):
        return self.of(spec.columns, rows)

    def bronze(self, rows):
        return self.table(tables.BRONZE, rows)

    def bodies(self, payloads):
        return self.bronze(
            landed(offset, payload) for offset, payload in enumerate(payloads)
        )

    def silver(self, rows):
        return to_silver(self.table(tables.SILVER, rows))

    def messages(self, rows):
        return self.of(MESSAGE_COLUMNS, rows)


class FileStreamSource:
    """A streaming source directory that tests add files to, read one file per micro-batch."""

    def __init__(self, spark, directory: Path, columns: dict[str, str]) -> None:
        self._paths = (directory / f"{index}.parquet" for index in itertools.count())
        self._columns = columns
        directory.mkdir(parents=True)
        reader = spark.readStream.schema(ddl(columns)).option("maxFilesPerTrigger", 1)
        self.stream = reader.parquet(str(directory))

    def add(self, *rows: dict) -> None:
        write_parquet(next(self._paths), self._columns, rows)
