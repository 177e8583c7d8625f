"""A point-in-time snapshot: one directory with a Parquet export of each table and feed."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.concurrency import run_concurrently
from wattledger.event import ddl
from wattledger.operators.refinement import to_silver
from wattledger.sources import tables
from wattledger.sources.lakehouse import Lakehouse
from wattledger.sources.message_log import MESSAGE_COLUMNS
from wattledger.sources.tables import TableSpec

# Export file name for each table, without the extension.
EXPORT_NAMES = {
    tables.BRONZE: "bronze_readings",
    tables.QUARANTINE: "quarantined_readings",
    tables.CHECKPOINTS: "consumer_checkpoints",
    tables.SILVER: "interval_readings",
    tables.DEVICES: "meter_devices",
    tables.SERVICE_POINTS: "service_points",
    tables.PREDICTIONS: "meter_predictions",
}


class Snapshot:
    """Reads the exports in `folder` with explicit schemas to avoid schema inference jobs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = str(folder).rstrip("/")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an exported table with the schema defined by `spec`."""
        df = self._read(EXPORT_NAMES[spec], spec.columns)
        # Silver is exported without its derived columns.
        return to_silver(df) if spec == tables.SILVER else df

    def load_into(
        self, lake: Lakehouse, specs: Iterable[TableSpec] = tuple(EXPORT_NAMES)
    ) -> None:
        """Append exported tables to a lakehouse unchanged, including nulls and duplicates."""
        load_tasks = [
            partial(lake.table(spec).bulk_load, self.read(spec)) for spec in specs
        ]
        run_concurrently(self.spark, *load_tasks)

    def export_from(self, lake: Lakehouse) -> None:
        """Export a lakehouse's tables to this snapshot, failing if an export already exists."""
        for spec, name in EXPORT_NAMES.items():
            lake.read(spec).drop("reading_date", "is_actual").write.parquet(
                self._path(name)
            )

    def messages(self) -> DataFrame:
        """Read the messages retained by the broker."""
        return self._read("stream_messages", MESSAGE_COLUMNS)

    def outbound_reads(self) -> DataFrame:
        """Read the meter readings waiting to be published."""
        return self._read("outbound_readings", tables.READ_COLUMNS)

    def topic_events(self) -> DataFrame:
        """Read the application events to route to subscribers."""
        return self._read("topic_events", tables.TOPIC_EVENT_COLUMNS)

    def subscriptions(self) -> DataFrame:
        """Read the topic subscriptions."""
        return self._read("topic_subscriptions", tables.SUBSCRIPTION_COLUMNS)

    def _read(self, name: str, columns: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(ddl(columns)).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"
