"""Keyed messages addressed by partition and offset, stored in Parquet files or in Kafka."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wattledger.event import ddl
from wattledger.functions import codec

MESSAGE_COLUMNS = {
    "stream_partition": "string",
    "stream_offset": "bigint",
    "message_key": "string",
    "message_value": "string",
    "appended_at": "timestamp",
}
DEFAULT_PARTITIONS = 12


class MessageLog:
    """An append-only message log stored as partitioned Parquet.

    Appends are not atomic, so a publish must not run concurrently with another publish or with
    a consumer that resumes by offset. A streaming consumer tracks files and may run at any time.

    `headers` defines additional columns stored with each message, such as its source ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int = DEFAULT_PARTITIONS,
        headers: dict[str, str] | None = None,
    ) -> None:
        if partitions < 1:
            raise ValueError("A message log needs at least one partition.")
        self._spark = spark
        self._columns = MESSAGE_COLUMNS | (headers or {})
        self.path = path
        self.partitions = partitions

    def read(self) -> DataFrame:
        """Read all messages, or return an empty DataFrame if nothing has been published yet."""
        try:
            df = self._spark.read.schema(ddl(self._columns)).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            null_columns = {
                name: lit(None).cast(dtype) for name, dtype in self._columns.items()
            }
            df = self._spark.range(0).withColumns(null_columns)
        return df.select(*self._columns)

    def read_stream(self, max_files_per_batch: int = 1_000) -> DataFrame:
        """Read the messages as a stream, limiting the number of files per micro-batch."""
        # Spark puts the partition column last, even in batches of a stream started with no files.
        columns = sorted(
            self._columns.items(), key=lambda item: item[0] == "stream_partition"
        )
        reader = self._spark.readStream.schema(ddl(dict(columns)))
        return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(
            self.path
        )

    def next_offset(self) -> int:
        """Return the highest offset across all partitions plus one, or 0 if the log is empty."""
        return self.read().agg(coalesce(F.max("stream_offset") + 1, lit(0))).first()[0]

    def append(self, messages: DataFrame) -> None:
        """Append messages with preassigned partitions and offsets. Missing headers read as null."""
        available_columns = [name for name in self._columns if name in messages.columns]
        messages.select(*available_columns).write.parquet(
            self.path, "append", "stream_partition"
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert batch or streaming Kafka source records for one topic to the message schema."""
    return records.select(
        col("partition").cast("string").alias("stream_partition"),
        col("offset").alias("stream_offset"),
        codec.to_base64(col("key")).alias("message_key"),
        codec.to_base64(col("value")).alias("message_value"),
        col("timestamp").alias("appended_at"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert encoded messages to records for Spark's Kafka sink, which partitions them by key."""
    return messages.select(
        codec.from_base64("message_key").alias("key"),
        codec.from_base64("message_value").alias("value"),
    )
