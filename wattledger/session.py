"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON is highly compressible, so even a file of a few megabytes benefits from several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Capturing the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs repeat the same few hundred stages; cache their generated code to compile it once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with recommended settings that affect speed and cleanup, never results."""
    settings = SETTINGS | (overrides or {})
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(_SHUFFLE_PARTITIONS):
        # Stateful streams commit every partition per batch; the default 200 overloads one machine.
        spark.conf.set(_SHUFFLE_PARTITIONS, sc.defaultParallelism)
    return spark
