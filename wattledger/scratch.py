"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattledger-"))
    return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory to avoid recomputation when a plan reuses them."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


class ScratchFolder:
    """A unique directory under `parent` or the shared directory, owned by the creating run."""

    def __init__(
        self, spark: SparkSession, purpose: str, parent: str | None = None
    ) -> None:
        self.name = f"{purpose}_{uuid.uuid4().hex}"
        self.path = (
            f"{parent or shared_folder(spark).rstrip('/') + '/wattledger'}/{self.name}"
        )
        self._folder = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def subfolders(self) -> list[str]:
        """Return the names of the immediate subdirectories."""
        entries = self._files.listStatus(self._folder)
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._folder, True)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` as Parquet in the shared directory, yield the copy, and delete it on exit.

    The copy has no lineage, so it stays valid when its source tables are overwritten, and
    its actual size lets Spark decide whether to broadcast it.
    """
    spark = rows.sparkSession
    staging_dir = ScratchFolder(spark, "staged")
    try:
        rows.write.parquet(staging_dir.path)
        yield spark.read.schema(rows.schema).parquet(staging_dir.path)
    finally:
        staging_dir.remove()
