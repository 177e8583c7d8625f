"""An isolated lakehouse for each run against a snapshot."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from wattledger.scratch import ScratchFolder
from wattledger.sources.lakehouse import Lakehouse
from wattledger.sources.snapshot import Snapshot
from wattledger.sources.tables import TableSpec

# Default run timestamp for plans, fixed so that results are reproducible.
DEFAULT_RUN_TIME = datetime(2025, 3, 10, 8, tzinfo=UTC)


def sandbox(
    snapshot: Snapshot,
    *,
    load: Sequence[TableSpec] = (),
    mount: Sequence[TableSpec] = (),
    derived: Mapping[TableSpec, DataFrame] | None = None,
) -> Lakehouse:
    """Create a lakehouse in the shared scratch directory, where lazy results remain readable.

    Use `load` to copy in tables that a job will modify. Read-only tables are served from the
    snapshot with `mount`, or from any DataFrame with `derived`. All other tables start empty.
    """
    scratch_dir = ScratchFolder(snapshot.spark, "sandbox")
    mounts = {spec: snapshot.read(spec) for spec in mount} | dict(derived or {})
    lake = Lakehouse(snapshot.spark, scratch_dir.name, scratch_dir.path, mounts)
    snapshot.load_into(lake, load)
    return lake
