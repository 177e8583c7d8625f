"""Model registry. Exactly one registered model is approved for scoring."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit

from wattledger.functions import utc
from wattledger.operators import joins
from wattledger.sources import tables
from wattledger.sources.lakehouse import Lakehouse


class NoApprovedModelError(LookupError):
    """Raised when no model has been registered yet."""


def _get_approved_entry(lake: Lakehouse) -> Row | None:
    entries = lake.read(tables.MODEL_REGISTRY).filter("is_approved")
    return entries.select("model_version", "model_path", "is_pinned").first()


def _is_registered(lake: Lakehouse, version: str) -> bool:
    return (
        not lake.read(tables.MODEL_REGISTRY).filter(_matches_version(version)).isEmpty()
    )


def _matches_version(version: str) -> Column:
    return col("model_version") == version


def pin(lake: Lakehouse, version: str) -> None:
    """Approve and pin a registered version so that later models cannot replace it."""
    if not _is_registered(lake, version):
        raise ValueError(f"The model version {version!r} is not registered.")
    registry = lake.table(tables.MODEL_REGISTRY)
    registry.replace(
        registry.read().withColumns(
            {
                "is_approved": _matches_version(version),
                "is_pinned": _matches_version(version),
            }
        )
    )


def unpin(lake: Lakehouse) -> None:
    """Unpin the approved model so that better models can be promoted."""
    registry = lake.table(tables.MODEL_REGISTRY)
    registry.replace(registry.read().withColumn("is_pinned", lit(False)))
