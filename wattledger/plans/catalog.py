"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans import (
    analytics,
    forecasting,
    lifecycle,
    messaging,
    quality,
    refining,
    reports,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    lifecycle,
    messaging,
    refining,
    quality,
    reports,
    forecasting,
    analytics,
    streams,
)


def all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
