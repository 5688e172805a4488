"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemart.plans import (
    analytics,
    changes,
    estimates,
    lake,
    landing,
    marts,
    predictions,
    staging,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    staging,
    landing,
    marts,
    changes,
    lake,
    analytics,
    streams,
    estimates,
    predictions,
)


def get_all_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _MODULES
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
