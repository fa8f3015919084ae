"""Plan lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridemeter.plans import (
    analytics,
    ingest,
    monitoring,
    quality,
    serving,
    streams,
    windows,
)

Plan = Callable[[SparkSession, str], DataFrame]


def named_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            quality,
            windows,
            streams,
            serving,
            monitoring,
            analytics,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
