"""Named queries: each takes a SparkSession and a data directory and returns a DataFrame.

A query that wraps a job runs it on the directory's tables, writes its outputs to a new location
under `spark.checkpoint.dir`, and returns what the job wrote.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aislewatch.plans import (
    calibration,
    detection,
    evaluation,
    fleet,
    forecasting,
    health_model,
    overviews,
    questions,
    site,
    whatif,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    detection,
    health_model,
    forecasting,
    calibration,
    fleet,
    site,
    whatif,
    evaluation,
    questions,
    overviews,
)


def named_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
