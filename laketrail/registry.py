"""Registry of the queries that run on a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from laketrail.jobs import queries as jobs
from laketrail.plans.applications import queries as applications
from laketrail.plans.lineage import queries as lineage
from laketrail.plans.load import queries as load
from laketrail.plans.naming import queries as naming
from laketrail.plans.quality import queries as quality
from laketrail.plans.security import queries as security
from laketrail.plans.telemetry import queries as telemetry
from laketrail.plans.usage import queries as usage

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    naming,
    usage,
    security,
    lineage,
    applications,
    telemetry,
    load,
    quality,
    jobs,
)


def all_queries() -> dict[str, Query]:
    """Discover the public functions defined in the ``queries`` modules that return a DataFrame."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function, eval_str=True).return_annotation is DataFrame
    }
