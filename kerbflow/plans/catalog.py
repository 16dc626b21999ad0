"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from kerbflow.plans import (
    demand,
    feeds,
    fleet,
    maps,
    models,
    provider_job,
    reports,
    roads,
    routes,
    streams,
    summaries,
    trips,
)

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the modules' public functions whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(
    provider_job,
    feeds,
    trips,
    reports,
    routes,
    roads,
    fleet,
    demand,
    maps,
    summaries,
    models,
    streams,
)
