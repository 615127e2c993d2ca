"""Catalog of the plant's named queries.

Each query takes a SparkSession and a data directory containing the tables in ``schemas.TABLES``. It
composes operators, jobs and sinks with the plant's default settings and returns a DataFrame.
Intermediate output is written to a new ``Workspace``; to build on earlier results, call the jobs
directly with your own sinks.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeline.plans import (
    archives,
    cleaning,
    clocks,
    documents,
    ingest,
    live,
    models,
    process,
    shop_floor,
    telemetry,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    live,
    traffic,
    telemetry,
    archives,
    cleaning,
    clocks,
    process,
    shop_floor,
    documents,
    models,
)


def catalog() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
