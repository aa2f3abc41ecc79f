"""Predefined queries that expose every job and report as ``query(spark, data_dir)``.

The input dataset (see ``sources.dataset``) is read-only. Queries that run a write job use a new
directory under ``spark.checkpoint.dir`` and return rows read back from it.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, in constants named after
the queries. This reference SQL shares no logic with the library; the tests compare the two.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "loading",
    "modelling",
    "quality",
    "profiling",
    "reporting",
    "streams",
    "analytics",
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions of all topic modules, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
