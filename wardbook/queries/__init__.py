"""Named queries: each takes a SparkSession and a directory of source tables and returns a DataFrame.

Queries bind plans and jobs to table names and never write to the input directory. Queries that run a
job use a scratch warehouse, with a copy of any table the job modifies, and return the job's output.
Each module has a matching ``*_sql.py`` with the equivalent DuckDB SQL under the query's name in
uppercase; the tests validate every query against that reference SQL.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

TOPICS = (
    "outpatient",
    "inpatient",
    "stays",
    "lab",
    "network",
    "statistics",
    "replication",
    "replica",
    "operations",
    "quality",
    "predictions",
    "drilldown",
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, ordered by topic and then by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
