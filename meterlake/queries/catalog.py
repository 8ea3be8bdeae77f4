"""Look up saved queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from meterlake.queries import (
    buildings,
    goals,
    help_desk,
    household,
    layers,
    learning,
    loads,
    maintenance,
    streams,
)

SavedQuery = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    household,
    buildings,
    goals,
    maintenance,
    help_desk,
    layers,
    loads,
    streams,
    learning,
)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def get_saved_queries() -> dict[str, SavedQuery]:
    """Return all saved queries, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_expected_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return name in _SQL_FILES


def load_expected_sql(name: str) -> str:
    """Load a query's reference SQL for tests, as one DuckDB statement over the input tables."""
    return expand_sql(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Replace each ``{{name}}`` in a statement with the SQL file of that name, as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", statement
    )
