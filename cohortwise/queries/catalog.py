"""Look up the built-in queries and their DuckDB equivalents by name."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

from cohortwise import queries


def _list_topics() -> list[str]:
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return [module.name for module in modules if module.ispkg]


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries keyed by name, in topic order."""
    return {
        name: member
        for topic in _list_topics()
        for name, member in vars(import_module(topic)).items()
        if inspect.isfunction(member)
        and member.__module__ == topic
        and not name.startswith("_")
    }


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every ``.sql`` file in the topic packages, keyed by file stem."""
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8").strip()
        for topic in _list_topics()
        for entry in files(topic).iterdir()
        if entry.name.endswith(".sql")
    }


def expand_sql(template: str) -> str:
    """Recursively replace each ``{{name}}`` with the query in ``name.sql``, so only base tables are referenced."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_equivalent_sql(match[1])}\n)",
        template,
    )


def load_equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query. It expects views named after the input tables."""
    return expand_sql(sql_files()[name])
