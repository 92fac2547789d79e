"""Catalog of named queries: public functions in ``queries`` modules that take ``spark`` and ``source`` first."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_PACKAGES = (
    "ingest",
    "models",
    "quality",
    "reports",
    "plans",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions by name. The first line of each query's docstring is its description."""
    queries = {}
    for package in _QUERY_PACKAGES:
        module = import_module(f"tillhouse.{package}.queries")
        for name, member in vars(module).items():
            is_public = (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            )
            if is_public and list(inspect.signature(member).parameters)[:2] == [
                "spark",
                "source",
            ]:
                queries[name] = member
    return queries
