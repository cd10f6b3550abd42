"""Catalog of built-in queries on customer tables: every `query_<name>(spark, tables)` function in the packages below."""

import importlib
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from custweave import analytics, models, plans, quality, sources, streaming, upkeep

_QUERY_PREFIX = "query_"


def _iter_query_modules() -> Iterator[ModuleType]:
    for package in (analytics, models, plans, quality, sources, streaming, upkeep):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return a mapping of query names to functions, sorted by name."""
    members = (
        member for module in _iter_query_modules() for member in vars(module).items()
    )
    return dict(
        sorted(
            (name.removeprefix(_QUERY_PREFIX), query)
            for name, query in members
            if name.startswith(_QUERY_PREFIX)
        )
    )
