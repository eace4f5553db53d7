"""Catalog of named queries: functions that require only `(spark, data_dir)` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "history",
    "insights",
    "monitoring",
    "plans",
    "quality",
    "sources",
    "streaming",
)


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    signature = inspect.signature(member)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    packages = (importlib.import_module(f"lauter.{name}") for name in _PACKAGES)
    module_infos = (
        info
        for pkg in packages
        for info in pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.")
    )
    modules = (importlib.import_module(info.name) for info in module_infos)
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, _is_query)
    }


def get_query_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]
