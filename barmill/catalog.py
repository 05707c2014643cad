"""Built-in query catalog: ``<name>_query`` functions taking a SparkSession and a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

MARKET_PACKAGES = ("analytics", "audits", "models", "operators", "plans", "sources")


def get_builtin_queries() -> dict[str, Query]:
    """Return all built-in market data queries, keyed by name."""
    packages = [importlib.import_module(f"barmill.{name}") for name in MARKET_PACKAGES]
    module_infos = [
        module_info
        for package in packages
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name.removesuffix("_query"): function
        for module in (
            importlib.import_module(module_info.name) for module_info in module_infos
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.endswith("_query") and not name.startswith("_")
    }
