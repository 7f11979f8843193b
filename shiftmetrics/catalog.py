"""Catalog of named queries: every library function that takes ``(spark, data_dir)``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from shiftmetrics import learning, plans, streaming


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in module order."""
    queries_by_name = {}
    for package in (plans, streaming, learning):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries_by_name[name] = function
    return queries_by_name
