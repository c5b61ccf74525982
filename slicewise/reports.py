"""Report discovery. Each public function in a ``queries`` module is a named report."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from slicewise import plans, streaming


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_available_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all report functions by name. Each takes a SparkSession and a data directory."""
    reports = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            if module.name.endswith(".queries"):
                reports |= get_public_functions(importlib.import_module(module.name))
    return reports
