"""Discover the built-in reports: the functions taking `(spark, data_dir)` in each package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "model",
    "analytics",
    "measures",
    "dashboard",
    "learning",
    "quality",
    "plans",
)


def get_available_reports() -> dict[str, Report]:
    """Return all reports, keyed by name."""
    modules = [import_module(f"tillhouse.{package}.queries") for package in _PACKAGES]
    return {
        name: report
        for module in modules
        for name, report in get_module_reports(module).items()
    }


def get_module_reports(module: ModuleType) -> dict[str, Report]:
    """Return the public functions defined in `module`, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
