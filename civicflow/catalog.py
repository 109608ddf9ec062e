"""Discover the library's queries and streaming jobs by name, for the CLI and the tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from civicflow import models, plans, streaming, upkeep

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every function whose parameters are exactly ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _iter_modules(streaming, upkeep, plans, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def discover_streaming_jobs() -> dict[str, ModuleType]:
    """Return every streaming module that defines ``start(spark, job, ...)``, keyed by name."""
    return {
        module.__name__.rpartition(".")[2]: module
        for module in _iter_modules(streaming)
        if hasattr(module, "start")
    }


def _iter_modules(*packages: ModuleType) -> Iterator[ModuleType]:
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)
