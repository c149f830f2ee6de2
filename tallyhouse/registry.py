"""The named queries: the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "cleaning",
    "reports",
    "plans",
    "dashboard",
    "quality",
    "intake",
    "changes",
    "streaming",
    "customers",
    "products",
    "estimates",
    "models",
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Every query by name. Each takes a session and a folder of sales tables."""
    modules = [import_module(f"tallyhouse.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
