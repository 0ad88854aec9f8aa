"""Discover the named jobs that run on a folder of staged tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = ("model", "plans", "quality", "analytics", "learning")


def discover_jobs() -> dict[str, Job]:
    """Return the public DataFrame-returning functions in each ``queries`` module, keyed by name."""
    modules = [
        import_module(f"policymart.{package}.queries") for package in JOB_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if inspect.signature(function).return_annotation is DataFrame
    }
