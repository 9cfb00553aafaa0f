"""Discovery of the jobs and reports that run on a snapshot."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

EntryPoint = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("layers", "plans", "maintenance", "streaming", "reports", "models")


def discover_entry_points() -> dict[str, EntryPoint]:
    """Return all public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    entry_points = {}
    for package in (import_module(f"gaugehouse.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                    entry_points[name] = function
    return entry_points
