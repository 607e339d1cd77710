"""Ship executor-side Python with the task instead of requiring an installed package."""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    """Pickle functions of ``module`` by value, so executors need no copy of this package."""
    cloudpickle.register_pickle_by_value(module)
