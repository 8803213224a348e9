"""Ready-to-run jobs.

Each takes a session and ``data``, a snapshot folder or a :class:`~billferry.sources.Source`, and returns
its result as a DataFrame. Jobs that write output also take ``out_dir``, which defaults to a new folder
under ``spark.checkpoint.dir``. The ``sql`` folder contains the equivalent DuckDB SQL for each job.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the jobs in each module of this package and return them keyed by name."""
    modules = [
        import_module(f"{__name__}.{module.name}") for module in iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    }
