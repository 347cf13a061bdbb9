"""Discovery of the entry points that run on a directory of input tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from contractflow import jobs, plans, reports, streaming


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job, plan, report and streaming functions whose first parameters are ``spark, data_dir``."""
    entry_points = {}
    for package in (jobs, plans, reports, streaming):
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(info.name), inspect.isfunction
            ):
                signature_matches = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    signature_matches
                    and function.__module__ == info.name
                    and not name.startswith("_")
                ):
                    entry_points[name] = function
    return entry_points
