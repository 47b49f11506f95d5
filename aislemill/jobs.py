"""Registry of jobs and reports by name, also exposed as attributes: ``jobs.ingest_bundled(spark, data_dir)``.

A job is any public function in ``plans`` or ``streaming`` whose only required parameters are
``spark`` and ``data_dir``. Jobs are discovered automatically and made available here and in the CLI.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from aislemill import plans, streaming

Job = Callable[..., DataFrame]


def _discover_jobs() -> Iterator[tuple[str, Job]]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if (
                    function.__module__ == module.name
                    and required == ["spark", "data_dir"]
                    and name[0] != "_"
                ):
                    yield name, function


JOBS = dict(sorted(_discover_jobs()))


def __getattr__(name: str) -> Job:
    if name not in JOBS:
        raise AttributeError(f"there is no job named {name!r}")
    return JOBS[name]
