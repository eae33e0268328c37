"""The list of jobs that the command line offers."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import wraps
from typing import TypeVar

from pyspark.sql import DataFrame

from tabcast import plans
from tabcast.sources.outputs import default_out_dir

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Offer a function of a session and a data folder under its own name.

    If it takes an ``out_dir`` and is given none, it gets its folder under the output root.
    """
    signature = inspect.signature(function)

    @wraps(function)
    def delivering(*args, **kwargs) -> DataFrame:
        given = signature.bind(*args, **kwargs).arguments
        if not given.get("out_dir"):
            given["out_dir"] = default_out_dir(given["spark"], function.__name__)
        return function(**given)

    _JOBS[function.__name__] = (
        delivering if "out_dir" in signature.parameters else function
    )
    return _JOBS[function.__name__]


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job, by name."""
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
