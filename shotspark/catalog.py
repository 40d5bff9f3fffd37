"""Job discovery and option handling for the command line."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping
from dataclasses import is_dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from shotspark import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs listed in each ``plans`` or ``streaming`` module's ``JOBS``, by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_job_options(job: Job) -> dict[str, Any]:
    """Return the job's scalar options and their defaults, including settings dataclass fields.

    Tuples of strings are returned as comma-separated strings.
    """
    options = {}
    for name, default in _get_parameter_defaults(job).items():
        default = ",".join(default) if _is_string_tuple(default) else default
        options |= vars(default) if is_dataclass(default) else {name: default}
    return {
        name: value
        for name, value in options.items()
        if isinstance(value, int | float | str)
    }


def build_job_kwargs(job: Job, options: Mapping[str, Any]) -> dict[str, Any]:
    """Build the job's keyword arguments from ``options``, ignoring those it doesn't accept."""
    kwargs = {}
    for name, default in _get_parameter_defaults(job).items():
        if is_dataclass(default):
            overrides = {
                field: options[field] for field in vars(default) if field in options
            }
            kwargs[name] = replace(default, **overrides)
        elif name in options and _is_string_tuple(default):
            kwargs[name] = tuple(filter(None, options[name].split(",")))
        elif name in options:
            kwargs[name] = options[name]
    return kwargs


def _is_string_tuple(value: Any) -> bool:
    return isinstance(value, tuple) and all(isinstance(item, str) for item in value)


def _get_parameter_defaults(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
