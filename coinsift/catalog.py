"""Registry of jobs and warehouse operations by name, for the CLI and schedulers."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

from coinsift import admin, plans


def _get_public_functions(module: ModuleType) -> dict[str, Callable]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the `coinsift.plans` modules, keyed by name."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= _get_public_functions(import_module(module.name))
    return jobs


def get_operations() -> dict[str, Callable[..., DataFrame | None]]:
    """Return the warehouse operations in `coinsift.admin`, keyed by name."""
    return _get_public_functions(admin)


def get_sql_statements() -> dict[str, str]:
    """Return the DuckDB SQL statement for each job that has one, keyed by job name."""
    scripts = resources.files(plans).joinpath("sql").iterdir()
    return {script.name.removesuffix(".sql"): script.read_text() for script in scripts}
