"""Plan discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadbay import plans

Plan = Callable[[SparkSession, str], DataFrame]

_SUPPORT_MODULES = ("catalog", "desk")


def all_plans() -> dict[str, Plan]:
    """Return the plan modules' public functions that require exactly ``spark`` and ``data_dir``."""
    plans_by_name = {}
    for _, module_name, _ in pkgutil.iter_modules(plans.__path__):
        if module_name in _SUPPORT_MODULES:
            continue
        module = importlib.import_module(f"{plans.__name__}.{module_name}")
        for function in vars(module).values():
            if inspect.isfunction(function) and inspect.getmodule(function) is module:
                if _is_plan(function):
                    plans_by_name[function.__name__] = function
    return plans_by_name


def equivalent_sql(plan: Plan) -> str | None:
    """Return the plan's equivalent DuckDB query, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)


def _is_plan(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return not function.__name__.startswith("_") and required == ["spark", "data_dir"]
