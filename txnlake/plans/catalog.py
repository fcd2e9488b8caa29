"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txnlake.plans import (
    analytics,
    audits,
    drills,
    health,
    lake,
    learning,
    messaging,
    reports,
    streams,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    lake,
    drills,
    messaging,
    reports,
    upkeep,
    audits,
    health,
    analytics,
    streams,
    learning,
)


def all_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
