"""Plan lookup by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattshed.plans import (
    derivations,
    fleet,
    landing,
    learning,
    loading,
    monitoring,
    reporting,
    streams,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    landing,
    loading,
    reporting,
    derivations,
    fleet,
    monitoring,
    streams,
    learning,
)


def discover_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
