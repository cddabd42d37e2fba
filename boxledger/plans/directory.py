"""Registry for looking up plans by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from boxledger.plans import (
    annotation_files,
    boxes,
    checks,
    copies,
    edits,
    lists,
    loads,
    merges,
    reporting,
    streams,
)

PLAN_MODULES = (
    loads,
    lists,
    annotation_files,
    merges,
    edits,
    checks,
    reporting,
    copies,
    boxes,
    streams,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in PLAN_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
