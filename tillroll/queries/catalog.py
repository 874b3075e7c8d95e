"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.queries import (
    baskets,
    customers,
    estimates,
    events,
    intake,
    live,
    models,
    orders,
    sales,
)

_MODULES = intake, orders, events, sales, baskets, customers, estimates, models, live


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
