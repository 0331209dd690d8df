"""Registry for looking up built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from keelwatch.queries import (
    billing,
    churn,
    dashboard,
    jobs,
    quality,
    reports,
    scores,
    signals,
    streams,
    usage,
)

QUERY_MODULES = (
    signals,
    scores,
    reports,
    dashboard,
    quality,
    usage,
    billing,
    churn,
    jobs,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }
