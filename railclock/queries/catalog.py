"""Discovery of query entry points by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from railclock.queries import (
    analysis,
    builds,
    dashboard,
    diagnostics,
    learning,
    loading,
    quality,
    schedule,
    staging,
    streams,
)


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the batch and streaming query modules, keyed by name."""
    batch_modules = (
        loading,
        staging,
        schedule,
        builds,
        dashboard,
        quality,
        diagnostics,
        analysis,
        learning,
    )
    return {
        name: member
        for module in (*batch_modules, streams)
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
