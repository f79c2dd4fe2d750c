"""Predefined jobs and queries over a directory of input tables.

Every public function in the modules listed in ``TOPICS`` takes ``(spark, data_dir)`` and returns
a DataFrame; ``python -m gridpanel`` runs them by name. Plans that write output also take a
``folder``. If it is omitted, they use a new directory under ``spark.checkpoint.dir`` that exists
for the lifetime of the application.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "monthly",
    "ingest",
    "warehouse",
    "quality",
    "revisions",
    "streams",
    "analysis",
    "regressions",
    "forecasting",
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions keyed by name, in topic order."""
    return {
        name: member
        for module in (import_module(f"{__name__}.{topic}") for topic in TOPICS)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
