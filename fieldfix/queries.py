"""Registry of all queries in the library, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fieldfix.plans import (
    coordinate_audits,
    coverage,
    estimates,
    history,
    maps,
    models,
    proximity,
    runs,
    source_audits,
    trials,
)
from fieldfix.streaming import replays

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    runs,
    trials,
    history,
    source_audits,
    coordinate_audits,
    proximity,
    maps,
    coverage,
    estimates,
    models,
    replays,
)

QUERIES: dict[str, Query] = {
    name: getattr(module, name) for module in MODULES for name in module.__all__
}
