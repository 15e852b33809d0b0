"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from carelake.plans import (
    gaps,
    history,
    ingestion,
    operations,
    patients,
    product,
    quality,
    scoring,
    utilization,
)

_MODULES = (
    ingestion,
    patients,
    gaps,
    utilization,
    history,
    quality,
    scoring,
    product,
    operations,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
