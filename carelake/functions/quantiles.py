"""Approximate quantiles computed from a sketch that can be merged across tasks."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import percentile_approx

# The relative rank error of an estimate is at most 1 / ACCURACY.
ACCURACY = 2000


def approx_quantiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one aggregate expression per named quantile, all sharing a single sketch."""
    estimates = percentile_approx(column, list(quantiles.values()), ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
