"""Quantile estimates from a mergeable sketch of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import percentile_approx

from opslens.functions.basics import ColumnOrName

# Each estimate is an actual input value, with a relative rank error of at most 1 / ACCURACY.
ACCURACY = 5_000


def approx_quantiles(
    value: ColumnOrName, percentiles: Sequence[int], unit: str
) -> list[Column]:
    """Return approximate percentile aggregates named like ``p95_<unit>``, sharing one sketch."""
    estimates = percentile_approx(value, [pct / 100 for pct in percentiles], ACCURACY)
    return [
        estimates[index].alias(f"p{pct}_{unit}")
        for index, pct in enumerate(percentiles)
    ]
