"""Per-machine baselines for a measure, computed by iterative sigma clipping.

Readings are aggregated into distinct values and counts per machine. These stay distributed across
the cluster, and each iteration reads only the remaining values of machines that have not converged.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from gaugeline.functions.aggregates import varies, weighted_mean
from gaugeline.functions.values import (
    Sql,
    is_finite,
    named_columns,
    number,
    all_not_null,
)
from gaugeline.operators.columns import with_columns
from gaugeline.operators.skew import LookupTable
from gaugeline.storage import materialize


def clipped_baselines(
    telemetry: DataFrame, measure: str = "volt", deviations: float = 3
) -> DataFrame:
    """Remove values more than ``deviations`` standard deviations from their machine's mean, until convergence.

    Returns the number of finite ``readings``, how many were ``kept``, the number of ``rounds``
    that removed outliers, and the ``mean`` and ``stddev`` of the retained readings.
    """
    if deviations < 1:
        raise ValueError(
            f"clipping at {deviations} deviations could remove every value"
        )

    def is_inlier(value: Sql) -> Sql:
        return f"(coalesce(stddev, 0D) = 0 OR abs({value} - mean) <= {number(deviations)} * stddev)"

    readings = telemetry.filter(all_not_null("machine_id")).filter(is_finite(measure))
    remaining = readings.groupBy("machine_id", *named_columns(value=measure)).agg(
        *named_columns(n="count(*)", readings="bigint(NULL)")
    )
    is_converged = f"{is_inlier('low')} AND {is_inlier('high')}"
    converged_dfs = []
    for iteration in count():
        value_counts = materialize(remaining, "values")
        machine_stats = materialize(_compute_stats(value_counts), "clipping")
        converged_dfs.append(
            with_columns(machine_stats.filter(is_converged), rounds=str(iteration))
        )
        unconverged = LookupTable(
            machine_stats.filter(f"NOT ({is_converged})"), "machine_id"
        )
        if unconverged.is_empty:
            return reduce(DataFrame.union, converged_dfs).select(
                "machine_id", "readings", "kept", "rounds", "mean", "stddev"
            )
        remaining = (
            unconverged.join_to(value_counts.drop("readings"))
            .filter(is_inlier("value"))
            .select(value_counts.columns)
        )


def _compute_stats(value_counts: DataFrame) -> DataFrame:
    """Compute per-machine stats in two passes (mean, then variance) so the result does not depend on partitioning."""
    aggregations = {
        "readings": "coalesce(max(readings), sum(n))",
        "kept": "sum(n)",
        "low": "min(value)",
        "high": "max(value)",
        "mean": f"if({varies('value')}, {weighted_mean('value', 'n')}, min(value))",
    }
    means = LookupTable(
        materialize(
            value_counts.groupBy("machine_id").agg(*named_columns(**aggregations)),
            "means",
        ),
        "machine_id",
    )
    grouped = means.join_to(value_counts.drop("readings")).groupBy(
        "machine_id", *aggregations
    )
    return grouped.agg(
        *named_columns(
            stddev="sqrt(try_divide(sum(n * (value - mean) * (value - mean)), kept - 1))"
        )
    )
