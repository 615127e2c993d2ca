"""Aggregate expressions that tolerate faulty sensor data. All support map-side partial aggregation."""

from gaugeline.functions.values import Sql, only_if, all_not_null


def varies(value: Sql) -> Sql:
    """Return whether a group has at least two distinct values.

    Variance is unreliable here: merging partial aggregates of a constant leaves floating-point error.
    """
    return f"(min({value}) < max({value}))"


def sample_stddev(value: Sql) -> Sql:
    """Return the sample standard deviation of finite values: null for a single value, exactly 0 if all are equal."""
    return f"CASE WHEN {varies(value)} THEN stddev_samp({value}) WHEN count({value}) > 1 THEN 0D END"


def weighted_mean(value: Sql, weight: Sql) -> Sql:
    """Return the mean weighted by the reading count ``weight``, or null if there are no readings."""
    return f"try_divide(sum({value} * {weight}), sum({weight}))"


def last_non_null(value: Sql, order_by: Sql) -> Sql:
    """Return the last non-null value ordered by ``order_by``, or null if there is none."""
    return f"max_by({value}, {only_if(all_not_null(value), order_by)})"
