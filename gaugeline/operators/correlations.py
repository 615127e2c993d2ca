"""Machine profiles and sensor correlations.

Correlations use pairwise-complete rows. Aggregating each pair separately would recompute a
sensor's statistics for every pair it belongs to. Instead, readings are grouped by machine and
null pattern, so each sensor is aggregated once, and the correlations are then derived from this
small set of partial aggregates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gaugeline.functions.values import (
    Sql,
    all_of,
    is_finite,
    named_columns,
    only_if,
    all_not_null,
)
from gaugeline.operators.columns import (
    with_columns,
    with_columns_evaluated_once,
    stack_rows,
)
from gaugeline.operators.profiles import nullify_non_finite_measures
from gaugeline.plant import MEASURE_PAIRS, MEASURES

Pair = tuple[str, str]
Pairs = Sequence[Pair]


def compute_partial_profiles(
    telemetry: DataFrame,
    measures: Sequence[str] = MEASURES,
    pairs: Pairs = MEASURE_PAIRS,
) -> DataFrame:
    """Compute moments per non-null machine ID and null pattern of the measures. Supports streaming."""
    null_bitmask = " + ".join(
        f"if({name} IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(measures)
    )
    measure_aggs = {
        f"{stat}_{name}": f"{stat}({name})"
        for name in measures
        for stat in ("avg", "min", "max", "var_pop")
    }
    covariance_aggs = {
        f"covar_{left}_{right}": f"covar_pop({left}, {right})" for left, right in pairs
    }
    grouped_readings = telemetry.filter(all_not_null("machine_id")).groupBy(
        "machine_id", *named_columns(missing=null_bitmask)
    )
    return grouped_readings.agg(
        *named_columns(readings="count(*)", **measure_aggs, **covariance_aggs)
    )


def merge_partial_profiles(
    partials: DataFrame,
    measures: Sequence[str] = MEASURES,
    pairs: Pairs = MEASURE_PAIRS,
) -> DataFrame:
    """Merge partial aggregates into per-machine means, minima, maxima and pairwise correlations.

    A machine is dropped if any statistic is null or NaN. This happens when it has a single reading, or
    a sensor that is constant, is missing, reports NaN or reports an infinity used in a correlation.
    """
    agg_exprs = {}
    for name in measures:
        count_expr = f"sum({only_if(all_not_null(f'avg_{name}'), 'readings')})"
        agg_exprs[f"avg_{name}"] = f"sum(readings * avg_{name}) / {count_expr}"
        agg_exprs |= {
            f"{stat}_{name}": f"{stat}({stat}_{name})" for stat in ("min", "max")
        }
    profiles = _merge_partials(partials, measures, pairs, agg_exprs)
    return profiles.filter(
        f"forall(array({', '.join(profiles.columns[1:])}), x -> x IS NOT NULL AND NOT isnan(x))"
    )


def compute_machine_profiles(
    telemetry: DataFrame,
    measures: Sequence[str] = MEASURES,
    pairs: Pairs = MEASURE_PAIRS,
) -> DataFrame:
    """Compute the profile of each machine with well-defined statistics; see ``merge_partial_profiles``."""
    return merge_partial_profiles(
        compute_partial_profiles(telemetry, measures, pairs), measures, pairs
    )


def compute_pair_correlations(
    telemetry: DataFrame, pairs: Pairs = MEASURE_PAIRS
) -> DataFrame:
    """Compute the correlation and count of finite readings per machine and sensor pair."""
    measures = sorted({name for pair in pairs for name in pair})
    count_aggs = {
        f"readings_{_pair_label(pair)}": f"coalesce({_pair_aggregate_expr('sum', 'readings', pair)}, 0)"
        for pair in pairs
    }
    exprs_by_pair = {
        label: {"readings": f"readings_{label}", "correlation": f"corr_{label}"}
        for label in map(_pair_label, pairs)
    }
    partials = compute_partial_profiles(
        nullify_non_finite_measures(telemetry, measures), measures, pairs
    )
    return stack_rows(
        _merge_partials(partials, measures, pairs, count_aggs),
        ["machine_id"],
        "pair",
        exprs_by_pair,
    )


def _merge_partials(
    partials: DataFrame,
    measures: Sequence[str],
    pairs: Pairs,
    agg_exprs: Mapping[str, Sql],
) -> DataFrame:
    """Aggregate the partials per machine, returning ``agg_exprs`` followed by each pair's correlation."""
    offset_exprs = {
        _offset_column_name(name, pair): _pair_mean_offset_expr(name, pair)
        for pair in pairs
        for name in pair
    }
    correlation_exprs = {_pair_label(pair): _correlation_expr(pair) for pair in pairs}
    machine_stats = (
        with_columns(partials, **offset_exprs)
        .groupBy("machine_id")
        .agg(*named_columns(**agg_exprs, **correlation_exprs))
    )
    clamped_exprs = {
        f"corr_{pair}": only_if(is_finite(pair), f"greatest(least({pair}, 1D), -1D)")
        for pair in correlation_exprs
    }
    return with_columns_evaluated_once(machine_stats, **clamped_exprs).drop(
        *correlation_exprs
    )


def _pair_aggregate_expr(agg_func: str, value: Sql, pair: Pair) -> Sql:
    """Build an aggregate expression over the partials in which both measures of a pair are non-null."""
    return f"{agg_func}({only_if(all_not_null(f'covar_{_pair_label(pair)}'), value)})"


def _pair_label(pair: Pair) -> str:
    return "_".join(pair)


def _offset_column_name(measure: str, pair: Pair) -> str:
    return f"offset_{measure}_in_{_pair_label(pair)}"


def _pair_mean_offset_expr(measure: str, pair: Pair) -> Sql:
    total = _pair_aggregate_expr("sum", f"readings * avg_{measure}", pair)
    count = _pair_aggregate_expr("sum", "readings", pair)
    return f"avg_{measure} - {total} OVER (PARTITION BY machine_id) / {count} OVER (PARTITION BY machine_id)"


def _correlation_expr(pair: Pair) -> Sql:
    """Build a Pearson correlation that is null if either measure is constant, where Spark's ``corr`` fails the job."""

    def co_moment_expr(partial_covariance: Sql, x: str, y: str) -> Sql:
        return _pair_aggregate_expr(
            "sum",
            f"readings * ({partial_covariance} + {_offset_column_name(x, pair)} * {_offset_column_name(y, pair)})",
            pair,
        )

    non_constant_checks = (
        f"{_pair_aggregate_expr('min', f'min_{name}', pair)} < {_pair_aggregate_expr('max', f'max_{name}', pair)}"
        for name in pair
    )
    denominator = " * ".join(
        f"sqrt({co_moment_expr(f'var_pop_{name}', name, name)})" for name in pair
    )
    return only_if(
        all_of(non_constant_checks),
        f"try_divide({co_moment_expr(f'covar_{_pair_label(pair)}', *pair)}, {denominator})",
    )
