"""Per-machine regression and anomaly models, fitted from means and covariances.

A single aggregation computes the moments of all machines. Each machine's small matrix is then factored
and solved in column expressions, so its readings never need to be collected on a single node.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from gaugeline.functions.aggregates import varies
from gaugeline.functions.values import (
    Sql,
    all_of,
    is_finite,
    named_columns,
    number,
    all_not_null,
)
from gaugeline.operators.columns import with_columns, with_columns_evaluated_once
from gaugeline.operators.skew import LookupTable
from gaugeline.plant import MEASURES

_VIBRATION_INPUTS = ("volt", "rotate", "pressure")
# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47
# A correlation matrix with a determinant at or below this value is too close to singular to invert.
MIN_DETERMINANT = 1e-6


def filter_complete_readings(
    telemetry: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the rows with a non-null ``machine_id`` and a finite value for every measure."""
    return telemetry.filter(all_not_null("machine_id")).filter(is_finite(*measures))


def _sum_terms(terms: Iterable[Sql]) -> Sql:
    return f"({' + '.join(terms) or '0D'})"


def _is_invertible(size: int) -> Sql:
    """Build a predicate that checks whether the correlation matrix of the first ``size`` measures is safely invertible."""
    determinant = " * ".join(f"pow(factor_{n}_{n}, 2)" for n in range(size))
    return f"nanvl({determinant}, 0D) > {number(MIN_DETERMINANT)}"


def _compute_cholesky_moments(
    telemetry: DataFrame, measures: Sequence[str], min_readings: int
) -> DataFrame:
    """Compute each machine's ``mean_i``, ``stddev_i`` and ``factor_i_j``, the Cholesky factor of its correlation matrix.

    Column suffixes are measure indices. Machines with too few readings or a constant measure are excluded.
    """
    aggregations = {"readings": "count(*)", "varied": all_of(map(varies, measures))}
    for i, name in enumerate(measures):
        aggregations |= {
            f"mean_{i}": f"avg({name})",
            f"stddev_{i}": f"stddev_samp({name})",
        }
        aggregations |= {
            f"covariance_{i}_{j}": f"covar_samp({name}, {measures[j]})"
            for j in range(i)
        }
    machines = (
        filter_complete_readings(telemetry, measures)
        .groupBy("machine_id")
        .agg(*named_columns(**aggregations))
    )
    machines = machines.filter(f"varied AND readings >= {min_readings}").drop("varied")

    def partial_dot_product(i: int, j: int) -> Sql:
        return _sum_terms(f"factor_{i}_{k} * factor_{j}_{k}" for k in range(j))

    def off_diagonal_entry(i: int, j: int) -> Sql:
        correlation = f"try_divide(covariance_{i}_{j}, stddev_{i} * stddev_{j})"
        return (
            f"try_divide({correlation} - {partial_dot_product(i, j)}, factor_{j}_{j})"
        )

    for j in range(len(measures)):
        machines = with_columns_evaluated_once(
            machines,
            **{
                f"factor_{j}_{j}": f"sqrt(greatest(1 - {partial_dot_product(j, j)}, 0D))"
            },
        )
        machines = with_columns(
            machines,
            **{
                f"factor_{i}_{j}": off_diagonal_entry(i, j)
                for i in range(j + 1, len(measures))
            },
        )
    return machines


def fit_regressions(
    telemetry: DataFrame,
    target: str = "vibration",
    inputs: Sequence[str] = _VIBRATION_INPUTS,
    min_readings: int = 10,
) -> DataFrame:
    """Fit a least-squares regression of ``target`` on ``inputs`` per machine, returning coefficients and ``r2``.

    Machines with too few readings, a constant measure or collinear inputs are excluded.
    """
    y = len(inputs)
    machines = _compute_cholesky_moments(
        telemetry, (*inputs, target), min_readings
    ).filter(_is_invertible(y))
    for j in reversed(range(y)):
        solved_terms = _sum_terms(f"factor_{i}_{j} * beta_{i}" for i in range(j + 1, y))
        machines = with_columns(
            machines,
            **{f"beta_{j}": f"(factor_{y}_{j} - {solved_terms}) / factor_{j}_{j}"},
        )
    slopes = {
        f"coef_{name}": f"beta_{j} * stddev_{y} / stddev_{j}"
        for j, name in enumerate(inputs)
    }
    return with_columns(machines, **slopes).selectExpr(
        "machine_id",
        "readings",
        f"mean_{y} - {_sum_terms(f'{slope} * mean_{j}' for j, slope in enumerate(slopes))} AS intercept",
        *slopes,
        f"least({_sum_terms(f'pow(factor_{y}_{j}, 2)' for j in range(y))}, 1D) AS r2",
    )


def regression_prediction(inputs: Sequence[str] = _VIBRATION_INPUTS) -> Sql:
    """Build the prediction expression for readings joined to the output of ``fit_regressions`` on ``machine_id``."""
    return _sum_terms(["intercept", *(f"coef_{name} * {name}" for name in inputs)])


def fit_anomaly_models(
    telemetry: DataFrame, min_readings: int = 20, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Fit anomaly models, returning one row per machine with enough readings and an invertible covariance matrix."""
    return _compute_cholesky_moments(telemetry, measures, min_readings).filter(
        _is_invertible(len(measures))
    )


def score_anomalies(
    telemetry: DataFrame,
    stored_models: DataFrame,
    threshold: float = ANOMALY_THRESHOLD,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Add ``score``, the squared Mahalanobis distance, and an ``anomalous`` flag to each complete reading.

    Both are null for machines with no row in the output of ``fit_anomaly_models``.
    """
    model_columns = [
        name
        for name in stored_models.columns
        if name.startswith(("mean_", "stddev_", "factor_"))
    ]
    models = LookupTable(
        stored_models.select("machine_id", *model_columns), "machine_id"
    )
    readings = models.join_to(filter_complete_readings(telemetry, measures), "left")
    for i, name in enumerate(measures):
        expected = _sum_terms(f"factor_{i}_{j} * surprise_{j}" for j in range(i))
        readings = with_columns(
            readings,
            **{
                f"surprise_{i}": f"(({name} - mean_{i}) / stddev_{i} - {expected}) / factor_{i}_{i}"
            },
        )
    score = _sum_terms(f"surprise_{i} * surprise_{i}" for i in range(len(measures)))
    return with_columns(
        readings.selectExpr(*telemetry.columns, f"{score} AS score"),
        anomalous=f"score > {number(threshold)}",
    )
