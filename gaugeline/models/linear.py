"""Plant-wide least-squares regression from a covariance matrix aggregated in Spark."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.aggregates import varies
from gaugeline.functions.values import Sql, finite_or_null, number
from gaugeline.sinks.tables import SnapshotTable
from gaugeline.sources.tables import create_literal_table

_MODEL_SCHEMA = (
    "level double, terms array<struct<input: string, centre: double, weight: double>>"
)
# Relative singular value cutoff below which the standardised inputs are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-10


class Moments(NamedTuple):
    """Row count, means and population covariance of a set of columns. Covariance is exactly 0 for constant columns."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    def weights(
        self, num_inputs: int, prior_cases: float | Sequence[float] = 0
    ) -> np.ndarray:
        """Regress the last column on the first ``num_inputs`` and return the weights. Constant inputs get 0.

        ``prior_cases`` is the ridge penalty, expressed as a number of pseudo-observations with no effect.
        """
        stddev = np.sqrt(np.diag(self.covariance)[:num_inputs])
        active = np.flatnonzero(np.isfinite(stddev) & (stddev > 0))
        scale = stddev[active]
        correlation = self.covariance[np.ix_(active, active)] / np.outer(scale, scale)
        correlation += np.diag(np.broadcast_to(prior_cases, num_inputs)[active]) / max(
            self.count, 1
        )
        weights = np.zeros(num_inputs)
        weights[active] = (
            np.linalg.lstsq(
                correlation,
                self.covariance[active, -1] / scale,
                rcond=_COLLINEARITY_TOLERANCE,
            )[0]
            / scale
        )
        return weights


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of columns whose values are finite or null, imputing nulls with the column mean.

    The first pass computes the means and the second sums the centred products, which is
    numerically stable for readings with a large mean and a small variance.
    """
    mean_exprs = ", ".join(f"coalesce(avg({name}), 0D)" for name in columns)
    varies_exprs = ", ".join(varies(name) for name in columns)
    count, means, variance_flags = df.selectExpr(
        "count(*)", f"array({mean_exprs})", f"array({varies_exprs})"
    ).first()
    centred = df.selectExpr(
        *(
            (
                f"coalesce({name} - {number(mean)}, 0D) AS c{index}"
                if has_variance
                else f"0D AS c{index}"
            )
            for index, (name, mean, has_variance) in enumerate(
                zip(columns, means, variance_flags)
            )
        )
    )
    upper_indices = np.triu_indices(len(columns))
    product_exprs = ", ".join(
        f"coalesce(sum(c{row} * c{column}), 0D)" for row, column in zip(*upper_indices)
    )
    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = centred.selectExpr(
        f"array({product_exprs})"
    ).first()[0]
    return Moments(count, np.array(means), covariance / max(count, 1))


class Term(NamedTuple):
    """One input of a linear model. Missing values are imputed with ``centre``."""

    input: str
    centre: float
    weight: float


@dataclass(frozen=True)
class LinearModel:
    """Predicts ``level`` plus the weighted sum of the centred inputs, or null if ``level`` is None."""

    level: float | None
    terms: tuple[Term, ...] = ()

    @classmethod
    def fit(
        cls,
        moments: Moments,
        inputs: Sequence[str],
        prior_cases: float | Sequence[float] = 0,
    ) -> Self:
        """Regress the last column of ``moments`` on the leading columns, named by ``inputs``, using least squares."""
        if moments.count == 0:
            return cls(None)
        fitted = zip(
            inputs,
            moments.mean.tolist(),
            moments.weights(len(inputs), prior_cases).tolist(),
        )
        terms = (Term(name, mean, weight) for name, mean, weight in fitted if weight)
        return cls(float(moments.mean[-1]), tuple(terms))

    def prediction(self) -> Sql:
        """Build the prediction expression from columns named after the inputs, falling back to ``level`` on overflow."""
        if self.level is None:
            return "double(NULL)"
        level = number(self.level)
        term_exprs = [
            f"{number(term.weight)} * coalesce({term.input} - {number(term.centre)}, 0D)"
            for term in self.terms
        ]
        return f"coalesce({finite_or_null('(' + ' + '.join([level, *term_exprs]) + ')')}, {level})"

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row table, overwriting any existing model."""
        SnapshotTable(spark, path).write(
            create_literal_table(spark, [(self.level, self.terms)], _MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        level, terms = SnapshotTable(spark, path).read().first()
        return cls(level, tuple(Term(*term) for term in terms))
