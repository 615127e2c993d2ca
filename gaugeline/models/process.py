"""Heat-treatment process models: a soft sensor for the watched probe and PCA of the temperature probes."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from gaugeline.functions.values import (
    Sql,
    all_of,
    is_finite,
    named_columns,
    only_if,
    all_not_null,
)
from gaugeline.models.linear import LinearModel, compute_moments
from gaugeline.operators.columns import with_columns
from gaugeline.plant import PROBES, PROCESS_SENSORS, WATCHED_PROBE
from gaugeline.sources.tables import create_literal_table

_COMPONENT_SCHEMA = "component int, sensor string, loading double, eigenvalue double, explained_share double"
# Absolute loadings within this tolerance are treated as tied when choosing a component's sign.
_TIE_TOLERANCE = 1e-9


def _valid_or_null(sensor: str) -> Sql:
    return only_if(f"{is_finite(sensor)} AND {sensor} >= 0", f"double({sensor})")


def _valid_or_neighbour(sensor: str) -> Sql:
    zone_probes = [
        probe
        for probe in PROBES
        if probe.rpartition("_")[0] == sensor.rpartition("_")[0]
    ]
    neighbours = [
        probe for probe in zone_probes if probe not in (sensor, WATCHED_PROBE)
    ]
    return f"coalesce({', '.join(map(_valid_or_null, [sensor, *neighbours]))})"


_INPUTS = {
    f"usable_{sensor}": _valid_or_neighbour(sensor)
    for sensor in PROCESS_SENSORS
    if sensor != WATCHED_PROBE
}


def train_soft_sensor(readings: DataFrame) -> LinearModel:
    """Fit a linear model that predicts the watched probe from the other sensors.

    Invalid inputs are imputed from another probe in the same zone, falling back to the feature mean.
    """
    training_df = with_columns(
        readings, **_INPUTS, target=_valid_or_null(WATCHED_PROBE)
    ).filter(all_not_null("target"))
    return LinearModel.fit(
        compute_moments(training_df, [*_INPUTS, "target"]), list(_INPUTS)
    )


def apply_soft_sensor(readings: DataFrame, model: LinearModel) -> DataFrame:
    """Add the ``predicted`` value of the watched probe, using only the other sensors."""
    return with_columns(
        with_columns(readings, **_INPUTS), predicted=model.prediction()
    ).drop(*_INPUTS)


def soft_sensor_error(scored_df: DataFrame) -> DataFrame:
    """Compute RMSE and MAE over the rows where the watched probe has a valid reading."""
    error = f"(predicted - {_valid_or_null(WATCHED_PROBE)})"
    return scored_df.agg(
        *named_columns(
            readings=f"count({error})",
            rmse=f"sqrt(avg(pow({error}, 2)))",
            mae=f"avg(abs({error}))",
        )
    )


def principal_components(
    readings: DataFrame, num_components: int = 3, sensors: Sequence[str] = PROBES
) -> DataFrame:
    """Return the leading eigenvectors of the sensor correlation matrix, using rows where all sensors are valid.

    Each component is signed so that its largest absolute loading is positive. The result is empty
    if any sensor is constant, because its correlations are undefined.
    """
    valid_df = readings.filter(all_of(f"{name} >= 0" for name in sensors)).filter(
        is_finite(*sensors)
    )
    covariance = compute_moments(valid_df, sensors).covariance
    stddevs = np.sqrt(np.diag(covariance))
    rows = []
    if stddevs.all():
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddevs, stddevs)
        )
        for component, eigenvalue, eigenvector in zip(
            range(1, num_components + 1), eigenvalues[::-1], eigenvectors.T[::-1]
        ):
            max_loading_index = np.flatnonzero(
                np.abs(eigenvector) >= np.abs(eigenvector).max() - _TIE_TOLERANCE
            )[0]
            loadings = zip(
                sensors, eigenvector * np.sign(eigenvector[max_loading_index])
            )
            rows += [
                (component, sensor, loading, eigenvalue, eigenvalue / len(sensors))
                for sensor, loading in loadings
            ]
    return create_literal_table(readings.sparkSession, rows, _COMPONENT_SCHEMA)
