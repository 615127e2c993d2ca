"""Autoregressive forecasting of each machine's hourly mean of a measure."""

from pyspark.sql import DataFrame

from gaugeline.functions.times import HOUR, floor_time
from gaugeline.functions.values import is_finite, named_columns, all_not_null
from gaugeline.models.linear import LinearModel, Term, compute_moments
from gaugeline.operators.cleaning import filter_valid_timestamps
from gaugeline.operators.columns import with_columns

# Features are the previous hour's mean and the differences between it and the rolling means over these
# windows. Lookback is capped at one day, since older data is misleading for a machine that is wearing out.
_LOOK_BACK = {"drift_6_hours": 6 * HOUR, "drift_24_hours": 24 * HOUR}
# Ridge penalty on the drift weights, expressed as a number of pseudo-observations with no effect.
_PRIOR_CASES = 300
_PERSISTENCE_MODEL = LinearModel(0.0, (Term("last_hour", 0.0, 1.0),))


def build_hourly_features(
    telemetry: DataFrame, measure: str = "vibration"
) -> DataFrame:
    """Return the ``actual`` mean and features per machine and hour, where the previous hour also has data.

    Readings are aggregated by hour first, so the window processes at most 24 rows per machine per day.
    """
    readings = filter_valid_timestamps(
        telemetry.filter(all_not_null("machine_id")).filter(is_finite(measure))
    )
    hourly_means = readings.groupBy(
        "machine_id", *named_columns(hour_start=floor_time("event_time", HOUR))
    ).agg(*named_columns(actual=f"avg({measure})"))
    window = "OVER (PARTITION BY machine_id ORDER BY clock RANGE BETWEEN {} PRECEDING AND 1 PRECEDING)"
    last_hour = f"avg(actual) {window.format(HOUR)}"
    drifts = {
        name: f"avg(actual) {window.format(lookback)} - {last_hour}"
        for name, lookback in _LOOK_BACK.items()
    }
    features = with_columns(
        with_columns(hourly_means, clock="unix_micros(hour_start)"),
        last_hour=last_hour,
        **drifts,
    )
    return features.filter(all_not_null("last_hour")).drop("clock")


def train_forecast(features: DataFrame) -> LinearModel:
    """Fit a fleet-wide ridge autoregression, falling back to a persistence model if ``last_hour`` has no variance."""
    inputs = ["last_hour", *_LOOK_BACK]
    moments = compute_moments(features, [*inputs, "actual"])
    if not moments.covariance[0, 0]:
        return _PERSISTENCE_MODEL
    return LinearModel.fit(
        moments, inputs, prior_cases=[0, *[_PRIOR_CASES] * len(_LOOK_BACK)]
    )


def forecast(features: DataFrame, model: LinearModel) -> DataFrame:
    """Return each row's ``actual`` value and the value ``predicted`` from the preceding hours."""
    return features.selectExpr(
        "machine_id", "hour_start", "actual", f"{model.prediction()} AS predicted"
    )
