"""Batch scoring with models saved by an earlier training run."""

from pyspark.sql import DataFrame

from gaugeline.models import families, forecast, machines, process, status
from gaugeline.models.linear import LinearModel
from gaugeline.sinks.tables import SnapshotTable


def place_in_families(telemetry: DataFrame, model_path: str) -> DataFrame:
    """Assign each machine to its nearest cluster (machine family)."""
    return families.ClusterModel.load(telemetry.sparkSession, model_path).place(
        families.machine_means(telemetry)
    )


def find_anomalies(telemetry: DataFrame, model_path: str) -> DataFrame:
    """Score each complete reading by its distance from the machine's baseline."""
    return machines.score_anomalies(
        telemetry, SnapshotTable(telemetry.sparkSession, model_path).read()
    )


def forecast_vibration(telemetry: DataFrame, model_path: str) -> DataFrame:
    """Return the actual and forecast hourly mean vibration for each machine."""
    return forecast.forecast(
        forecast.build_hourly_features(telemetry),
        LinearModel.load(telemetry.sparkSession, model_path),
    )


def estimate_probe(readings: DataFrame, model_path: str) -> DataFrame:
    """Add the soft sensor's estimate of the target probe to the process readings."""
    return process.apply_soft_sensor(
        readings, LinearModel.load(readings.sparkSession, model_path)
    )


def classify_events(shop_floor: DataFrame, model_path: str) -> DataFrame:
    """Score each deduplicated event with the probability that its status was producing."""
    return status.StatusModel.load(shop_floor.sparkSession, model_path).score(
        status.deduplicate_events(shop_floor)
    )


# Maps each training query's name to the table to score and the scoring function.
SCORERS = {
    "machine_profile_clusters": ("telemetry", place_in_families),
    "telemetry_anomaly_model": ("telemetry", find_anomalies),
    "vibration_forecast": ("telemetry", forecast_vibration),
    "process_soft_sensor": ("process_sensors", estimate_probe),
    "production_status_classifier": ("shop_floor", classify_events),
}
