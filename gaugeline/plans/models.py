"""Queries that train models. Predictive queries train on data before ``split`` and score from that date on.

A model saved to ``model_path`` persists after the run and can be applied to other data with ``jobs.scoring``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.times import instant
from gaugeline.models import clipping, families, forecast, machines, process, status
from gaugeline.operators.cleaning import filter_valid_timestamps
from gaugeline.plans.workspace import Workspace
from gaugeline.plant import MEASURES, WATCHED_PROBE
from gaugeline.sinks.tables import SnapshotTable
from gaugeline.sources.replay import write_scratch_text_files
from gaugeline.sources.tables import read_table
from gaugeline.storage import materialize
from gaugeline.streaming.monitoring import open_residual_report, monitor_vibration
from gaugeline.streaming.telemetry import read_telemetry_stream

FIRST_SCORED_DAY = date(2025, 3, 6)


def _split_by_date(df: DataFrame, time: str, day: date) -> tuple[DataFrame, DataFrame]:
    return df.filter(f"{time} < {instant(day)}"), df.filter(f"{time} >= {instant(day)}")


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's baseline voltage, sigma-clipping spikes, standby readings and fault codes."""
    return clipping.clipped_baselines(read_table(spark, data_dir, "telemetry"))


def machine_profile_clusters(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Group machines into five clusters by their sensor means and return the cluster assignments."""
    model, assignments = families.cluster_machines(
        families.machine_means(read_table(spark, data_dir, "telemetry"))
    )
    model.save(spark, model_path or Workspace(spark).path("model"))
    return assignments


def vibration_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-machine regression of vibration on voltage, rotation and pressure."""
    return machines.fit_regressions(read_table(spark, data_dir, "telemetry"))


def stored_model_monitoring(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Save each machine's vibration model, score incoming files and report the daily prediction error."""
    workspace = Workspace(spark)
    model_table = SnapshotTable(spark, model_path or workspace.path("model"))
    model_table.write(vibration_regression(spark, data_dir))
    telemetry_stream = read_telemetry_stream(
        spark,
        write_scratch_text_files(
            read_table(spark, data_dir, "telemetry_lines"), "line_text"
        ),
    )
    report = open_residual_report(spark, workspace.path("report"))
    monitor_vibration(
        telemetry_stream, model_table.path, report, workspace.run
    ).awaitTermination()
    return report.read().select(
        "machine_id", "date", "readings", "avg_vibration", "avg_predicted", "rmse"
    )


def telemetry_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    split: date = FIRST_SCORED_DAY,
    model_path: str | None = None,
) -> DataFrame:
    """Score holdout readings for anomalies against each machine's historical means and correlations."""
    training, holdout = _split_by_date(
        filter_valid_timestamps(read_table(spark, data_dir, "telemetry")),
        "event_time",
        split,
    )
    model_table = SnapshotTable(spark, model_path or Workspace(spark).path("model"))
    model_table.write(machines.fit_anomaly_models(training))
    return machines.score_anomalies(
        holdout.select("machine_id", "datetime", *MEASURES), model_table.read()
    )


def vibration_forecast(
    spark: SparkSession,
    data_dir: str,
    split: date = FIRST_SCORED_DAY,
    model_path: str | None = None,
) -> DataFrame:
    """Return each machine's hourly mean vibration with its one-hour-ahead forecast."""
    features = materialize(
        forecast.build_hourly_features(read_table(spark, data_dir, "telemetry")),
        "forecast-cases",
    )
    training, holdout = _split_by_date(features, "hour_start", split)
    model = forecast.train_forecast(training)
    model.save(spark, model_path or Workspace(spark).path("model"))
    return forecast.forecast(holdout, model)


def process_soft_sensor(
    spark: SparkSession,
    data_dir: str,
    split: date = FIRST_SCORED_DAY,
    model_path: str | None = None,
) -> DataFrame:
    """Return the monitored probe's readings with the values predicted from the other process sensors."""
    workspace = Workspace(spark)
    training, holdout = _split_by_date(
        read_table(spark, data_dir, "process_sensors"), "date_time", split
    )
    model = process.train_soft_sensor(training)
    model.save(spark, model_path or workspace.path("model"))
    predictions = process.apply_soft_sensor(holdout, model).select(
        "date_time", "unit_id", WATCHED_PROBE, "predicted"
    )
    workspace.report("soft sensor error", process.soft_sensor_error(predictions))
    return predictions


def process_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the nine process temperatures."""
    return process.principal_components(read_table(spark, data_dir, "process_sensors"))


def production_status_classifier(
    spark: SparkSession,
    data_dir: str,
    split: date = FIRST_SCORED_DAY,
    model_path: str | None = None,
) -> DataFrame:
    """Return each holdout event's recorded status with the predicted probability of a producing status."""
    workspace = Workspace(spark)
    events = status.deduplicate_events(read_table(spark, data_dir, "shop_floor"))
    training, holdout = _split_by_date(events, "date_start", split)
    model = status.StatusModel.train(training)
    model.save(spark, model_path or workspace.path("model"))
    predictions = workspace.stored(
        model.score(holdout).select(
            "record_id", "prod_status", "probability", "predicted"
        )
    )
    workspace.report(
        "status classifier error", status.compute_classification_metrics(predictions)
    )
    return predictions
