"""Batch and streaming queries over historical and incoming machine telemetry."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.formats import TEXT
from gaugeline.functions.times import utc_date
from gaugeline.operators import correlations, moments, profiles, sketches, timeseries
from gaugeline.plans.workspace import Workspace
from gaugeline.sources.replay import DeliveryReplayer, write_scratch_text_files
from gaugeline.sources.streams import stream_table
from gaugeline.sources.tables import read_table
from gaugeline.streaming import telemetry as folder_jobs
from gaugeline.streaming.runner import Run

TWO_HOURS = 7200

MACHINE_AVERAGES_SQL = """
    SELECT machine_id,
           avg(volt) AS avg_volt,
           avg(rotate) AS avg_rotate,
           avg(pressure) AS avg_pressure,
           avg(vibration) AS avg_vibration
    FROM machines
    GROUP BY machine_id
"""


def telemetry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensor means, min/max values and correlations per healthy machine over the full history."""
    return correlations.compute_machine_profiles(
        read_table(spark, data_dir, "telemetry")
    )


def machine_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and sample size of each sensor pair per machine, including faulty machines."""
    return correlations.compute_pair_correlations(
        read_table(spark, data_dir, "telemetry")
    )


def sql_machine_averages(
    spark: SparkSession, data_dir: str, question: str = MACHINE_AVERAGES_SQL
) -> DataFrame:
    """Run a SQL query against the ``machines`` view. The default query averages each sensor per machine."""
    return profiles.run_sql_query(
        read_table(spark, data_dir, "telemetry"), "machines", question
    )


def machine_counts_and_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reading count, mean voltage and mean vibration per machine."""
    return profiles.compute_counts_and_means(
        read_table(spark, data_dir, "telemetry"), "machine_id", ["volt", "vibration"]
    )


def telemetry_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and distinct rows in the telemetry history."""
    return profiles.count_rows(read_table(spark, data_dir, "telemetry"))


def telemetry_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings more than three standard deviations from their machine's mean."""
    return profiles.find_outliers(read_table(spark, data_dir, "telemetry"))


def telemetry_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sensor means hourly and daily per machine, and daily for the whole fleet."""
    return timeseries.compute_time_rollup(read_table(spark, data_dir, "telemetry"))


def rolling_telemetry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vibration statistics over a trailing two-hour window for each machine and reading timestamp."""
    return timeseries.compute_rolling_statistics(
        read_table(spark, data_dir, "telemetry"), "vibration", TWO_HOURS
    )


def telemetry_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in each machine's readings."""
    return timeseries.find_reporting_gaps(
        read_table(spark, data_dir, "telemetry"), TWO_HOURS
    )


def telemetry_regular_grid(
    spark: SparkSession,
    data_dir: str,
    step_seconds: int = 900,
    max_gap_seconds: int = TWO_HOURS,
) -> DataFrame:
    """Resample each machine's measures with linear interpolation (default: 15-minute steps, gaps up to two hours)."""
    return timeseries.resample_to_grid(
        read_table(spark, data_dir, "telemetry"), step_seconds, max_gap_seconds
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive identical values per machine and sensor."""
    return timeseries.find_stuck_sensor_runs(read_table(spark, data_dir, "telemetry"))


def approx_daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting machines and of readings, per day and overall."""
    return sketches.estimate_daily_distinct_counts(
        read_table(spark, data_dir, "telemetry")
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the normal operating band per machine and sensor."""
    return sketches.compute_operating_bands(read_table(spark, data_dir, "telemetry"))


def _stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    landing_dir = write_scratch_text_files(
        read_table(spark, data_dir, "telemetry_lines"), "line_text"
    )
    return folder_jobs.read_telemetry_stream(spark, landing_dir)


def running_telemetry_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed CSV files, write a profile snapshot per micro-batch, and return the latest one."""
    workspace = Workspace(spark)
    snapshots = workspace.collection("profiles")
    folder_jobs.store_running_profiles(
        _stream_landed_files(spark, data_dir), snapshots, workspace.run
    ).awaitTermination()
    return snapshots.read_last_write().drop("batch_id")


def profile_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the running per-machine means as of each daily file delivery."""
    workspace = Workspace(spark)
    lines = read_table(spark, data_dir, "telemetry_lines")
    replayer = DeliveryReplayer(
        lines.selectExpr("line_text", f"{utc_date('landed_at')} AS landed_on"),
        "landed_on",
        TEXT,
    )
    snapshots = workspace.collection("snapshots", folder_jobs.DAILY_SNAPSHOT_SCHEMA)
    runner = Run(workspace.run.checkpoint, input_bytes=replayer.total_bytes)
    for _ in replayer:
        folder_jobs.store_daily_snapshot(
            spark, replayer.inbox, snapshots, runner
        ).awaitTermination()
    return snapshots.read()


def incremental_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-machine statistics for the history, then update them incrementally from the landed files."""
    workspace = Workspace(spark)
    summary = workspace.table("summary")
    summary.write(moments.summarize(read_table(spark, data_dir, "telemetry")))
    folder_jobs.refresh_statistics(
        _stream_landed_files(spark, data_dir), summary, workspace.run
    ).awaitTermination()
    return moments.summary_to_statistics(summary.read())


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for incoming values outside their machine's historical range."""
    workspace = Workspace(spark)
    lines = stream_table(spark, data_dir, "telemetry_lines")
    history = read_table(spark, data_dir, "telemetry")
    alerts = workspace.collection("alerts")
    folder_jobs.raise_range_alerts(
        lines, history, alerts, workspace.run
    ).awaitTermination()
    return alerts.read()
