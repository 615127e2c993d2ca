"""Queries that maintain a streaming aggregate of the messages and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.formats import PARQUET
from gaugeline.functions.times import DAY, utc_date
from gaugeline.operators.columns import with_columns
from gaugeline.operators.decoding import decode_readings
from gaugeline.operators.profiles import compute_counts_and_means
from gaugeline.plans.workspace import Workspace
from gaugeline.plant import KNOWN_FEEDS, TEMPERATURE_FEED
from gaugeline.sinks.console import Console
from gaugeline.sources.replay import DeliveryReplayer
from gaugeline.sources.streams import file_stream_reader, filter_topics, stream_table
from gaugeline.sources.tables import read_table, table_path
from gaugeline.streaming import views
from gaugeline.streaming.aggregates import closed_window_averages, with_second_watermark
from gaugeline.streaming.runner import Run


def _refresh_and_read_view(
    spark: SparkSession, data_dir: str, view: views.LiveView
) -> DataFrame:
    workspace = Workspace(spark)
    table = view.table(spark, workspace.path("view"))
    messages = view.subscribe(spark, table_path(data_dir, "sensor_messages"))
    view.keep_current(
        messages, table, workspace.run.checkpoint, every=None
    ).awaitTermination()
    return view.read(table)


def minute_temperature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature per machine and minute, newest first, updated as late messages arrive."""
    return _refresh_and_read_view(spark, data_dir, views.MINUTE_REPORT)


def per_second_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature per machine and second, newest first."""
    return _refresh_and_read_view(spark, data_dir, views.SECOND_AVERAGES)


def changed_rows_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per machine and measure, writing only changed rows to the sink."""
    return _refresh_and_read_view(spark, data_dir, views.MEASURE_TOTALS)


def latest_machine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per machine and measure; late messages never overwrite newer values."""
    return _refresh_and_read_view(spark, data_dir, views.LATEST_VALUES)


def minute_measures_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean temperature, humidity and pressure per machine and minute, in wide format."""
    return _refresh_and_read_view(spark, data_dir, views.MEASURES_BY_MINUTE)


def machine_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's activity sessions; late messages can still extend or merge them."""
    return _refresh_and_read_view(spark, data_dir, views.ACTIVITY_SESSIONS)


def watermarked_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream temperature readings with whole-second event times and a one-minute watermark."""
    temperatures = decode_readings(
        stream_table(spark, data_dir, "sensor_messages"), [TEMPERATURE_FEED]
    )
    return Workspace(spark).appended(with_second_watermark(temperatures))


def late_data_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in half-day batches and return the finalized mean temperature per machine and minute."""
    workspace = Workspace(spark)
    message_log = filter_topics(
        read_table(spark, data_dir, "sensor_messages"),
        patterns=[TEMPERATURE_FEED.pattern],
    )
    half_day_suffix = (
        f"if(pmod(unix_micros(received_at), {DAY}) < {DAY // 2}, '-am', '-pm')"
    )
    replayer = DeliveryReplayer(
        with_columns(
            message_log, half_day=f"{utc_date('received_at')} || {half_day_suffix}"
        ),
        "half_day",
        PARQUET,
    )
    reader = file_stream_reader(spark, whole_backlog=True).schema(schemas.MESSAGES)
    messages = reader.parquet(replayer.inbox, recursiveFileLookup=True)
    minute_averages = closed_window_averages(
        decode_readings(messages, [TEMPERATURE_FEED])
    )
    sink = workspace.collection("minutes", minute_averages.schema)
    runner = Run(workspace.run.checkpoint, input_bytes=replayer.total_bytes)
    for _ in replayer:
        runner.into(minute_averages, sink).awaitTermination()
    return sink.read()


def console_stream_preview(
    spark: SparkSession,
    data_dir: str,
    mode: str = "complete",
    max_rows: int | None = None,
) -> DataFrame:
    """Print each known topic's count and mean value after every micro-batch, or the new readings in ``append`` mode.

    Returns the final aggregate in ``complete`` mode, or all readings in ``append`` mode.
    """
    if mode not in ("complete", "append"):
        raise ValueError(f"the mode is 'complete' or 'append', not {mode!r}")
    workspace = Workspace(spark)
    readings = decode_readings(
        stream_table(spark, data_dir, "sensor_messages"), KNOWN_FEEDS
    )
    if mode == "complete":
        stream = compute_counts_and_means(readings, "topic", ["value"])
        sink = workspace.table("printed")
    else:
        stream = readings.select("topic", "timestamp", "machine", "value")
        sink = workspace.collection("printed")
    workspace.run.into(stream, Console(max_rows, then=sink), mode).awaitTermination()
    return sink.read()
