"""Streaming jobs over the landing directory where gateways write headerless telemetry CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.values import finite_or_null, named_columns, all_not_null
from gaugeline.operators import moments
from gaugeline.operators.correlations import (
    compute_partial_profiles,
    merge_partial_profiles,
)
from gaugeline.operators.decoding import decode_telemetry_lines
from gaugeline.operators.profiles import (
    compute_observed_ranges,
    find_out_of_range_readings,
)
from gaugeline.operators.skew import LookupTable
from gaugeline.plant import MEASURES
from gaugeline.sinks import Sink
from gaugeline.sinks.tables import SnapshotTable
from gaugeline.sources.streams import line_stream
from gaugeline.storage import cached, materialize
from gaugeline.streaming.runner import MicroBatch, Run

DAILY_SNAPSHOT_SCHEMA = """
    batch_id bigint, snapshot_date date, machine_id string, readings bigint,
    avg_volt double, avg_rotate double, avg_pressure double, avg_vibration double
"""


def read_telemetry_stream(
    spark: SparkSession, landing_dir: str, whole_backlog: bool = False
) -> DataFrame:
    """Stream telemetry files from a directory. Each file is read once, and malformed fields become null."""
    lines = line_stream(spark, landing_dir, whole_backlog)
    return decode_telemetry_lines(lines.withColumnRenamed("value", "line_text"))


def store_running_profiles(
    telemetry: DataFrame, sink: Sink, runner: Run
) -> StreamingQuery:
    """After every batch, append the cumulative profiles of all machines, tagged with the ``batch_id``."""

    def append_profiles(batch: MicroBatch) -> None:
        profiles = merge_partial_profiles(batch.rows)
        sink.write(
            profiles.selectExpr(f"{batch.number}L AS batch_id", "*"), batch.token
        )

    return runner.each_batch(
        compute_partial_profiles(telemetry), append_profiles, mode="complete"
    )


def store_daily_snapshot(
    spark: SparkSession, landing_dir: str, sink: Sink, runner: Run
) -> StreamingQuery:
    """Ingest the latest delivery and append every machine's running means as that day's snapshot.

    Run it without a trigger interval, once after each new ``landed_on=<day>`` partition arrives in ``landing_dir``.
    """
    means = {f"avg_{name}": f"avg({finite_or_null(name)})" for name in MEASURES}
    grouped = read_telemetry_stream(spark, landing_dir, whole_backlog=True).groupBy(
        "machine_id"
    )
    running_totals = grouped.agg(
        *named_columns(last_delivery="max(landed_on)", readings="count(*)", **means)
    )

    def append_snapshot(batch: MicroBatch) -> None:
        totals = batch.rows
        with cached(totals):
            # Rows with a null machine_id are kept until here because they also determine the delivery date.
            snapshot_date = totals.selectExpr("max(last_delivery)").first()[0]
            metadata = (
                F.expr(f"{batch.number}L AS batch_id"),
                F.lit(snapshot_date).cast("date").alias("snapshot_date"),
            )
            snapshot = totals.filter(all_not_null("machine_id")).select(
                *metadata, "machine_id", "readings", *means
            )
            sink.write(snapshot, batch.token)

    return runner.each_batch(running_totals, append_snapshot, mode="complete")


def refresh_statistics(
    telemetry: DataFrame, summary: SnapshotTable, runner: Run
) -> StreamingQuery:
    """Merge new readings into a stored ``moments.summarize`` result without rescanning the history."""

    def merge_batch(batch: MicroBatch) -> None:
        summary.write(
            moments.merge_summaries(summary.read(), moments.summarize(batch.rows)),
            batch.token,
        )

    return runner.each_batch(telemetry.select("machine_id", *MEASURES), merge_batch)


def raise_range_alerts(
    lines: DataFrame, history: DataFrame, sink: Sink, runner: Run
) -> StreamingQuery:
    """Append an alert for each value outside the range observed for its machine in ``history``.

    The limits are computed once when the job starts, so streamed readings never widen them.
    """
    limits = LookupTable(
        materialize(compute_observed_ranges(history), "limits"), "machine_id"
    )
    source_columns = ("file_name", "line_no")
    key_columns = ("machine_id", "datetime")

    def write_alerts(batch: MicroBatch) -> None:
        alerts = find_out_of_range_readings(
            batch.rows, limits, keep=source_columns + key_columns
        )
        sink.write(
            alerts.select(
                *source_columns,
                "measure",
                *key_columns,
                "value",
                "min_value",
                "max_value",
            ),
            batch.token,
        )

    return runner.each_batch(
        decode_telemetry_lines(lines).select(*source_columns, *key_columns, *MEASURES),
        write_alerts,
    )
