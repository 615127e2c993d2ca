"""Jobs that write, backfill and query the date-partitioned telemetry archive."""

from pyspark.sql import DataFrame

from gaugeline.functions.times import instant
from gaugeline.functions.values import named_columns
from gaugeline.operators.cleaning import filter_valid_timestamps, with_event_time
from gaugeline.operators.lookups import Span
from gaugeline.plant import MEASURES
from gaugeline.sinks.archive import DailyArchive
from gaugeline.storage import materialize


def archive_telemetry(telemetry: DataFrame, archive: DailyArchive) -> None:
    """Write all raw telemetry partitioned by date. Rows without a valid timestamp go to the null partition."""
    archive.write(with_event_time(telemetry).drop("event_time"))


def normalize_readings(telemetry: DataFrame) -> DataFrame:
    """Return readings with a valid timestamp and their ``date``, normalized to match across tables and CSV files.

    CSV cannot distinguish an empty machine ID from a missing one, so both become null.
    """
    return filter_valid_timestamps(telemetry).selectExpr(
        "datetime", "nullif(machine_id, '') AS machine_id", *MEASURES, "date"
    )


def backfill(archive: DailyArchive, telemetry: DataFrame) -> DataFrame:
    """Merge late and redelivered telemetry into an archive of ``normalize_readings`` output without adding duplicates.

    Returns the archive's row counts per date before and after the merge.
    """
    counts_before = materialize(
        archive.read()
        .groupBy("date")
        .agg(*named_columns(before="count(*)", after="0L")),
        "day-counts",
    )
    archive.add_missing(normalize_readings(telemetry))
    counts = counts_before.unionByName(
        archive.read().selectExpr("date", "0L AS before", "1L AS after")
    )
    return counts.groupBy("date").agg(
        *named_columns(
            rows_before="sum(before)",
            rows_added="sum(after) - sum(before)",
            rows_after="sum(after)",
        )
    )


def scan_time_range(archive: DailyArchive, range_spec: str) -> DataFrame:
    """Return archived rows with ``event_time`` in a range (bounds exclusive), pruning other date partitions."""
    time_range = Span.parse(range_spec)
    pruned_df = archive.read().filter(
        f"date BETWEEN DATE '{time_range.start.date()}' AND DATE '{time_range.end.date()}'"
    )
    return pruned_df.filter(
        f"event_time > {instant(time_range.start)} AND event_time < {instant(time_range.end)}"
    ).drop("date")
