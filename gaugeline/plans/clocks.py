"""Queries that parse, convert and compare timestamps."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions import times
from gaugeline.functions.values import named_columns
from gaugeline.operators.cleaning import with_event_time
from gaugeline.operators.clocks import with_calendar_age, with_elapsed_time
from gaugeline.operators.columns import with_columns
from gaugeline.sources.tables import read_table

AS_OF = datetime(2025, 6, 30, 12)
AS_OF_DAY = AS_OF.date()


def elapsed_time(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the seconds and whole minutes from each plain timestamp string to ``as_of``."""
    timestamp_columns = named_columns(
        from_timestamp=times.parse_precise_time("input_timestamp")
    )
    return with_elapsed_time(
        read_table(spark, data_dir, "clock_texts").select("id", *timestamp_columns),
        "from_timestamp",
        as_of,
    )


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert plain and 12-hour timestamp strings to whole epoch seconds, and back to timestamps."""
    plain_expr = times.parse_precise_time("input_timestamp")
    twelve_hour_expr = times.parse_twelve_hour_time("input_timestamp")
    epoch_columns = named_columns(
        epoch_seconds=f"unix_seconds(coalesce({plain_expr}, {twelve_hour_expr}))"
    )
    epoch_times = read_table(spark, data_dir, "clock_texts").select(
        "id", *epoch_columns
    )
    return with_columns(epoch_times, whole_second="timestamp_seconds(epoch_seconds)")


def epoch_fractional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert timestamp strings with a time zone to epoch milliseconds and fractional epoch seconds."""
    epoch_columns = named_columns(
        epoch_millis=f"unix_millis({times.parse_zoned_time('input_timestamp')})"
    )
    epoch_times = read_table(spark, data_dir, "clock_texts").select(
        "id", *epoch_columns
    )
    return with_columns(epoch_times, epoch_fractional="epoch_millis / 1000")


def calendar_age(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DAY
) -> DataFrame:
    """Compute each telemetry reading's age on the ``as_of`` date, in days and fractional months."""
    with_age = with_calendar_age(
        with_event_time(read_table(spark, data_dir, "telemetry")), "event_time", as_of
    )
    return with_age.select("datetime", "machine_id", "as_of", "age_days", "age_months")


def truncate_to_milliseconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the stored readings' event times to milliseconds, the precision of downstream stores."""
    truncated_columns = named_columns(
        event_time_ms=times.floor_time("event_time", times.MILLISECOND)
    )
    return read_table(spark, data_dir, "stored_readings").select(
        "doc_id", "event_time", *truncated_columns
    )
