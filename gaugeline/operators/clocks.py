"""Age and latency columns. The reference time is a parameter, so results can be reproduced."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from gaugeline.functions.times import (
    instant,
    millis_between,
    months_until,
    seconds_between,
    utc_date,
)
from gaugeline.functions.values import Sql
from gaugeline.operators.columns import with_columns


def with_elapsed_time(
    df: DataFrame, start_column: str, as_of: datetime | None = None
) -> DataFrame:
    """Add ``end_timestamp`` (default: now) and the time elapsed until then in seconds and rounded minutes."""
    end_time_df = with_columns(
        df, end_timestamp=instant(as_of) if as_of else "current_timestamp()"
    )
    elapsed_df = with_columns(
        end_time_df, diff_in_seconds=seconds_between(start_column, "end_timestamp")
    )
    return with_columns(
        elapsed_df,
        diff_in_minutes="(diff_in_seconds + if(diff_in_seconds < 0, -30, 30)) DIV 60",
    )


def with_calendar_age(
    df: DataFrame, time_column: str, as_of: date | None = None
) -> DataFrame:
    """Add the ``as_of`` date (default: today) and each row's age on that date in days and months."""
    as_of_df = with_columns(
        df, as_of=utc_date(instant(as_of) if as_of else "current_timestamp()")
    )
    return with_columns(
        as_of_df,
        age_days=f"datediff(as_of, {utc_date(time_column)})",
        age_months=months_until(time_column, "as_of"),
    )


def with_latency(
    readings: DataFrame, sent_at: Sql = "timestamp", processed_at: Sql = "received_at"
) -> DataFrame:
    """Add the device-to-ingestion latency; it is negative when a device's clock runs ahead.

    Pass ``current_timestamp()`` as ``processed_at`` to include the time spent queued in the broker.
    """
    return with_columns(
        readings,
        ingestion_ms=millis_between(sent_at, processed_at),
        diff_in_seconds=seconds_between(sent_at, processed_at),
        diff_in_minutes=f"{seconds_between(sent_at, processed_at)} / 60",
    )
