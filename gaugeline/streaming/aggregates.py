"""Running aggregates over the output of ``decode_readings``.

They work on both streaming and batch DataFrames. Each uses map-side partial aggregation, so a hot key
from a device that floods the broker reaches the state store as one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import MINUTE, SECOND, floor_time
from gaugeline.functions.values import (
    Sql,
    literal,
    named_columns,
    only_if,
    all_not_null,
)
from gaugeline.operators.columns import with_columns
from gaugeline.operators.decoding import IS_COMPLETE
from gaugeline.plant import MAIN_FEEDS, Feed


def _mean_and_count(measure: str, value_expr: Sql = "value") -> list[Column]:
    """Return the mean as ``avg_<measure>`` and the count as ``n_<measure>``, which weights the mean in merges."""
    return named_columns(
        **{
            f"avg_{measure}": f"avg({value_expr})",
            f"n_{measure}": f"count({value_expr})",
        }
    )


def with_second_watermark(
    temperatures: DataFrame, watermark_delay: str = "1 minute"
) -> DataFrame:
    """Truncate event time to the second as ``timestamp_update`` and set a watermark on it.

    The watermark drops nothing by itself. A downstream stateful operator drops rows later than ``watermark_delay``.
    """
    columns = named_columns(
        timestamp_update=floor_time("timestamp", SECOND), temperature="value"
    )
    return temperatures.select("machine", *columns).withWatermark(
        "timestamp_update", watermark_delay
    )


def window_report(temperatures: DataFrame, size: str = "1 minute") -> DataFrame:
    """Compute the mean temperature per machine and event-time window, including arbitrarily late readings."""
    windowed_df = temperatures.groupBy("machine", F.window("timestamp", size)).agg(
        *_mean_and_count("temperature")
    )
    bounds = named_columns(
        timestamp="window.start", window_start="window.start", window_end="window.end"
    )
    return windowed_df.select("machine", *bounds, "avg_temperature", "n_temperature")


def closed_window_averages(
    temperatures: DataFrame, seconds: int = 60, watermark_delay: str = "2 minutes"
) -> DataFrame:
    """Compute the count and mean of complete readings per machine and event-time window, for append mode.

    A window is emitted once, when the maximum event time is ``watermark_delay`` past its end. Its state
    is then evicted, and late readings for it are dropped.
    """
    # Spark's watermark starts at the Unix epoch, so readings from a clock reset to before 1970 would
    # be late from the outset. Clamp them so their windows close with the first window of 1970.
    readings = with_columns(
        temperatures.filter(IS_COMPLETE),
        closing_time="greatest(timestamp, timestamp_seconds(0))",
        window_start=floor_time("timestamp", seconds * SECOND),
    ).withWatermark("closing_time", watermark_delay)
    grouped = readings.groupBy(
        "machine", "window_start", F.window("closing_time", f"{seconds} seconds")
    )
    return grouped.agg(
        *named_columns(readings="count(*)", avg_temperature="avg(value)")
    ).selectExpr(
        "machine",
        "window_start",
        f"timestamp_seconds(unix_seconds(window_start) + {seconds}) AS window_end",
        "readings",
        "avg_temperature",
    )


def second_averages(temperatures: DataFrame) -> DataFrame:
    """Compute the mean temperature per machine and second; null timestamps form one group per machine."""
    grouped = temperatures.groupBy(
        "machine", *named_columns(timestamp=floor_time("timestamp", SECOND))
    )
    return grouped.agg(*_mean_and_count("temperature"))


def measure_totals(readings: DataFrame) -> DataFrame:
    """Compute the all-time count, mean, minimum and maximum per machine and measure."""
    grouped = readings.filter(all_not_null("machine", "value")).groupBy(
        "machine", "measure"
    )
    return grouped.agg(
        *named_columns(
            readings="count(*)",
            avg_value="avg(value)",
            min_value="min(value)",
            max_value="max(value)",
        )
    )


def latest_values(readings: DataFrame) -> DataFrame:
    """Return the latest complete reading per machine and measure, by event time and then by arrival order."""
    agg_columns = named_columns(
        latest="max(struct(timestamp, received_at, topic_partition, msg_offset, value))"
    )
    latest_df = (
        readings.filter(IS_COMPLETE).groupBy("machine", "measure").agg(*agg_columns)
    )
    return latest_df.select(
        "machine", "measure", "latest.timestamp", "latest.value", "latest.received_at"
    )


def measures_by_minute(
    readings: DataFrame, feeds: Sequence[Feed] = MAIN_FEEDS
) -> DataFrame:
    """Average complete readings per machine and minute, pivoting each feed's measure into its own columns.

    This is a single aggregation rather than a join, so it tolerates one topic running ahead of the others.
    """
    value_exprs = {
        feed.measure: only_if(f"measure = {literal(feed.measure)}", "value")
        for feed in feeds
    }
    means = [
        column
        for measure, expr in value_exprs.items()
        for column in _mean_and_count(measure, expr)
    ]
    minute = named_columns(window_start=floor_time("timestamp", MINUTE))
    return (
        readings.filter(IS_COMPLETE)
        .groupBy("machine", *minute)
        .agg(*named_columns(readings="count(*)"), *means)
    )
