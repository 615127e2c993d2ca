"""Message traffic metrics: throughput, lateness, clock skew and message loss."""

from pyspark.sql import DataFrame

from gaugeline.functions.times import (
    DAY,
    MILLISECOND,
    SECOND,
    floor_time,
    millis_between,
)
from gaugeline.functions.values import named_columns, all_not_null
from gaugeline.operators.columns import with_columns
from gaugeline.operators.decoding import decode_csv_messages, decode_readings
from gaugeline.operators.sequences import OrderedWindow
from gaugeline.plant import ANY_TOPIC_FEED
from gaugeline.storage import materialize

MEBIBYTE = 1024 * 1024


def compute_throughput(messages: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Compute message counts, payload bytes and per-second rates by topic and arrival-time window."""
    grouped = messages.groupBy(
        "topic",
        *named_columns(window_start=floor_time("received_at", window_seconds * SECOND)),
    )
    totals = grouped.agg(
        *named_columns(
            messages="count(*)", payload_bytes="coalesce(sum(octet_length(payload)), 0)"
        )
    )
    return with_columns(
        totals,
        messages_per_second=f"messages / {window_seconds}",
        mib_per_second=f"payload_bytes / {window_seconds} / {MEBIBYTE}",
    )


def compute_lateness(messages: DataFrame) -> DataFrame:
    """Measure how far each machine's readings lag the maximum event time already seen on their topic.

    A watermark on the topic is based on the same lag, so the counts show how many readings a
    watermark delay of one or two minutes would drop.
    """
    readings = decode_readings(messages, [ANY_TOPIC_FEED]).filter(
        all_not_null("timestamp", "machine")
    )
    arrivals = materialize(
        readings.selectExpr(
            "topic", "received_at", "unix_millis(timestamp) AS sent", "machine"
        ),
        "arrivals",
    )
    # Break arrival-time ties by event time, so messages that arrive together don't make each other look late.
    with_running_max = (
        OrderedWindow.of(arrivals, ["topic"], ["received_at", "sent"])
        .max_before(newest="sent")
        .rows()
    )
    return (
        with_columns(with_running_max, lag="greatest(newest - sent, 0)")
        .groupBy("machine")
        .agg(
            *named_columns(
                readings="count(*)",
                out_of_order="count_if(lag > 0)",
                over_one_minute="count_if(lag > 60000)",
                over_two_minutes="count_if(lag > 120000)",
                max_lag_ms="max(lag)",
            )
        )
    )


def compute_clock_health(readings: DataFrame, reset_days: int = 365) -> DataFrame:
    """Summarize each device's clock skew relative to the broker.

    An event time later than the arrival time counts as ``ahead``; a single such message advances the
    watermark, and so closes windows, for every device. An event time more than ``reset_days`` before
    the arrival time counts as a clock ``reset``.
    """
    with_skew = with_columns(
        readings.filter(all_not_null("timestamp", "machine")),
        lead=millis_between("received_at", "timestamp"),
    )
    return with_skew.groupBy("machine").agg(
        *named_columns(
            messages="count(*)",
            ahead="count_if(lead > 0)",
            max_ahead_ms="greatest(max(lead), 0)",
            reset=f"count_if(lead < {-reset_days * DAY // MILLISECOND})",
            whole_seconds=f"count_if(timestamp = {floor_time('timestamp', SECOND)})",
        )
    )


def count_message_losses(csv_messages: DataFrame) -> DataFrame:
    """Count resent messages, lost messages and restarts per device using its message counter.

    In event-time order, a gap in the counter indicates lost messages. A counter that does not
    increase indicates a restart, unless the message is a duplicate.
    """
    key_columns = ("machine", "timestamp", "counter")
    decoded = materialize(
        decode_csv_messages(csv_messages)
        .filter(all_not_null(*key_columns))
        .select(*key_columns),
        "sendings",
    )
    with_previous = OrderedWindow.of(
        decoded, ["machine"], ["timestamp", "counter"]
    ).previous("before", "timestamp", "counter")
    counter_deltas = with_columns(
        with_previous.rows(),
        step="counter - before.counter",
        repeated="counter = before.counter AND timestamp = before.timestamp",
    )
    return counter_deltas.groupBy("machine").agg(
        *named_columns(
            received="count(*)",
            resent="count_if(repeated)",
            lost="try_sum(greatest(step - 1, 0))",
            restarts="count_if(step <= 0 AND NOT repeated)",
        )
    )
