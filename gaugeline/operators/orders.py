"""Operators on the shop-floor events of production orders and lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeline import settings
from gaugeline.functions.times import DAY, MILLISECOND, seconds_between
from gaugeline.functions.values import has_text, named_columns, only_if, all_not_null
from gaugeline.operators.cleaning import fill_missing
from gaugeline.operators.columns import with_columns, rename_and_drop, stack_rows
from gaugeline.operators.sequences import OrderedWindow
from gaugeline.operators.skew import LookupTable
from gaugeline.storage import materialize

# An event without a quantity counts as one unit.
DEFAULT_QUANTITY = 1
# Quantities count as settled two hours after they were booked.
DEFAULT_MIN_AGE_SECONDS = 7200

_DAY_MS = DAY // MILLISECOND
_BOOKINGS_PER_CHUNK = 256
_CONCAT_CHUNKS_EXPR = (
    "flatten(sort_array(collect_list(struct(chunk, bookings))).bookings)"
)


def normalize_events(events: DataFrame) -> DataFrame:
    """Rename the payload columns to ``type`` and ``quantity``, drop ``doc_class`` and fill missing quantities."""
    renamed = rename_and_drop(
        events, {"data_type": "type", "data_quantity": "quantity"}, ["doc_class"]
    )
    return fill_missing(renamed, DEFAULT_QUANTITY, ["quantity"])


def with_previous_event(
    events: DataFrame, order: Sequence[str] = ("quantity", "record_id")
) -> DataFrame:
    """Enrich each normalized event with the previous event in its production order.

    Adds ``previous_type``, ``previous_date`` (the previous event's start) and ``diff_in_seconds`` from
    that start to this event's finish. End ``order`` with ``record_id`` to make the result deterministic.
    """
    lagged = (
        OrderedWindow.of(events, ["of_id"], order)
        .previous("before", "type", "date_start")
        .rows()
    )
    return with_columns(
        lagged,
        previous_type="before.type",
        previous_date="before.date_start",
        diff_in_seconds=seconds_between("before.date_start", "date_finish"),
    ).drop("before")


def compute_aged_quantities(
    events: DataFrame, min_age: int = DEFAULT_MIN_AGE_SECONDS
) -> DataFrame:
    """For each booking, sum the quantities booked on its order at least ``min_age`` seconds earlier.

    ``aged_sum`` is null for an order's first booking and 0 while no booking is old enough. Each
    booking is emitted a second time with its timestamp shifted by ``min_age``, which turns
    the time-range lookback into a plain running sum.
    """
    bookings = events.filter(all_not_null("date_start", "data_quantity"))
    start_seconds = "unix_seconds(date_start)"
    # Steps sort alphabetically, so a quantity exactly min_age old is included in a booking's sum.
    steps = {
        "aged": {
            "second": f"{start_seconds} + {min_age}",
            "record_id": "NULL",
            "date_start": "NULL",
        },
        "booked": {
            "second": start_seconds,
            "record_id": "record_id",
            "date_start": "date_start",
        },
    }
    timeline = stack_rows(bookings, ["of_id", "data_quantity"], "step", steps)
    running_sums = (
        OrderedWindow.of(
            timeline,
            ["of_id"],
            ["second", "step", "date_start", "record_id"],
            sized_by=bookings,
        )
        .sum_before(aged_sum="if(step = 'aged', data_quantity, 0)")
        .rows()
    )
    return running_sums.filter("step = 'booked'").selectExpr(
        "record_id",
        "of_id",
        "date_start",
        "data_quantity",
        "double(aged_sum) AS aged_sum",
    )


def _select_bookings(events: DataFrame) -> DataFrame:
    bookings = events.filter(has_text("of_id")).filter(
        all_not_null("date_start", "data_quantity")
    )
    return bookings.selectExpr(
        "of_id", "date_start", "record_id", "data_quantity AS quantity"
    )


def _chunk_bookings(bookings: DataFrame) -> DataFrame:
    """Split each order's bookings into numbered, time-ordered arrays of bounded size. No task sorts a whole hot order."""
    numbered = (
        OrderedWindow.of(bookings, ["of_id"], ["date_start", "record_id"])
        .sum_before(earlier="1")
        .rows()
    )
    booking_struct = (
        "struct(earlier, record_id, quantity, unix_seconds(date_start) AS epoch_second)"
    )
    by_chunk = numbered.groupBy(
        "of_id", *named_columns(chunk=f"coalesce(earlier, 0) DIV {_BOOKINGS_PER_CHUNK}")
    )
    return by_chunk.agg(
        *named_columns(bookings=f"sort_array(collect_list({booking_struct}))")
    )


def build_cumulative_histories(events: DataFrame) -> DataFrame:
    """For each booking, collect its order's quantities and timestamps up to and including that booking.

    The output is quadratic in an order's length, so each chunk of a long order is replicated to all later
    chunks, which slice their arrays in separate tasks. Use ``compute_aged_quantities`` if a sum is enough.
    """
    bookings = _select_bookings(events)
    last_chunks = bookings.groupBy("of_id").agg(
        *named_columns(last_chunk=f"(count(*) - 1) DIV {_BOOKINGS_PER_CHUNK}")
    )
    long_orders = LookupTable(
        materialize(last_chunks.filter("last_chunk > 0"), "long-orders"), "of_id"
    )
    replicated = long_orders.join_to(_chunk_bookings(bookings), "left").selectExpr(
        "*", "explode(sequence(chunk, coalesce(last_chunk, 0))) AS reader"
    )
    repartitioned = replicated.repartition(
        settings.shuffle_partitions(events.sparkSession), "of_id", "reader"
    )
    cumulative = repartitioned.groupBy("of_id", "reader").agg(
        *named_columns(bookings=_CONCAT_CHUNKS_EXPR)
    )
    histories = cumulative.select(
        "of_id",
        "reader",
        "bookings.record_id",
        "bookings.quantity",
        "bookings.epoch_second",
    )
    positions_expr = f"explode(sequence(int(reader * {_BOOKINGS_PER_CHUNK} + 1), size(quantity))) AS place"
    return histories.selectExpr("*", positions_expr).selectExpr(
        "of_id",
        "bigint(place) AS position",
        "element_at(record_id, place) AS record_id",
        "slice(quantity, 1, place) AS quantities",
        "slice(epoch_second, 1, place) AS epoch_seconds",
    )


def aggregate_order_histories(
    events: DataFrame, min_age: int = DEFAULT_MIN_AGE_SECONDS
) -> DataFrame:
    """Collect each order's bookings into an array, and count and sum those at least ``min_age`` older than the last.

    Chunks are sorted and summed in parallel, and merged only in the final aggregation per order.
    """
    bookings = _select_bookings(events)
    cutoffs = bookings.groupBy("of_id").agg(
        *named_columns(aged_until=f"unix_seconds(max(date_start)) - {min_age}")
    )
    chunks = LookupTable(materialize(cutoffs, "order-ends"), "of_id").join_to(
        _chunk_bookings(bookings)
    )
    by_order = with_columns(
        chunks, aged="filter(bookings, b -> b.epoch_second <= aged_until)"
    ).groupBy("of_id")
    aged_sum = "double(sum(aggregate(aged, 0L, (total, b) -> total + b.quantity)))"
    return by_order.agg(
        *named_columns(
            history=f"transform({_CONCAT_CHUNKS_EXPR}, b -> struct(b.quantity AS quantity, b.epoch_second AS epoch_second))",
            aged_entries="sum(size(aged))",
            aged_sum=only_if("sum(size(bookings)) > 1", aged_sum),
        )
    )


def summarize_orders(events: DataFrame) -> DataFrame:
    """Return the event count, total quantity, line count, lead time and latest event type per non-blank order ID."""
    required_columns = (
        "of_id",
        "record_id",
        "line_id",
        "date_start",
        "date_finish",
        "data_quantity",
        "data_type",
    )
    by_order = (
        events.filter(has_text("of_id"))
        .select(*required_columns)
        .distinct()
        .groupBy("of_id")
    )
    return by_order.agg(
        *named_columns(
            events="count(*)",
            total_quantity=f"sum(coalesce(data_quantity, {DEFAULT_QUANTITY}))",
            lines="count(DISTINCT line_id)",
            first_start="min(date_start)",
            last_finish="max(date_finish)",
            lead_seconds=seconds_between("min(date_start)", "max(date_finish)"),
            last_type="max(struct(date_start, record_id, data_type)).data_type",
        )
    )


def compute_transition_matrix(events: DataFrame) -> DataFrame:
    """Compute the frequency and mean wait time of each transition between event types within an order."""
    valid_events = events.filter(has_text("of_id")).filter(
        all_not_null("date_start", "data_type")
    )
    projected = valid_events.selectExpr(
        "of_id", "record_id", "date_start", "date_finish", "data_type AS type"
    )
    window = OrderedWindow.of(
        projected, ["of_id"], ["date_start", "record_id"]
    ).previous("before", "record_id", "type", "date_finish")
    # Duplicate events are adjacent after sorting, so they can be dropped without an extra shuffle.
    transitions = window.rows().filter("before.record_id != record_id")
    matrix = transitions.groupBy(
        *named_columns(previous_type="before.type"), "type"
    ).agg(
        *named_columns(
            transitions="count(*)",
            avg_wait_seconds=f"avg({seconds_between('before.date_finish', 'date_start')})",
        )
    )
    share_expr = "transitions / sum(transitions) OVER (PARTITION BY previous_type)"
    return matrix.selectExpr(
        "previous_type",
        "type",
        "transitions",
        f"{share_expr} AS share",
        "avg_wait_seconds",
    )


def compute_busy_time(events: DataFrame) -> DataFrame:
    """Compute each line's daily production time in milliseconds, counting overlapping intervals once.

    Intervals are split at midnight and sorted by start time. Each contributes only the part that
    extends past the latest finish of the preceding intervals.
    """
    intervals = events.filter("prod_status AND line_id IS NOT NULL").selectExpr(
        "line_id",
        "unix_millis(date_start) AS start",
        "unix_millis(date_finish) AS finish",
    )
    exploded = intervals.filter("finish > start").selectExpr(
        "*",
        f"explode(sequence(floor(start / {_DAY_MS}), floor((finish - 1) / {_DAY_MS}))) AS day",
    )
    clipped = with_columns(
        exploded,
        start=f"greatest(start, day * {_DAY_MS})",
        finish=f"least(finish, (day + 1) * {_DAY_MS})",
    )
    with_coverage = (
        OrderedWindow.of(clipped, ["line_id", "day"], ["start"])
        .max_before(covered_until="finish")
        .rows()
    )
    totals = with_coverage.groupBy("line_id", "day").agg(
        *named_columns(
            busy_ms="sum(greatest(finish - greatest(start, covered_until), 0))"
        )
    )
    return totals.selectExpr(
        "line_id",
        "date_from_unix_date(int(day)) AS date",
        "busy_ms",
        f"busy_ms / {_DAY_MS} AS utilisation",
    )
