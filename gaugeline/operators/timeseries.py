"""Per-machine time series operators. None processes all of a machine's readings in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeline import settings
from gaugeline.functions.aggregates import varies
from gaugeline.functions.times import (
    DAY,
    HOUR,
    SECOND,
    floor_time,
    micros_between,
    seconds_between,
)
from gaugeline.functions.values import (
    Sql,
    finite_or_null,
    is_finite,
    let,
    literal,
    named_columns,
    only_if,
    all_not_null,
    struct_of,
)
from gaugeline.operators.cleaning import filter_valid_timestamps
from gaugeline.operators.columns import with_columns, stack_rows
from gaugeline.operators.profiles import nullify_non_finite_measures
from gaugeline.operators.sequences import OrderedWindow
from gaugeline.plant import MEASURES, PROBE_LIMIT, PROBE_RANGE, WATCHED_PROBE

SESSION_GAP_SECONDS = 60
# Time bucket length as a multiple of its overlap margins. Higher values replicate fewer points but make larger groups.
_MARGINS_PER_BUCKET = 8


def compute_time_rollup(
    telemetry: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Average the finite values per machine and hour, per machine and day, and per day, in one shuffle."""
    readings = with_columns(
        filter_valid_timestamps(nullify_non_finite_measures(telemetry, measures)),
        hour=floor_time("event_time", HOUR),
        day=floor_time("event_time", DAY),
    )
    grouping_sets = [["machine_id", "day", "hour"], ["machine_id", "day"], ["day"]]
    mean_exprs = {f"avg_{name}": f"avg({name})" for name in measures}
    rollup = readings.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *named_columns(readings="count(*)", **mean_exprs)
    )
    level_expr = "CASE WHEN machine_id IS NULL THEN 'fleet_day' WHEN hour IS NULL THEN 'machine_day' ELSE 'machine_hour' END"
    return rollup.selectExpr(
        f"{level_expr} AS level",
        "machine_id",
        "coalesce(hour, day) AS period_start",
        "readings",
        *mean_exprs,
    )


def _repartition_by_time_bucket(
    points: DataFrame, bucket_seconds: int, before: int, after: int = 0
) -> DataFrame:
    """Repartition by machine and time bucket (``stretch``), replicating points in each bucket's overlap margins.

    Grouping by both columns then needs no further shuffle. The partition count is explicit because Spark would
    otherwise coalesce partitions based on the size of the points, which is far smaller than the derived rows.
    """
    buckets_expr = f"sequence(floor((second - {after}) / {bucket_seconds}), floor((second + {before}) / {bucket_seconds}))"
    replicated = with_columns(points, stretch=f"explode({buckets_expr})")
    return replicated.repartition(
        settings.shuffle_partitions(points.sparkSession), "machine_id", "stretch"
    )


def compute_rolling_statistics(
    telemetry: DataFrame, measure: str, window_seconds: int
) -> DataFrame:
    """Compute a measure's count, mean and maximum over a trailing window at each of a machine's timestamps.

    Time is split into blocks of the window length, so a window is a suffix of one block plus a
    prefix of the next. Both are running aggregates, which makes the cost independent of the
    number of readings per window. Each task processes several consecutive blocks of a machine,
    so only the points of the last block are shuffled twice.
    """
    readings = filter_valid_timestamps(
        telemetry.filter(all_not_null("machine_id")).filter(is_finite(measure))
    )
    points = readings.groupBy(
        "machine_id", *named_columns(second="unix_seconds(event_time)")
    ).agg(*named_columns(n="count(*)", total=f"sum({measure})", peak=f"max({measure})"))
    blocks = with_columns(
        _repartition_by_time_bucket(
            points, _MARGINS_PER_BUCKET * window_seconds, before=window_seconds
        ),
        block=f"floor(second / {window_seconds})",
        place=f"2 * pmod(second, {window_seconds})",
    )
    window_template = "OVER (PARTITION BY machine_id, stretch, block ORDER BY place {} ROWS UNBOUNDED PRECEDING)"
    prefix_window = window_template.format("ASC")
    suffix_window = window_template.format("DESC")
    prefix_stats = with_columns(
        blocks,
        own_n=f"sum(n) {prefix_window}",
        own_total=f"sum(total) {prefix_window}",
        own_peak=f"max(peak) {prefix_window}",
    )
    replicated = with_columns(
        prefix_stats.selectExpr("*", "explode(array(false, true)) AS carried"),
        block="block + int(carried)",
        # A carried point exactly one window old sorts just before the current point, so it is excluded.
        place="place - int(carried)",
    )
    rolling_stats = with_columns(
        replicated.filter(f"floor(block / {_MARGINS_PER_BUCKET}) = stretch"),
        readings=f"own_n + coalesce(sum({only_if('carried', 'n')}) {suffix_window}, 0)",
        span_total=f"own_total + coalesce(sum({only_if('carried', 'total')}) {suffix_window}, 0)",
        span_peak=f"greatest(own_peak, max({only_if('carried', 'peak')}) {suffix_window})",
    )
    return rolling_stats.filter("NOT carried").selectExpr(
        "machine_id",
        "timestamp_seconds(second) AS event_time",
        "readings",
        f"span_total / readings AS avg_{measure}",
        f"span_peak AS max_{measure}",
    )


def find_reporting_gaps(telemetry: DataFrame, gap_seconds: int) -> DataFrame:
    """Find gaps longer than ``gap_seconds`` between consecutive readings of a machine.

    No such gap fits inside a block of that length, so only each block's first and last timestamps
    are shuffled, regardless of how often a machine reports.
    """
    readings = filter_valid_timestamps(telemetry.filter(all_not_null("machine_id")))
    blocks = readings.groupBy(
        "machine_id",
        *named_columns(block=floor_time("event_time", gap_seconds * SECOND)),
    ).agg(*named_columns(gap_end="min(event_time)", last_time="max(event_time)"))
    lagged = with_columns(
        blocks, gap_start="lag(last_time) OVER (PARTITION BY machine_id ORDER BY block)"
    )
    gaps = lagged.selectExpr(
        "machine_id",
        "gap_start",
        "gap_end",
        f"{seconds_between('gap_start', 'gap_end')} AS gap_seconds",
    )
    return gaps.filter(f"gap_seconds > {gap_seconds}")


def resample_to_grid(
    telemetry: DataFrame, step: int, max_gap: int, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Resample each machine's measures every ``step`` seconds, linearly interpolating gaps of up to ``max_gap``.

    A point is the mean of a measure's finite values at one timestamp. Only points within ``max_gap`` of a grid
    time can affect it, so each time bucket of a machine is processed independently, with that margin on both sides.
    """
    readings = filter_valid_timestamps(nullify_non_finite_measures(telemetry, measures))
    points = readings.groupBy(
        "machine_id", *named_columns(second="unix_seconds(event_time)")
    ).agg(*named_columns(**{name: f"avg({name})" for name in measures}))
    margin = max(step, max_gap)
    bucket_seconds = _MARGINS_PER_BUCKET * 2 * margin
    window = "OVER (PARTITION BY machine_id, stretch ORDER BY second ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    lag_exprs, segment_exprs = {}, {}
    for name in measures:
        time_expr = only_if(all_not_null(name), "second")
        previous_point = struct_of(
            time=f"last({time_expr}, true) {window}",
            value=f"last({name}, true) {window}",
        )
        lag_exprs[f"before_{name}"] = previous_point
        segment_exprs[name] = {
            "a": f"before_{name}",
            "b": struct_of(time=time_expr, value=name),
        }
    lagged = with_columns(
        _repartition_by_time_bucket(points, bucket_seconds, margin, margin), **lag_exprs
    )

    first_index = f"if(b.time - a.time <= {max_gap}, floor(a.time / {step}) + 1, ceil(b.time / {step}))"
    last_index = f"floor(b.time / {step})"
    segments = stack_rows(
        lagged, ["machine_id", "stretch"], "measure", segment_exprs
    ).filter(f"{first_index} <= {last_index}")
    grid = with_columns(
        segments,
        time=f"explode(sequence({first_index} * {step}, {last_index} * {step}, {step}))",
    )
    interpolation_expr = "if(time = b.time, b.value, a.value + (b.value - a.value) * (time - a.time) / (b.time - a.time))"
    pivot_exprs = {
        name: f"max({only_if(f'measure = {literal(name)}', interpolation_expr)})"
        for name in measures
    }
    within_bucket = grid.filter(f"floor(time / {bucket_seconds}) = stretch")
    by_grid_time = within_bucket.groupBy(
        "machine_id", "stretch", *named_columns(grid_time="timestamp_seconds(time)")
    )
    return by_grid_time.agg(*named_columns(**pivot_exprs)).drop("stretch")


def align_as_of(
    readings: DataFrame,
    base_measure: str,
    other_measures: Sequence[str],
    tolerance_seconds: int,
) -> DataFrame:
    """As-of join each stored ``base_measure`` reading to its machine's latest value of each other measure.

    A value matches if it is between 0 and ``tolerance_seconds`` old, inclusive, and ties go to the
    greatest ``doc_id``. Base readings (``request``) and candidate values (``offer``) are merged into
    one ordered sequence per machine, which avoids a pairwise join.
    """
    # Roles sort alphabetically, so "offer" rows precede "request" rows with the same timestamp.
    roles = {
        "offer": {
            base_measure: "NULL",
            **{name: finite_or_null(name) for name in other_measures},
        },
        "request": {
            base_measure: finite_or_null(base_measure),
            **dict.fromkeys(other_measures, "NULL"),
        },
    }
    valid_readings = readings.filter(all_not_null("machine", "event_time"))
    stacked = stack_rows(
        valid_readings, ["doc_id", "machine", "event_time"], "role", roles
    )
    stacked = stacked.filter(
        all_not_null(f"coalesce({', '.join((base_measure, *other_measures))})")
    )
    window = OrderedWindow.of(
        stacked, ["machine"], ["event_time", "role", "doc_id"], sized_by=valid_readings
    )
    latest_exprs = {
        f"latest_{name}": only_if(
            all_not_null(name), struct_of(value=name, time="event_time")
        )
        for name in other_measures
    }
    base_readings = window.last_before(**latest_exprs).rows().filter("role = 'request'")
    match_exprs = {}
    for name, latest in zip(other_measures, latest_exprs):
        in_tolerance = f"{micros_between(f'{latest}.time', 'event_time')} <= {tolerance_seconds * SECOND}"
        match_exprs |= {
            name: only_if(in_tolerance, f"{latest}.value"),
            f"{name}_time": only_if(in_tolerance, f"{latest}.time"),
        }
    return base_readings.select(
        "doc_id", "machine", "event_time", base_measure, *named_columns(**match_exprs)
    )


def find_episodes_above_limit(
    process_sensors: DataFrame,
    probe: str = WATCHED_PROBE,
    limit: float = PROBE_LIMIT,
    range_max: float = PROBE_RANGE[1],
    max_gap_seconds: int = 60,
) -> DataFrame:
    """Find each unit's runs of consecutive readings above the limit, with their length and peak.

    Negative readings come from broken probes and are skipped. A reading at or below the limit,
    or a gap longer than ``max_gap_seconds``, ends a run.
    """
    readings = process_sensors.filter(all_not_null("unit_id", "date_time")).filter(
        f"{probe} >= 0"
    )
    points = readings.groupBy("unit_id", "date_time").agg(
        *named_columns(value=f"max({probe})")
    )
    within_max_gap = f"{micros_between('before.date_time', 'date_time')} <= {max_gap_seconds * SECOND}"
    runs = (
        OrderedWindow.of(points, ["unit_id"], ["date_time"], sized_by=readings)
        .previous("before", "date_time", "value")
        .run_start(
            "date_time", episode_start=f"before.value > {limit} AND {within_max_gap}"
        )
        .rows()
    )
    by_episode = runs.filter(f"value > {limit}").groupBy("unit_id", "episode_start")
    return by_episode.agg(
        *named_columns(
            episode_end="max(date_time)",
            points="count(*)",
            peak="max(value)",
            beyond_range=f"count_if(value > {range_max})",
        )
    )


def find_stuck_sensor_runs(
    telemetry: DataFrame, min_run_length: int = 5, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Find runs where a sensor reported the same finite value for at least ``min_run_length`` consecutive timestamps.

    A timestamp at which the machine reported no finite value, or conflicting values, ends a run.
    """
    readings = filter_valid_timestamps(nullify_non_finite_measures(telemetry, measures))
    unique_value_exprs = {
        name: only_if(f"NOT {varies(name)}", f"min({name})") for name in measures
    }
    points = readings.groupBy("machine_id", "event_time").agg(
        *named_columns(**unique_value_exprs)
    )
    runs = (
        OrderedWindow.of(points, ["machine_id"], ["event_time"], sized_by=telemetry)
        .previous("before", *measures)
        .run_start(
            "event_time",
            **{f"{name}_since": f"before.{name} = {name}" for name in measures},
        )
        .rows()
    )
    stack_exprs = {
        name: {"value": name, "stuck_from": f"{name}_since"} for name in measures
    }
    # Dropping each run's first point leaves only repeats, so healthy sensors are not shuffled again.
    repeats = stack_rows(
        runs, ["machine_id", "event_time"], "measure", stack_exprs
    ).filter("stuck_from < event_time")
    run_stats = repeats.groupBy("machine_id", "measure", "stuck_from").agg(
        *named_columns(
            stuck_until="max(event_time)", times="count(*) + 1", value="min(value)"
        )
    )
    return run_stats.filter(f"times >= {min_run_length}")


def sessions_by_day(
    readings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Build a ``sessions`` array per machine and ``day``, splitting on inactivity longer than ``gap_seconds``.

    Messages are pre-aggregated into one partial session per block of ``gap_seconds``, since a block cannot contain
    a longer gap. This bounds the daily array size regardless of message volume. Sessions are split at midnight.
    """
    time_keys = named_columns(
        day=floor_time("timestamp", DAY),
        block=floor_time("timestamp", gap_seconds * SECOND),
    )
    session_struct = struct_of(
        session_start="min(timestamp)",
        session_end="max(timestamp)",
        messages="count(*)",
    )
    partial_sessions = (
        readings.filter(all_not_null("machine", "timestamp"))
        .groupBy("machine", *time_keys)
        .agg(*named_columns(piece=session_struct))
    )
    return partial_sessions.groupBy("machine", "day").agg(
        *named_columns(sessions=merge_sessions_expr("collect_list(piece)", gap_seconds))
    )


def merge_sessions_expr(
    partial_sessions: Sql, gap_seconds: int = SESSION_GAP_SECONDS
) -> Sql:
    """Build a SQL expression that merges an array of partial sessions, which may be unordered or overlapping.

    Starts and ends are sorted independently. A session begins at a start more than ``gap_seconds`` after the previous end.
    """
    exceeds_gap = f"{micros_between('get(ends, at - 1)', 'get(pieces, at).session_start')} > {gap_seconds * SECOND}"
    boundaries = (
        f"filter(sequence(0, size(pieces)), at -> coalesce({exceeds_gap}, true))"
    )
    session_struct = struct_of(
        session_start="pieces[head].session_start",
        session_end="ends[cuts[n + 1] - 1]",
        messages="aggregate(slice(pieces, head + 1, cuts[n + 1] - head), 0L, (total, one) -> total + one.messages)",
    )
    sessions_expr = let(
        "cuts",
        boundaries,
        f"transform(slice(cuts, 1, size(cuts) - 1), (head, n) -> {session_struct})",
    )
    return let(
        "pieces",
        f"sort_array({partial_sessions})",
        let("ends", "sort_array(pieces.session_end)", sessions_expr),
    )


def merge_sessions_across_days(
    daily_sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge ``sessions_by_day`` output into one row per session, sorting only those near midnight (at most two a day)."""
    gap_micros = gap_seconds * SECOND
    sessions = daily_sessions.selectExpr("machine", "day", "inline(sessions)")
    start_offset = micros_between("day", "session_start")
    end_offset = micros_between("day", "session_end")
    is_interior = (
        f"{start_offset} >= {gap_micros} AND {end_offset} < {DAY - gap_micros}"
    )
    runs = (
        OrderedWindow.of(
            sessions.filter(f"NOT ({is_interior})"),
            ["machine"],
            ["session_start"],
            sized_by=daily_sessions,
        )
        .previous("before", "session_end")
        .run_start(
            "session_start",
            opened=f"{micros_between('before.session_end', 'session_start')} <= {gap_micros}",
        )
        .rows()
    )
    agg_columns = named_columns(
        session_end="max(session_end)", messages="sum(messages)"
    )
    merged = (
        runs.groupBy("machine", "opened")
        .agg(*agg_columns)
        .withColumnRenamed("opened", "session_start")
    )
    return sessions.filter(is_interior).drop("day").unionByName(merged)
