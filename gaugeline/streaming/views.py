"""Live views: running aggregates over topics, materialized in keyed tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline import storage
from gaugeline.functions.aggregates import weighted_mean
from gaugeline.functions.times import utc_date
from gaugeline.functions.values import Sql, named_columns
from gaugeline.operators.columns import with_columns
from gaugeline.operators.decoding import decode_readings
from gaugeline.operators.ordering import latest_first_order
from gaugeline.operators.skew import null_safe_semi_join
from gaugeline.operators.timeseries import (
    merge_sessions_across_days,
    sessions_by_day,
    merge_sessions_expr,
)
from gaugeline.plant import MAIN_FEEDS, TEMPERATURE_FEED, Feed
from gaugeline.sinks import Sink
from gaugeline.sinks.tables import KeyedTable
from gaugeline.sources.streams import read_message_stream
from gaugeline.streaming import aggregates
from gaugeline.streaming.runner import WRITE_INTERVAL, MicroBatch, Run


@dataclass(frozen=True)
class LiveView:
    """An aggregate over the decoded readings of ``feeds``, with one row per ``key``.

    A view has no watermark: a message updates its row however late it arrives. This class keeps its
    rows in streaming state, so it is meant for keys whose cardinality does not grow over time.
    """

    feeds: Sequence[Feed]
    aggregate: Callable[[DataFrame], DataFrame]
    key: Sequence[str]

    def subscribe(self, spark: SparkSession, source: str) -> DataFrame:
        """Stream the view's input messages from a broker or a recorded log."""
        return read_message_stream(
            spark, source, patterns=[feed.pattern for feed in self.feeds]
        )

    def table(self, spark: SparkSession, path: str) -> KeyedTable:
        """Open the view's backing table at ``path``."""
        return KeyedTable(spark, path, self.key)

    def forwarding_to(self, spark: SparkSession, target: Sink, checkpoint: str) -> Sink:
        """Return a sink for ``keep_current`` that forwards changed rows to ``target``, a store with the view's key."""
        return target

    def keep_current(
        self,
        messages: DataFrame,
        table: Sink,
        checkpoint: str,
        every: str | None = WRITE_INTERVAL,
    ) -> StreamingQuery:
        """On each trigger, write only the changes to a sink returned by ``table`` or ``forwarding_to``."""
        return Run(checkpoint, every).into(
            self.aggregate(decode_readings(messages, self.feeds)), table, mode="update"
        )

    def read(self, table: KeyedTable) -> DataFrame:
        """Read the current contents of the view."""
        return table.read()


@dataclass(frozen=True)
class TimeKeyedView(LiveView):
    """A view keyed by machine and time, so its key space is unbounded.

    It keeps no streaming state. Each batch is aggregated independently, then combined with just the affected
    date partitions using the ``merge`` expressions. The ``weights`` columns are stored only for merging.
    """

    merge: Mapping[str, Sql]
    weights: Sequence[str] = ()

    def table(self, spark: SparkSession, path: str) -> KeyedTable:
        def merge_partials(partials: DataFrame) -> DataFrame:
            return partials.groupBy(*self.key, "date").agg(*named_columns(**self.merge))

        return KeyedTable(
            spark,
            path,
            self.key,
            combine=merge_partials,
            partitions=["date"],
            order=self._order(),
        )

    def forwarding_to(self, spark: SparkSession, target: Sink, checkpoint: str) -> Sink:
        return _ForwardingSink(self, self.table(spark, f"{checkpoint}/totals"), target)

    def keep_current(
        self,
        messages: DataFrame,
        table: Sink,
        checkpoint: str,
        every: str | None = WRITE_INTERVAL,
    ) -> StreamingQuery:
        def merge_batch(batch: MicroBatch) -> None:
            table.write(
                with_columns(self.aggregate(batch.rows), date=utc_date(self.key[-1])),
                batch.token,
            )

        readings = decode_readings(messages, self.feeds).select(
            "machine", "timestamp", "measure", "value"
        )
        return Run(checkpoint, every).each_batch(readings, merge_batch)

    def read(self, table: KeyedTable) -> DataFrame:
        return self.report(table.read())

    def report(self, stored_df: DataFrame) -> DataFrame:
        """Drop the partition and weight columns and sort the rows latest first."""
        return stored_df.drop("date", *self.weights).orderBy(self._order())

    def _order(self) -> list[Column]:
        return latest_first_order(self.key[-1], *self.key[:-1])


class _SessionView(TimeKeyedView):
    """Stores sessions as one row per machine and day. Sessions split at midnight are merged on read."""

    def read(self, table: KeyedTable) -> DataFrame:
        return merge_sessions_across_days(table.read()).orderBy(
            latest_first_order("session_start", "machine")
        )


@dataclass(frozen=True)
class _ForwardingSink:
    """Merges a batch into a view's table and forwards the changed rows to ``target``."""

    view: TimeKeyedView
    totals: KeyedTable
    target: Sink

    def write(self, df: DataFrame, token: str | None = None) -> None:
        with storage.cached(df):
            self.totals.write(df, token)
            changed_df = null_safe_semi_join(
                self.totals.read_partitions_of(df), df.select(*self.view.key)
            )
            self.target.write(self.view.report(changed_df), token)


def _merge_means_exprs(*measures: str) -> dict[str, Sql]:
    means = {
        f"avg_{name}": weighted_mean(f"avg_{name}", f"n_{name}") for name in measures
    }
    return means | {f"n_{name}": f"sum(n_{name})" for name in measures}


_MEASURES = [feed.measure for feed in MAIN_FEEDS]

MEASURE_TOTALS = LiveView(MAIN_FEEDS, aggregates.measure_totals, ["machine", "measure"])
LATEST_VALUES = LiveView(MAIN_FEEDS, aggregates.latest_values, ["machine", "measure"])
MINUTE_REPORT = TimeKeyedView(
    [TEMPERATURE_FEED],
    aggregates.window_report,
    ["machine", "window_start"],
    merge={
        "timestamp": "min(timestamp)",
        "window_end": "min(window_end)",
        **_merge_means_exprs("temperature"),
    },
    weights=["n_temperature"],
)
SECOND_AVERAGES = TimeKeyedView(
    [TEMPERATURE_FEED],
    aggregates.second_averages,
    ["machine", "timestamp"],
    merge=_merge_means_exprs("temperature"),
    weights=["n_temperature"],
)
MEASURES_BY_MINUTE = TimeKeyedView(
    MAIN_FEEDS,
    aggregates.measures_by_minute,
    ["machine", "window_start"],
    merge={"readings": "sum(readings)", **_merge_means_exprs(*_MEASURES)},
    weights=[f"n_{name}" for name in _MEASURES],
)
ACTIVITY_SESSIONS = _SessionView(
    MAIN_FEEDS,
    sessions_by_day,
    ["machine", "day"],
    merge={"sessions": merge_sessions_expr("flatten(collect_list(sessions))")},
)

LIVE_VIEWS = {
    "minute-report": MINUTE_REPORT,
    "second-averages": SECOND_AVERAGES,
    "measure-totals": MEASURE_TOTALS,
    "latest-values": LATEST_VALUES,
    "measures-by-minute": MEASURES_BY_MINUTE,
    "activity-sessions": ACTIVITY_SESSIONS,
}
