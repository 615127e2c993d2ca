"""Upsert live per-minute means into the collection that backs the read service."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.times import to_numeric_timestamp
from gaugeline.operators.decoding import IS_COMPLETE
from gaugeline.operators.skew import null_safe_semi_join
from gaugeline.sinks.tables import KeyedTable
from gaugeline.streaming.aggregates import window_report
from gaugeline.streaming.runner import Run
from gaugeline.streaming.views import MINUTE_REPORT

_COMPLETE_READINGS_MINUTE_REPORT = replace(
    MINUTE_REPORT,
    aggregate=lambda readings: window_report(readings.filter(IS_COMPLETE)),
)


def publish_minute_means(
    messages: DataFrame, collection: KeyedTable, runner: Run
) -> StreamingQuery:
    """After every batch, upsert the mean temperature of each changed machine and minute into its documents.

    A minute with no document gets a new one, keyed by machine and stamp so that replaying a
    batch is idempotent. ``collection`` is a table returned by ``document_collection``.
    """
    sink = _COMPLETE_READINGS_MINUTE_REPORT.forwarding_to(
        messages.sparkSession, _PartialUpdateSink(collection), runner.checkpoint
    )
    return _COMPLETE_READINGS_MINUTE_REPORT.keep_current(
        messages, sink, runner.checkpoint, runner.every
    )


@dataclass(frozen=True)
class _PartialUpdateSink:
    collection: KeyedTable

    def write(self, df: DataFrame, token: str | None = None) -> None:
        means_df = df.selectExpr(
            "machine",
            f"{to_numeric_timestamp('window_start')} AS stamp",
            "avg_temperature AS temperature",
        )
        stored_df = self.collection.read()
        matched_df = null_safe_semi_join(
            stored_df.select("doc_id", "machine", "stamp"),
            means_df.select("machine", "stamp"),
        )
        updates_df = means_df.join(matched_df, ["machine", "stamp"], "left").selectExpr(
            "coalesce(doc_id, concat_ws('/', 'report', stamp, machine)) AS doc_id",
            "machine",
            "stamp",
            "temperature",
        )
        self.collection.write(
            stored_df.limit(0).unionByName(updates_df, allowMissingColumns=True), token
        )
