"""Crash recovery testing: fail a job between a write and its checkpoint commit, then audit the stored offsets."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.values import named_columns
from gaugeline.plant import MAIN_FEEDS
from gaugeline.sinks import Sink


class _FailAfterWriteSink:
    """Sink that raises after a successful write, so the batch is not committed to the checkpoint."""

    def __init__(self, target: Sink):
        self._target = target
        self.cut_off = False

    def write(self, df: DataFrame, token: str | None = None) -> None:
        self._target.write(df, token)
        self.cut_off = True
        raise InterruptedError(
            "recovery drill: stopped between a write and the record of its progress"
        )


def simulate_crash_after_write(
    start_job: Callable[[Sink], StreamingQuery], target: Sink
) -> None:
    """Run a job until it has written one batch but not committed it. Any other failure is re-raised."""
    sink = _FailAfterWriteSink(target)
    try:
        start_job(sink).awaitTermination()
    except StreamingQueryException:
        if not sink.cut_off:
            raise


def audit_offsets(stored_df: DataFrame) -> DataFrame:
    """Count ingested rows and distinct offsets per topic partition; a mismatch indicates duplicates."""
    any_measure = f"coalesce({', '.join(feed.measure for feed in MAIN_FEEDS)})"
    return stored_df.groupBy("topic", "topic_partition").agg(
        *named_columns(
            stored_rows="count(*)",
            distinct_offsets="count(DISTINCT msg_offset)",
            first_offset="min(msg_offset)",
            last_offset="max(msg_offset)",
            with_measure=f"count({any_measure})",
        )
    )
