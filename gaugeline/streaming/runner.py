"""Start streaming queries that can be stopped and resumed without losing or duplicating input."""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline import settings, storage
from gaugeline.session import session_settings
from gaugeline.sinks import Sink

WRITE_INTERVAL = "5 seconds"

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Queries start one at a time because each temporarily overrides the session config during startup.
_START_LOCK = Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Its ``token`` is an idempotency key, unique to the batch and stable across replays."""

    rows: DataFrame
    number: int
    token: str


@dataclass(frozen=True)
class Run:
    """Starts streaming queries with a given checkpoint location and trigger.

    If ``every`` is set, e.g. to ``"5 seconds"``, the query triggers at that interval until stopped.
    Otherwise it processes the available data and terminates. In both cases the next run resumes from
    the same ``checkpoint``, and a sink error fails the query. ``input_bytes`` is the total size of
    the input over the stream's lifetime, if known.
    """

    checkpoint: str
    every: str | None = None
    input_bytes: int | None = None

    def into(
        self, stream: DataFrame, sink: Sink, mode: str = "append"
    ) -> StreamingQuery:
        """Start writing a stream's new (``append``), changed (``update``) or all (``complete``) rows."""
        return self.each_batch(
            stream, lambda batch: sink.write(batch.rows, batch.token), mode
        )

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` for each micro-batch."""
        # Batch IDs restart with every new checkpoint; including the query ID keeps tokens unique.
        query_id: Future[str] = Future()

        def process_batch(df: DataFrame, batch_id: int) -> None:
            handler(MicroBatch(df, batch_id, f"{query_id.result()}-{batch_id}"))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        spark = stream.sparkSession
        with _START_LOCK, session_settings(spark, _stream_settings(spark, self)):
            writer = (
                stream.writeStream.foreachBatch(process_batch)
                .outputMode(mode)
                .trigger(**trigger)
            )
            query = writer.start(checkpointLocation=self.checkpoint)
        query_id.set_result(query.id)
        return query


def _stream_settings(spark: SparkSession, runner: Run) -> dict[str, str]:
    """Return the config a query copies at startup, keeping any configured state store or checkpoint file manager."""
    defaults = {
        # State that never expires must be stored on disk, not on the executor heap.
        "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if storage.is_local(spark, runner.checkpoint):
        # The default checkpoint file manager spawns several shell processes for every local file it renames.
        manager_class = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
    conf = {name: spark.conf.get(name, value) for name, value in defaults.items()}
    return {
        **conf,
        "spark.sql.shuffle.partitions": str(
            settings.state_partitions(spark, runner.input_bytes)
        ),
    }
