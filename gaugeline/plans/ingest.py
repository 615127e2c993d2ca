"""Queries that stream messages into collections and return the stored rows."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline import schemas
from gaugeline.formats import PARQUET
from gaugeline.functions.times import instant
from gaugeline.jobs.plant_run import run_plant
from gaugeline.operators.clocks import with_latency
from gaugeline.operators.columns import with_columns
from gaugeline.operators.decoding import decode_published
from gaugeline.plans.workspace import Workspace
from gaugeline.plant import KNOWN_FEEDS, MAIN_FEEDS, SIDE_TOPICS, TEMPERATURE_FEED
from gaugeline.sinks import Sink
from gaugeline.sinks.archive import DailyArchive
from gaugeline.sinks.tables import AppendTable, file_topic
from gaugeline.sources import streams
from gaugeline.sources.replay import DeliveryReplayer, write_scratch_text_files
from gaugeline.sources.tables import read_table, table_path
from gaugeline.streaming import ingest, recovery

CRASH_TEST_CUTOFF = datetime(2025, 3, 8, 12)


def multi_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the temperature, humidity and pressure topics into one collection."""
    workspace = Workspace(spark)
    patterns = [feed.pattern for feed in MAIN_FEEDS]
    messages = streams.read_message_stream(
        spark, table_path(data_dir, "sensor_messages"), patterns=patterns
    )
    collection = workspace.collection("readings")
    ingest.ingest_topics(messages, collection, workspace.run).awaitTermination()
    return collection.read()


def ingest_crash_recovery(
    spark: SparkSession, data_dir: str, cut_off: datetime = CRASH_TEST_CUTOFF
) -> DataFrame:
    """Simulate a crash just after a write, restart topic ingestion and audit the stored offsets."""
    workspace = Workspace(spark)
    message_log = read_table(spark, data_dir, "sensor_messages", spread=True)
    replayer = DeliveryReplayer(
        with_columns(
            message_log, phase=f"if(received_at < {instant(cut_off)}, 'early', 'late')"
        ),
        "phase",
        PARQUET,
    )
    messages = (
        streams.file_stream_reader(spark)
        .schema(schemas.MESSAGES)
        .parquet(replayer.inbox, recursiveFileLookup=True)
    )
    readings = ingest.decode_topic_readings(messages)
    collection = AppendTable(spark, workspace.path("readings"), readings.schema)

    def start_query(sink: Sink) -> StreamingQuery:
        return workspace.run.into(readings, sink)

    for phase in replayer:
        if phase == "early":
            recovery.simulate_crash_after_write(start_query, collection)
    start_query(collection).awaitTermination()
    return recovery.audit_offsets(collection.read())


def temperature_stream_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest temperature readings from ``SIDE_TOPICS`` using the standard column names."""
    messages = streams.read_message_stream(
        spark, table_path(data_dir, "sensor_messages"), topics=SIDE_TOPICS
    )
    return Workspace(spark).appended(ingest.decode_temperature_readings(messages))


def csv_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV device messages as typed readings."""
    workspace = Workspace(spark)
    collection = workspace.collection("readings")
    messages = streams.stream_table(spark, data_dir, "csv_messages")
    ingest.ingest_csv_messages(messages, collection, workspace.run).awaitTermination()
    return collection.read()


def socket_line_ingest(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Ingest text lines from a socket or directory, defaulting to the recorded CSV messages.

    A socket is unbounded, so its query runs for ``follow_seconds`` (60 by default).
    """
    source = source or write_scratch_text_files(
        read_table(spark, data_dir, "csv_messages").dropna(subset="payload"), "payload"
    )
    if source.startswith(streams.SOCKET_PREFIX):
        follow_seconds = follow_seconds or 60
    return Workspace(spark).appended(streams.line_stream(spark, source), follow_seconds)


def provider_stream_scan(
    spark: SparkSession,
    data_dir: str,
    provider: str = "parquet",
    address: str | None = None,
    options: Mapping[str, str] | None = None,
    columns: Mapping[str, str] | None = None,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Ingest all known topics from a streaming source specified by provider name, address and options.

    Defaults to the recorded message log. See ``to_message_schema`` for ``columns``. For an unbounded
    source, the query runs for ``follow_seconds``.
    """
    if provider == "parquet":
        address = address or table_path(data_dir, "sensor_messages")
    messages = streams.read_provider_messages(
        spark, provider, address, options, columns
    )
    return Workspace(spark).appended(
        ingest.decode_topic_readings(messages, KNOWN_FEEDS), follow_seconds
    )


def ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the device-to-broker latency to each temperature reading."""
    log_path = table_path(data_dir, "sensor_messages")
    messages = streams.read_message_stream(
        spark, log_path, patterns=[TEMPERATURE_FEED.pattern]
    )
    readings = ingest.decode_temperature_readings(
        messages, keep=["topic_partition", "msg_offset", "received_at"]
    )
    return Workspace(spark).appended(with_latency(readings).drop("received_at"))


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid readings and return the quarantined messages with their rejection reasons."""
    workspace = Workspace(spark)
    messages = streams.stream_table(spark, data_dir, "sensor_messages")
    quarantine = workspace.collection("quarantine")
    ingest.ingest_with_quarantine(
        messages, workspace.collection("readings"), quarantine, workspace.run
    ).awaitTermination()
    return quarantine.read()


def stream_deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed readings, deduplicating messages that devices resend."""
    workspace = Workspace(spark)
    archive = DailyArchive(
        spark, workspace.path("readings"), ingest.UNIQUE_READING_SCHEMA, hourly=True
    )
    ingest.ingest_deduplicated(
        streams.stream_table(spark, data_dir, "sensor_messages"), archive, workspace.run
    ).awaitTermination()
    return archive.read().drop("date", "hour")


def readings_republish(
    spark: SparkSession, data_dir: str, topic: str = "readings"
) -> DataFrame:
    """Publish the stored readings as keyed JSON messages, and decode them as a consumer would."""
    workspace = Workspace(spark)
    output_topic = file_topic(spark, workspace.path("topics"), topic)
    readings = streams.stream_table(spark, data_dir, "stored_readings")
    ingest.republish(readings, "doc_id", output_topic, workspace.run).awaitTermination()
    return decode_published(output_topic.read(), schemas.STORED_READINGS).drop("doc_id")


def staged_plant_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the file, topic, batch and transform stages in order, and report their row counts."""
    return run_plant(spark, data_dir, Workspace(spark).path("stages"))
