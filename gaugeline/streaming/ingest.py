"""Jobs that ingest topic messages into collections and republish readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gaugeline import schemas, storage
from gaugeline.functions.times import utc_date, utc_hour
from gaugeline.functions.values import named_columns
from gaugeline.operators.decoding import (
    IS_COMPLETE,
    decode_csv_messages,
    decode_readings,
    encode_messages,
    pivot_measures,
)
from gaugeline.operators.validation import validate_messages
from gaugeline.plant import ANY_TOPIC_FEED, KNOWN_FEEDS, MAIN_FEEDS, Feed
from gaugeline.sinks import Sink
from gaugeline.sinks.archive import DailyArchive
from gaugeline.streaming.runner import MicroBatch, Run

# Topic, partition and offset uniquely identify a message in the broker's log.
MESSAGE_KEY = ("topic", "topic_partition", "msg_offset")

UNIQUE_READING_SCHEMA = "machine string, measure string, timestamp timestamp, value double, date date, hour int"


def decode_topic_readings(
    messages: DataFrame, feeds: Sequence[Feed] = MAIN_FEEDS
) -> DataFrame:
    """Decode each feed message into a row with its message key, timestamp, machine and one column per measure."""
    return pivot_measures(decode_readings(messages, feeds), feeds, keep=MESSAGE_KEY)


def decode_temperature_readings(
    messages: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode the timestamp, machine and temperature of every message, regardless of topic."""
    return pivot_measures(
        decode_readings(messages, [ANY_TOPIC_FEED]), [ANY_TOPIC_FEED], keep
    )


def ingest_topics(
    messages: DataFrame, sink: Sink, runner: Run, feeds: Sequence[Feed] = MAIN_FEEDS
) -> StreamingQuery:
    """Decode the topics of several feeds into one collection, in one query and without a shuffle."""
    return runner.into(decode_topic_readings(messages, feeds), sink)


def ingest_csv_messages(messages: DataFrame, sink: Sink, runner: Run) -> StreamingQuery:
    """Parse CSV message payloads and write them to the sink as typed readings."""
    fields = StructType.fromDDL(schemas.CSV_PAYLOAD).names
    return runner.into(
        decode_csv_messages(messages).select("topic_partition", "msg_offset", *fields),
        sink,
    )


def ingest_with_quarantine(
    messages: DataFrame,
    valid_sink: Sink,
    quarantine: Sink,
    runner: Run,
    feeds: Sequence[Feed] = KNOWN_FEEDS,
) -> StreamingQuery:
    """Store valid readings and quarantine invalid messages with their rejection reason and raw payload."""

    def route_batch(batch: MicroBatch) -> None:
        df = batch.rows
        with storage.cached(df):
            valid_sink.write(
                pivot_measures(df.filter("reason IS NULL"), feeds, MESSAGE_KEY),
                batch.token,
            )
            quarantine.write(
                df.filter("reason IS NOT NULL").select(
                    *MESSAGE_KEY, "reason", "payload"
                ),
                batch.token,
            )

    columns = (*MESSAGE_KEY, "timestamp", "machine", "measure", "value", "reason")
    validated_df = validate_messages(messages, feeds).selectExpr(
        *columns, "if(reason IS NULL, NULL, payload) AS payload"
    )
    return runner.each_batch(validated_df, route_batch)


def ingest_deduplicated(
    messages: DataFrame,
    archive: DailyArchive,
    runner: Run,
    feeds: Sequence[Feed] = MAIN_FEEDS,
) -> StreamingQuery:
    """Deduplicate and archive complete readings, however late a device resends them.

    A duplicate can arrive at any time, so deduplicating in the stream would need unbounded state.
    Instead, each batch is checked against the matching partitions of an hourly archive.
    """
    complete_df = decode_readings(messages, feeds).filter(IS_COMPLETE)
    partition_columns = named_columns(
        date=utc_date("timestamp"), hour=utc_hour("timestamp")
    )
    readings = complete_df.select(
        "machine", "measure", "timestamp", "value", *partition_columns
    )
    return runner.each_batch(readings, lambda batch: archive.add_missing(batch.rows))


def republish(df: DataFrame, key: str, topic_sink: Sink, runner: Run) -> StreamingQuery:
    """Publish every row as a message with a string key and a JSON value."""
    return runner.into(encode_messages(df, key), topic_sink)
