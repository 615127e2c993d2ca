"""Streaming readers.

Every message source conforms to ``schemas.MESSAGES``, so a job runs unchanged against a
broker, a third-party provider or a recorded log.
"""

import re
from collections.abc import Mapping, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gaugeline import schemas
from gaugeline.formats import Schema
from gaugeline.functions.values import Sql, literal
from gaugeline.operators.decoding import topic_matches
from gaugeline.sources.tables import repartition_single_file, table_path
from gaugeline.storage import to_stream_path

KAFKA_PREFIX = "kafka://"
SOCKET_PREFIX = "socket://"

# Maps message schema columns to their names in Spark's Kafka source.
KAFKA_COLUMNS = {
    "topic_partition": "partition",
    "msg_offset": "offset",
    "received_at": "timestamp",
    "payload": "value",
}

_FILE_PROVIDERS = ("parquet", "orc", "json")
# By default, Spark silently skips files more than a week older than the newest file it has seen.
_ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024
_BATCH_MESSAGES_PER_CORE = 5_000_000


def file_stream_reader(
    spark: SparkSession, whole_backlog: bool = False
) -> DataStreamReader:
    """Return a streaming reader for files arriving in a directory.

    A backlog is processed in micro-batches sized to the cluster. With ``whole_backlog``, each
    micro-batch reads all available files, for jobs whose results depend on batch boundaries.
    """
    reader = spark.readStream.options(**_ALL_FILES_OPTIONS)
    if whole_backlog:
        return reader
    return reader.option(
        "maxBytesPerTrigger",
        spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
    )


def read_parquet_stream(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Stream a Parquet file or directory from the beginning, including files that arrive later."""
    return repartition_single_file(
        file_stream_reader(spark).schema(schema).parquet(to_stream_path(spark, path)),
        path,
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream one of ``schemas.TABLES`` from the beginning."""
    return read_parquet_stream(spark, table_path(data_dir, name), schemas.TABLES[name])


def kafka_options(
    bootstrap_servers: str, topics: Sequence[str] = (), patterns: Sequence[str] = ()
) -> dict[str, str]:
    """Build Kafka source options that select the same topics as ``filter_topics``, from the earliest offsets."""
    if topics and not patterns:
        subscription = {"subscribe": ",".join(topics)}
    else:
        topic_patterns = [*map(re.escape, topics), *patterns] or [".*"]
        subscription = {
            "subscribePattern": "|".join(f"(?:{pattern})" for pattern in topic_patterns)
        }
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "startingOffsets": "earliest",
        **subscription,
    }


def filter_topics(
    messages: DataFrame, topics: Sequence[str] = (), patterns: Sequence[str] = ()
) -> DataFrame:
    """Filter messages by exact topic name or full regex match. Return all messages if neither is given."""
    predicates = [
        *(f"topic = {literal(topic)}" for topic in topics),
        *map(topic_matches, patterns),
    ]
    return messages.filter(" OR ".join(predicates)) if predicates else messages


def read_message_stream(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] = (),
    patterns: Sequence[str] = (),
) -> DataFrame:
    """Subscribe to topics, starting from the earliest message.

    ``source`` is ``kafka://host:port[,host:port]`` or the path to a Parquet message log.
    """
    if source.startswith(KAFKA_PREFIX):
        options = kafka_options(source.removeprefix(KAFKA_PREFIX), topics, patterns)
        options["maxOffsetsPerTrigger"] = str(
            spark.sparkContext.defaultParallelism * _BATCH_MESSAGES_PER_CORE
        )
        return to_message_schema(
            read_provider_stream(spark, "kafka", options=options), KAFKA_COLUMNS
        )
    return filter_topics(
        read_parquet_stream(spark, source, schemas.MESSAGES), topics, patterns
    )


def read_provider_stream(
    spark: SparkSession,
    provider: str,
    address: str | None = None,
    options: Mapping[str, str] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Read from a named streaming source provider on the classpath, such as an MQTT connector."""
    return spark.readStream.load(address, provider, schema, **(options or {}))


def read_provider_messages(
    spark: SparkSession,
    provider: str,
    address: str | None = None,
    options: Mapping[str, str] | None = None,
    columns: Mapping[str, Sql] | None = None,
) -> DataFrame:
    """Read a provider's stream and apply ``to_message_schema``. File sources are assumed to use that schema."""
    if provider not in _FILE_PROVIDERS:
        return to_message_schema(
            read_provider_stream(spark, provider, address, options), columns
        )
    options = _ALL_FILES_OPTIONS | dict(options or {})
    df = read_provider_stream(
        spark, provider, to_stream_path(spark, address), options, schemas.MESSAGES
    )
    return repartition_single_file(to_message_schema(df, columns), address)


def to_message_schema(
    df: DataFrame, columns: Mapping[str, Sql] | None = None
) -> DataFrame:
    """Select and cast a provider's columns to match ``schemas.MESSAGES``.

    ``columns`` maps target columns to source expressions where the provider uses different names.
    Columns the provider lacks, such as the partition for MQTT, are set to null.
    """
    source_exprs = {**{name: name for name in df.columns}, **(columns or {})}
    if "payload" not in source_exprs:
        raise ValueError(f"say which of the columns {df.columns} holds the payload")
    return df.selectExpr(
        *(
            f"cast({source_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in StructType.fromDDL(schemas.MESSAGES)
        )
    )


def line_stream(
    spark: SparkSession, source: str, whole_backlog: bool = False
) -> DataFrame:
    """Stream UTF-8 text lines into a ``value`` column from ``socket://host:port`` or a directory.

    Socket sources are not replayable, so only a directory source can restart without data loss.
    """
    if not source.startswith(SOCKET_PREFIX):
        return file_stream_reader(spark, whole_backlog).text(source)
    address = urlsplit(source)
    if not (address.hostname and address.port):
        raise ValueError(f"a socket is given as socket://host:port, not {source!r}")
    return read_provider_stream(
        spark, "socket", options={"host": address.hostname, "port": str(address.port)}
    )
