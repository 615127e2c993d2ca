"""Open data stores from user-supplied URIs and paths."""

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from gaugeline.formats import PARQUET
from gaugeline.sinks import Sink, connectors
from gaugeline.sinks.console import Console
from gaugeline.sinks.tables import AppendTable, file_topic
from gaugeline.sources.streams import KAFKA_PREFIX


def open_database(
    uri: str, key: Sequence[str] = (), keep_fields: bool = False
) -> connectors.Connector | None:
    """Return a connector for a MongoDB collection or Cassandra table URI, or None for any other scheme."""
    parts = urlsplit(uri)
    if parts.scheme not in ("mongodb", "mongodb+srv", "cassandra"):
        return None
    database, _, table = parts.path.lstrip("/").partition(".")
    if not (database and table):
        raise ValueError(f"a {parts.scheme} address ends in /database.table")
    if parts.scheme == "cassandra":
        return connectors.cassandra_table(parts.netloc, database, table)
    return connectors.mongo_collection(
        parts._replace(path="/").geturl(), database, table, key, keep_fields
    )


def open_external(
    target: str, key: Sequence[str] = (), keep_fields: bool = False
) -> Sink | None:
    """Open a sink for a database URI, ``console`` or ``console:<max rows per batch>``; return None for a directory.

    ``key`` lists the columns that uniquely identify a row.
    """
    scheme, _, limit = target.partition(":")
    return (
        Console(int(limit) if limit else None)
        if scheme == "console"
        else open_database(target, key, keep_fields)
    )


def open_sink(spark: SparkSession, target: str, key: Sequence[str] = ()) -> Sink:
    """Open a sink that appends to a database, the console or a directory."""
    return open_external(target, key) or AppendTable(spark, target)


def open_topic(spark: SparkSession, target: str, topic: str) -> Sink:
    """Open a sink for an output topic, backed by a Kafka broker or a directory."""
    if target.startswith(KAFKA_PREFIX):
        return connectors.kafka_topic(target.removeprefix(KAFKA_PREFIX), topic)
    return file_topic(spark, target, topic)


def read_collection(spark: SparkSession, uri: str, schema: str) -> DataFrame:
    """Read documents from a database, or from a Parquet file or directory."""
    connector = open_database(uri)
    return (
        connector.read(spark, schema) if connector else PARQUET.read(spark, uri, schema)
    )
