"""External stores accessed through their Spark connectors, which must be on the classpath.

These sinks ignore idempotency tokens. Replaying a batch is idempotent for keyed writes
and produces duplicates otherwise.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gaugeline.formats import Schema


@dataclass(frozen=True)
class Connector:
    """A Spark data source configured for a single collection, table or topic."""

    provider: str
    options: Mapping[str, str] = field(repr=False)

    def write(self, df: DataFrame, token: str | None = None) -> None:
        """Write ``df`` in append mode, leaving key conflicts to the external store."""
        df.write.format(self.provider).options(**self.options).mode("append").save()

    def read(self, spark: SparkSession, schema: Schema | None = None) -> DataFrame:
        """Read the external store as a batch DataFrame."""
        return spark.read.load(format=self.provider, schema=schema, **self.options)


def mongo_collection(
    uri: str,
    database: str,
    collection: str,
    key: Sequence[str] = (),
    keep_fields: bool = False,
) -> Connector:
    """Return a connector for a MongoDB collection, targeting MongoDB Spark Connector 10.

    With a ``key``, writes are upserts that replace the matching document or, with ``keep_fields``, set
    only the non-null fields. Bulk writes are unordered, so one rejected document does not block the rest.
    """
    options = {
        "connection.uri": uri,
        "database": database,
        "collection": collection,
        "ordered": "false",
        "ignoreNullValues": "true",
        "operationType": "insert",
    }
    if key:
        operation = "update" if keep_fields else "replace"
        options.update(
            operationType=operation, idFieldList=",".join(key), upsertDocument="true"
        )
    return Connector("mongodb", options)


def cassandra_table(host: str, keyspace: str, table: str) -> Connector:
    """Return a connector for a Cassandra table. Nulls do not overwrite existing values."""
    options = {
        "spark.cassandra.connection.host": host,
        "spark.cassandra.output.ignoreNulls": "true",
        "keyspace": keyspace,
        "table": table,
    }
    return Connector("org.apache.spark.sql.cassandra", options)


def kafka_topic(bootstrap_servers: str, topic: str) -> Connector:
    """Return a connector for a Kafka topic, for rows with ``key`` and ``value`` columns."""
    return Connector(
        "kafka", {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    )
