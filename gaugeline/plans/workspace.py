"""Output and checkpoint storage for a single run of a named query."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from gaugeline import settings
from gaugeline.formats import PARQUET, FileFormat, Schema
from gaugeline.sinks.tables import AppendTable, SnapshotTable
from gaugeline.storage import create_scratch_folder
from gaugeline.streaming.runner import WRITE_INTERVAL, Run

logger = logging.getLogger(__name__)


class Workspace:
    """A new directory on shared storage for a query's tables and a single streaming checkpoint.

    It lasts for the lifetime of the application, unless ``settings.OUTPUT_DIR`` sets a persistent location.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        output_dir = spark.conf.get(settings.OUTPUT_DIR, None)
        self._folder = (
            f"{output_dir}/{uuid.uuid4().hex}"
            if output_dir
            else create_scratch_folder(spark, "query")
        )
        logger.info("storing in %s", self._folder)
        self.run = Run(self.path("progress"))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self._folder}/{name}"

    def table(self, name: str, file_format: FileFormat = PARQUET) -> SnapshotTable:
        """Return a table that is overwritten on each write."""
        return SnapshotTable(self._spark, self.path(name), file_format=file_format)

    def collection(self, name: str, schema: Schema | None = None) -> AppendTable:
        """Return a table that is appended to on each write."""
        return AppendTable(self._spark, self.path(name), schema)

    def stored(self, df: DataFrame, file_format: FileFormat = PARQUET) -> DataFrame:
        """Write ``df`` to the result table and read it back."""
        table = self.table("result", file_format)
        table.write(df)
        return table.read()

    def appended(
        self, stream: DataFrame, timeout_seconds: int | None = None
    ) -> DataFrame:
        """Append a stream to the result table and read it back.

        Runs for ``timeout_seconds`` if set, otherwise until all available data is processed.
        """
        table = self.collection("result", stream.schema)
        query = Run(
            self.run.checkpoint, WRITE_INTERVAL if timeout_seconds else None
        ).into(stream, table)
        try:
            query.awaitTermination(timeout_seconds)
        finally:
            query.stop()
        return table.read()

    def report(self, title: str, metrics: DataFrame) -> None:
        """Write a single row of metrics to the report table and log it."""
        table = self.table("report")
        table.write(metrics)
        logger.info("%s: %s", title, table.read().first().asDict())
