"""Date-partitioned archive sink."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline import storage
from gaugeline.formats import PARQUET, FileFormat, Schema
from gaugeline.operators.skew import null_safe_semi_join, null_safe_anti_join
from gaugeline.sinks.tables import SnapshotTable


class DailyArchive(SnapshotTable):
    """A table partitioned by its ``date`` column, with a separate partition for null dates.

    Filters on ``date`` use partition pruning. With ``hourly``, each date is subpartitioned by ``hour``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        file_format: FileFormat = PARQUET,
        hourly: bool = False,
    ):
        super().__init__(
            spark, path, schema, file_format, ["date", "hour"] if hourly else ["date"]
        )

    def add_missing(self, df: DataFrame) -> None:
        """Deduplicate ``df`` and append the rows not yet in the archive, using null-safe equality.

        Only the partitions present in ``df`` are read, and only those with new rows are written to.
        Rows are checked against the archive itself, so an interrupted merge is safe to rerun.
        """
        if not self._is_written():
            self.write(df.distinct())
            return
        with storage.cached(df):
            existing = self.read_partitions_of(df)
            incoming = df.distinct()
            # A direct anti join could only broadcast the archive side. Running a semi join first lets Spark
            # broadcast the incoming rows when they are small enough, which avoids shuffling the archive.
            self._commit(
                null_safe_anti_join(
                    incoming, null_safe_semi_join(existing, incoming)
                ).to(existing.schema),
                token=None,
            )

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Rebalance to avoid many small files per date and to split large dates across tasks.
        return df.hint("rebalance", *self.partitions)
