"""Replay recorded tables as they originally arrived: as files, or as incremental deliveries.

This lets a batch or streaming job reprocess history through the same code path as live data.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from gaugeline import storage
from gaugeline.formats import FileFormat
from gaugeline.functions.values import literal, quoted


def write_scratch_files(df: DataFrame, file_format: FileFormat) -> str:
    """Write ``df`` to a new directory in shared scratch space and return its path."""
    output_dir = f"{storage.create_scratch_folder(df.sparkSession, 'replay')}/files"
    file_format.writer(df).save(output_dir)
    return output_dir


def write_scratch_text_files(df: DataFrame, column: str) -> str:
    """Write a string column as lines of text using ``write_scratch_files``.

    Readers strip a leading byte order mark (BOM), so each file is prefixed with an extra one.
    This preserves a BOM that is part of the first line's data.
    """
    bom = literal("\N{BYTE ORDER MARK}")
    lines = df.selectExpr(
        f"if(monotonically_increasing_id() % {1 << 33} = 0, {bom}, '') || {quoted(column)}"
    )
    return write_scratch_files(lines, FileFormat("text", {"maxRecordsPerFile": "0"}))


class DeliveryReplayer:
    """Replays recorded rows into the ``inbox`` directory one delivery at a time.

    ``partition_col`` identifies each row's delivery, and its values must sort lexicographically in
    arrival order. Each iteration moves the next ``<partition_col>=<value>`` directory, which may
    contain any number of files, into the inbox and yields its partition value.
    """

    def __init__(self, df: DataFrame, partition_col: str, file_format: FileFormat):
        self._spark = df.sparkSession
        self._by = partition_col
        scratch_dir = storage.create_scratch_folder(self._spark, "deliveries")
        self._waiting = f"{scratch_dir}/waiting"
        self.inbox = f"{scratch_dir}/inbox"
        file_format.writer(df).partitionBy(partition_col).save(self._waiting)
        self.total_bytes = storage.size_in_bytes(self._spark, self._waiting)
        storage.make_folder(self._spark, self.inbox)

    def __iter__(self) -> Iterator[str]:
        for path in storage.find(self._spark, self._waiting, f"{self._by}=*"):
            partition_value = path.rpartition("=")[2]
            storage.move(
                self._spark, path, f"{self.inbox}/{self._by}={partition_value}"
            )
            yield partition_value
