"""File formats with read and write options that let data round-trip unchanged."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from gaugeline.functions.payloads import EXACT_TIMES

Schema = str | StructType

# Escape embedded quotes by doubling them. Without the second option, the reader drops NUL from quoted fields.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Multiline CSV files are not splittable, so each file is read by a single task.
_ROWS_PER_CSV_FILE = 1_000_000


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with its write and read options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def pattern(self) -> str:
        """Glob pattern matching data file names in this format."""
        return f"[^_.]*.{'txt' if self.name == 'text' else self.name}*"

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a configured writer for ``df``. The default save mode fails if the path exists."""
        return df.write.format(self.name).options(**self.write_options)

    def read(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        schema: Schema | None = None,
        **options: str,
    ) -> DataFrame:
        """Read files or directories, inferring the schema if none is given."""
        return spark.read.load(paths, self.name, schema, **self.read_options, **options)


def csv_format(header: bool, separator: str = ",") -> FileFormat:
    """Return an RFC 4180 CSV format. All values round-trip except empty strings, which become null."""
    # Set lineSep explicitly: auto-detection uses the first line ending it finds, even inside a field.
    common_options = {
        **EXACT_TIMES,
        **CSV_QUOTING,
        "header": str(header),
        "sep": separator,
        "lineSep": "\n",
    }
    return FileFormat(
        "csv",
        write_options={
            **common_options,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "emptyValue": "",
            # Force quoting when a line starts with U+FEFF, so readers do not treat it as a byte order mark.
            "comment": "\N{BYTE ORDER MARK}",
            "maxRecordsPerFile": str(_ROWS_PER_CSV_FILE),
        },
        read_options={**common_options, "multiLine": "true"},
    )


PARQUET = FileFormat("parquet")
TEXT = FileFormat("text")
JSON_LINES = FileFormat(
    "json", {**EXACT_TIMES, "ignoreNullFields": "true"}, EXACT_TIMES
)
