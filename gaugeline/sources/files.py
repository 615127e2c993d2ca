"""Batch readers for files exported by other systems. Paths may be local or on a distributed file system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeline import schemas
from gaugeline.formats import CSV_QUOTING, JSON_LINES
from gaugeline.operators.decoding import decode_telemetry_lines
from gaugeline.operators.sequences import OrderedWindow


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    separator: str = ",",
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files with a header. Timestamps without a time zone are parsed as UTC.

    Without a schema, types are inferred from the full input, which requires an extra scan.
    With a schema, a mismatched header fails the job. Enable ``line_breaks`` only if quoted
    fields contain newlines, because multiline files cannot be split across tasks.
    """
    return spark.read.options(**CSV_QUOTING, timeZone="UTC").csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        header=True,
        sep=separator,
        multiLine=line_breaks,
    )


def read_csv_as_text(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read CSV files with all columns as strings and empty fields as null. All files must have the same header."""
    return spark.read.options(**CSV_QUOTING).csv(
        path, enforceSchema=False, header=True, sep=separator, multiLine=True
    )


def read_shop_floor_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the document store's CSV event export and rename its columns to match ``schemas.SHOP_FLOOR``."""
    export = read_csv(spark, path, schemas.SHOP_FLOOR_EXPORT, line_breaks=True)
    return export.toDF(*StructType.fromDDL(schemas.SHOP_FLOOR).names)


def read_telemetry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the gateways' headerless CSV files as ``schemas.TELEMETRY``. Malformed fields become null."""
    lines = spark.read.text(path).withColumnRenamed("value", "line_text")
    return decode_telemetry_lines(lines).select(
        StructType.fromDDL(schemas.TELEMETRY).names
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``schemas.TELEMETRY_LINES``, adding the file name, line number and landing time.

    Large files are read and numbered in parallel across tasks.
    """
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_modification_time AS landed_at",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    indexed_lines = (
        OrderedWindow.of(lines, ["file_name"], ["block", "place"])
        .sum_before(earlier="1")
        .rows()
    )
    return indexed_lines.selectExpr(
        "file_name", "coalesce(earlier, 0) + 1 AS line_no", "landed_at", "line_text"
    )


def read_documents(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read JSON documents with varying fields into one DataFrame. Missing fields become null.

    Fields in ``schema_ddl`` come first and keep their declared types. Schema inference scans
    every document for additional fields, so even rare ones are included.
    """
    declared_schema = StructType.fromDDL(schema_ddl)
    inferred_schema = JSON_LINES.read(spark, path).schema
    extra_fields = [
        field for field in inferred_schema if field.name not in declared_schema.names
    ]
    return JSON_LINES.read(spark, path, StructType([*declared_schema, *extra_fields]))
