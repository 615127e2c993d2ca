"""Read the plant's recorded tables and build small tables from literal rows."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gaugeline import schemas, storage
from gaugeline.formats import Schema

_ROW_GROUP_BYTES = 128 * 1024 * 1024
_MIN_BYTES_PER_TASK = 160 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read one of ``schemas.TABLES``. Set ``spread`` to repartition it before expensive per-row work."""
    path = table_path(data_dir, name)
    df = spark.read.schema(schemas.TABLES[name]).parquet(path)
    return repartition_single_file(df, path) if spread else df


def repartition_single_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition a single medium-sized Parquet file across cores; leave directories and large files unchanged.

    Such a file is usually a single row group, so one task would decode or format all of it.
    """
    spark = df.sparkSession
    size_bytes = (
        storage.size_in_bytes(spark, path) if storage.is_file(spark, path) else 0
    )
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= _ROW_GROUP_BYTES
        else df
    )


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple | dict], schema: Schema
) -> DataFrame:
    """Build a DataFrame from flat or nested rows. The data is embedded in the query plan, so Spark knows its size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = pa.array(rows, type=to_arrow_type(struct_type))
    return spark.createDataFrame(pa.Table.from_struct_array(records), struct_type)
