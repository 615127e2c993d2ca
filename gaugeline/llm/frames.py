"""Helpers for running Arrow batch functions on executors and materializing intermediate results."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeline import settings, storage
from gaugeline.session import session_settings

Columns = Mapping[str, ArrayLike]
Store = Callable[[DataFrame], DataFrame]

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Shuffle files are not reused once the result is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_prepared_contexts = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Make the library importable on executors and cap Arrow batches at 4 MB unless a size is already configured.

    The batch functions need tens of bytes of working memory per byte of text.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, "4m")
    if spark.sparkContext not in _prepared_contexts:
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            _add_sources(archive, resources.files("gaugeline"), "gaugeline")
        path = f"{storage.create_scratch_folder(spark, 'library')}/gaugeline-{uuid.uuid4().hex}.zip"
        storage.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _prepared_contexts.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, name: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{name}/{entry.name}", entry.read_bytes())


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns``, ordered and cast to match ``schema``."""
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def valid_text(name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.col(name).cast("string"))


def text_digest() -> Column:
    """Return a 128-bit hash of the ``text`` column, or null if the text is null."""
    return F.expr("substring(unhex(sha2(string(text), 256)), 1, 16)")


def annotate(
    rows: DataFrame, func: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to Arrow batches of ``inputs`` (the text by default).

    Only the input columns are serialized to Python. No shuffle is required.
    """
    prepare_session(rows.sparkSession)
    out_schema = arrow_schema(schema)

    def run(*batch: pa.Array) -> pa.Array:
        return to_record_batch(func(*batch), out_schema).to_struct_array()

    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call in a downstream filter.
    batch_udf = F.arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()
    struct_name = temp_column_name()
    result_df = rows.withColumn(struct_name, batch_udf(*(inputs or [valid_text()])))
    return result_df.withColumns(
        {name: F.col(struct_name)[name] for name in out_schema.names}
    ).drop(struct_name)


def map_batches(
    rows: DataFrame, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to the columns of each Arrow batch. It may return any number of rows."""
    prepare_session(rows.sparkSession)
    out_schema = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield to_record_batch(func(*batch.columns), out_schema)

    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame, key: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    prepare_session(rows.sparkSession)
    out_schema = arrow_schema(schema)
    return rows.groupBy(*key).applyInArrow(
        lambda group: pa.table(to_record_batch(func(group), out_schema)), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: list[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``key``. Either side of a cogroup may be empty."""
    prepare_session(left_df.sparkSession)
    out_schema = arrow_schema(schema)
    groups = left_df.groupBy(*key).cogroup(right_df.groupBy(*key))
    return groups.applyInArrow(
        lambda left, right: pa.table(to_record_batch(func(left, right), out_schema)),
        schema,
    )


def keep(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to shared storage for the application's lifetime and clean up the shuffle files."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return storage.materialize(rows, purpose)


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames like ``keep``, to temporary tables deleted on exit."""
    with storage.temporary_folder(spark, purpose) as folder:

        def materialize(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
                rows.write.parquet(path)
            return spark.read.schema(rows.schema).parquet(path)

        yield materialize


@contextmanager
def bucketed_table(rows: DataFrame, key: str, purpose: str) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary table bucketed by ``key``, so joins on that key do not shuffle it.

    Spark reads bucketing metadata only from the catalog, so the table is registered there until the context exits.
    """
    spark = rows.sparkSession
    table_name = f"gaugeline_{uuid.uuid4().hex}"
    with storage.temporary_folder(spark, purpose) as folder:
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            writer = rows.write.bucketBy(settings.shuffle_partitions(spark), key)
            writer.saveAsTable(table_name, format="parquet", path=f"{folder}/rows")
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")
