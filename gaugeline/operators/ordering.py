"""Global sorting and row numbering without a single-partition bottleneck."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline import settings
from gaugeline.functions.values import quoted
from gaugeline.sources.tables import create_literal_table
from gaugeline.storage import materialize

# Spark pads part file numbers to five digits; a sixth digit would break their lexicographic order.
MAX_SORTED_FILES = 100_000


def sort_into_range_partitions(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition rows into partitions of roughly equal size and sort within each.

    Unlike ``orderBy``, this uses the input partition ID as a tiebreaker, so rows with equal sort
    keys can span adjacent partitions and a skewed key does not end up in a single task.
    Once written, the output is globally sorted when read in file name order.
    """
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    if settings.shuffle_partitions(df.sparkSession) > MAX_SORTED_FILES:
        partitioned_df = salted_df.repartitionByRange(
            MAX_SORTED_FILES, *order_by, "_origin"
        )
    else:
        partitioned_df = salted_df.repartitionByRange(*order_by, "_origin")
    return partitioned_df.drop("_origin").sortWithinPartitions(*order_by)


def add_row_numbers_in_file_order(
    parquet_df: DataFrame, output_column: str = "position"
) -> DataFrame:
    """Add consecutive 1-based row numbers to the Parquet output of ``sort_into_range_partitions``.

    A row's number is its index within its file plus the row counts of all preceding files. Only these
    counts, at most ``MAX_SORTED_FILES``, are collected to the driver; the rows are not shuffled.
    """
    indexed_df = parquet_df.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _index"
    )
    row_counts = dict(sorted(indexed_df.groupBy("_file").count().collect()))
    file_offsets = list(zip(row_counts, accumulate(row_counts.values(), initial=1)))
    offsets_df = F.broadcast(
        create_literal_table(
            parquet_df.sparkSession, file_offsets, "_file string, _start bigint"
        )
    )
    return indexed_df.join(offsets_df, "_file").selectExpr(
        f"_start + _index AS {quoted(output_column)}", *map(quoted, parquet_df.columns)
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str = "position"
) -> DataFrame:
    """Prepend a column with each row's 1-based position in the given sort order."""
    return add_row_numbers_in_file_order(
        materialize(sort_into_range_partitions(df, order_by), "sorted"), output_column
    )


def latest_first_order(time_column: str, *tiebreakers: str) -> list[Column]:
    """Return the report sort order: time descending with nulls last, then ``tiebreakers`` ascending."""
    return [F.desc_nulls_last(time_column), *map(F.asc, tiebreakers)]
