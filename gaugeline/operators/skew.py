"""Hot key detection and skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gaugeline import settings
from gaugeline.functions.values import all_of, named_columns, only_if, quoted
from gaugeline.operators.columns import with_columns
from gaugeline.sources.tables import create_literal_table


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame | None:
    """Return keys with more rows than both ``HOT_KEY_ROWS`` and an average shuffle partition, or None if none exist.

    By definition there are fewer hot keys than shuffle partitions, regardless of input size,
    so the result has a broadcast hint. Costs one count over the key columns.
    """
    spark = df.sparkSession
    num_partitions = settings.shuffle_partitions(spark)
    key_counts = df.groupBy(*map(quoted, key)).agg(*named_columns(_size="count(*)"))
    is_large = f"_size > {settings.threshold(spark, settings.HOT_KEY_ROWS)}"
    flagged = with_columns(
        key_counts, _large=only_if(is_large, f"struct({', '.join(map(quoted, key))})")
    )
    # Besides the large keys, the rollup yields two null-key rows: the small-key subtotal and the grand total.
    ranked = (
        flagged.rollup("_large")
        .agg(*named_columns(_size="sum(_size)"))
        .orderBy(F.desc("_size"))
    )
    top_counts = ranked.limit(num_partitions + 2).selectExpr(
        "_size", "_large IS NOT NULL AS _is_key", "_large.*"
    )
    top_rows = top_counts.toArrow().to_pylist()
    hot_keys = [
        row
        for row in top_rows
        if row["_is_key"] and row["_size"] * num_partitions > top_rows[0]["_size"]
    ]
    return (
        F.broadcast(
            create_literal_table(
                spark, hot_keys, top_counts.drop("_size", "_is_key").schema
            )
        )
        if hot_keys
        else None
    )


def null_safe_semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows of ``left`` that have a null-safe match in ``right``, joining on all columns of ``right``."""
    return left.alias("ours").join(
        right.alias("theirs"), _null_safe_join_condition(right.columns), "left_semi"
    )


def null_safe_anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return rows of ``left`` with no match in ``right``: the complement of ``null_safe_semi_join``."""
    return left.alias("ours").join(
        right.alias("theirs"), _null_safe_join_condition(right.columns), "left_anti"
    )


def _null_safe_join_condition(columns: Sequence[str]) -> Column:
    return F.expr(
        all_of(f"ours.{name} <=> theirs.{name}" for name in map(quoted, columns))
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    # A row takes one 8-byte word per column plus two of overhead. Non-numeric values follow as variable-length data.
    non_numeric = [
        quoted(field.name)
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    size_exprs = [
        str(8 * (len(df.columns) + 2)),
        *(f"coalesce(octet_length(string({name})), 0)" for name in non_numeric),
    ]
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


class LookupTable:
    """A materialized table with one row per key, for joining to a much larger, skewed DataFrame.

    Its size is estimated once. A small table is broadcast. For a large table, only the rows for
    hot keys are broadcast, and the remaining keys use a shuffle join.
    """

    def __init__(self, lookup_df: DataFrame, key: str):
        self._facts = lookup_df
        self._key = key
        size_bytes = _estimate_size_bytes(lookup_df)
        self.is_empty = size_bytes == 0
        self._small = size_bytes <= settings.threshold(
            lookup_df.sparkSession, settings.BROADCAST_BYTES
        )

    def join_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup columns onto ``df`` by key; ``how`` is ``inner`` or ``left``."""
        if self._small:
            return df.join(F.broadcast(self._facts), self._key, how)
        hot_keys = find_hot_keys(df, [self._key])
        if hot_keys is None:
            return df.join(self._facts, self._key, how)
        hot_joined = null_safe_semi_join(df, hot_keys).join(
            F.broadcast(null_safe_semi_join(self._facts, hot_keys)), self._key, how
        )
        return (
            null_safe_anti_join(df, hot_keys)
            .join(self._facts, self._key, how)
            .unionByName(hot_joined)
        )
