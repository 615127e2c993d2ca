"""Skew-tolerant window aggregates over the preceding rows of each key.

A window partitioned by key sorts all rows of a key in one task. That works for regular keys,
so they use a plain window. Hot keys are instead range-partitioned into consecutive slices.
Each slice is windowed separately, then combined with the aggregate of all preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline import settings
from gaugeline.functions.aggregates import last_non_null
from gaugeline.functions.values import Sql, all_of, named_columns, quoted
from gaugeline.operators.columns import with_columns
from gaugeline.operators.ordering import sort_into_range_partitions
from gaugeline.operators.skew import (
    find_hot_keys,
    null_safe_semi_join,
    null_safe_anti_join,
)
from gaugeline.storage import materialize


@dataclass(frozen=True)
class _AssociativeAggregate:
    """SQL builders for an associative aggregate: over a window, over a slice, and to merge two partial results."""

    running: Callable[[Sql], Sql]
    total: Callable[[Sql], Sql]
    combine: Callable[[Sql, Sql], Sql]


_SUM = _AssociativeAggregate(
    "sum({})".format, "sum({})".format, "coalesce({0} + {1}, {0}, {1})".format
)
_MAX = _AssociativeAggregate(
    "max({})".format, "max({})".format, "greatest({}, {})".format
)
_LAST = _AssociativeAggregate(
    "last({}, true)".format,
    lambda expr: last_non_null(expr, "_row"),
    "coalesce({1}, {0})".format,
)


def _aggregate_preceding_rows(
    df: DataFrame,
    partition_by: Sequence[Sql],
    order_by: Sequence[Sql],
    agg: _AssociativeAggregate,
    exprs: Mapping[str, Sql],
) -> DataFrame:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window = f"OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)} {frame})"
    return with_columns(
        df, **{name: f"{agg.running(expr)} {window}" for name, expr in exprs.items()}
    )


@dataclass(frozen=True)
class OrderedWindow:
    """A window partitioned by key and sorted ascending, nulls first. Null is treated as a regular key.

    The methods add one column per keyword argument, computed over the preceding rows. That frame
    is empty for a key's first row. ``rows()`` returns the result.
    """

    _key: tuple[Sql, ...]
    _order: tuple[Sql, ...]
    _whole: DataFrame
    _sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        sized_by: DataFrame | None = None,
    ) -> Self:
        """Create a window over ``df``, detecting hot keys and splitting them into slices.

        ``sized_by`` is a DataFrame with the same keys that is cheaper to count than ``df``. The
        slices are materialized to shared storage, so their boundaries survive executor loss.
        """
        key_columns = tuple(map(quoted, key))
        order_columns = tuple(map(quoted, order))
        hot_keys = find_hot_keys(df if sized_by is None else sized_by, key)
        if hot_keys is None:
            return cls(key_columns, order_columns, df, None)
        range_partitioned = sort_into_range_partitions(
            null_safe_semi_join(df, hot_keys), key_columns + order_columns
        )
        sliced = with_columns(
            range_partitioned,
            _slice="spark_partition_id()",
            _row="monotonically_increasing_id()",
        )
        # Partition by ID to get one slice per task; hash partitioning could cause collisions.
        repartitioned = materialize(sliced, "slices").repartitionById(
            settings.shuffle_partitions(df.sparkSession), "_slice"
        )
        return cls(
            key_columns, order_columns, null_safe_anti_join(df, hot_keys), repartitioned
        )

    def previous(self, name: str, *columns: str) -> Self:
        """Add a struct holding the given columns of the previous row."""
        return self.last_before(**{name: f"struct({', '.join(map(quoted, columns))})"})

    def last_before(self, /, **exprs: Sql) -> Self:
        """Add the last non-null value over the preceding rows."""
        return self._fold(_LAST, exprs)

    def sum_before(self, /, **exprs: Sql) -> Self:
        """Add the sum over the preceding rows."""
        return self._fold(_SUM, exprs)

    def max_before(self, /, **exprs: Sql) -> Self:
        """Add the maximum over the preceding rows."""
        return self._fold(_MAX, exprs)

    def run_start(self, time: Sql, /, **conditions: Sql) -> Self:
        """Add the ``time`` of the first row of a run. A row starts a new run unless the condition holds."""
        start_markers = {
            name: f"if({condition}, NULL, {time})"
            for name, condition in conditions.items()
        }
        start_exprs = {
            name: f"coalesce({marker}, {quoted(name)})"
            for name, marker in start_markers.items()
        }
        marked = self.last_before(**start_markers)
        sliced = (
            None
            if marked._sliced is None
            else with_columns(marked._sliced, **start_exprs)
        )
        return replace(
            marked, _whole=with_columns(marked._whole, **start_exprs), _sliced=sliced
        )

    def rows(self) -> DataFrame:
        """Return all rows with the added columns."""
        if self._sliced is None:
            return self._whole
        return self._whole.unionByName(self._sliced.drop("_slice", "_row"))

    def _fold(self, agg: _AssociativeAggregate, exprs: Mapping[str, Sql]) -> Self:
        unsliced = _aggregate_preceding_rows(
            self._whole, self._key, self._order, agg, exprs
        )
        sliced = None if self._sliced is None else self._fold_slices(agg, exprs)
        return replace(self, _whole=unsliced, _sliced=sliced)

    def _fold_slices(
        self, agg: _AssociativeAggregate, exprs: Mapping[str, Sql]
    ) -> DataFrame:
        slice_key = (*self._key, "_slice")
        within_slice = _aggregate_preceding_rows(
            self._sliced, slice_key, ["_row"], agg, exprs
        )
        # One row per slice, plus one for each hot key that begins inside a slice: safe to broadcast.
        slice_totals = self._sliced.groupBy(*slice_key).agg(
            *named_columns(**{name: agg.total(exprs[name]) for name in exprs})
        )
        prefix_totals = _aggregate_preceding_rows(
            slice_totals,
            self._key,
            ["_slice"],
            agg,
            {name: quoted(name) for name in exprs},
        )
        # Materialize to truncate the lineage; otherwise every later aggregate would duplicate the upstream plan.
        prefix_totals = materialize(prefix_totals, "carried")
        join_condition = F.expr(
            all_of(f"inside.{column} <=> carried.{column}" for column in slice_key)
        )
        return (
            within_slice.alias("inside")
            .join(F.broadcast(prefix_totals).alias("carried"), join_condition)
            .selectExpr(
                *(f"inside.{name}" for name in map(quoted, self._sliced.columns)),
                *(
                    f"{agg.combine(f'carried.{name}', f'inside.{name}')} AS {name}"
                    for name in map(quoted, exprs)
                ),
            )
        )
