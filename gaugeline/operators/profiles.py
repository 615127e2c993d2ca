"""Statistics per machine and per column. Each is one aggregation that combines on the map side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeline.functions.aggregates import sample_stddev
from gaugeline.functions.values import (
    finite_or_null,
    literal,
    named_columns,
    only_if,
    all_not_null,
    quoted,
)
from gaugeline.operators.columns import with_columns, stack_rows
from gaugeline.operators.skew import LookupTable
from gaugeline.plant import MEASURES
from gaugeline.storage import materialize


def nullify_non_finite_measures(
    telemetry: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Drop rows with a null ``machine_id`` and replace NaN and infinite measures with null."""
    return with_columns(
        telemetry.filter(all_not_null("machine_id")),
        **{name: finite_or_null(name) for name in measures},
    )


def compute_counts_and_means(
    df: DataFrame, key: str, measures: Sequence[str] = ()
) -> DataFrame:
    """Return the row count (``readings``) and the mean of each given measure per key."""
    mean_exprs = {f"avg_{name}": f"avg({quoted(name)})" for name in measures}
    return df.groupBy(quoted(key)).agg(
        *named_columns(readings="count(*)", **mean_exprs)
    )


def run_sql_query(df: DataFrame, view_name: str, query: str) -> DataFrame:
    """Register a batch or streaming DataFrame as a temporary view and run a SQL query against it."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.sql(query)


def summarize_columns(
    df: DataFrame, columns: Sequence[str], label_column: str = "sensor"
) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min and max as numbers rather than strings."""
    agg_funcs = {
        "readings": "count",
        "mean": "avg",
        "stddev": "stddev_samp",
        "min_value": "min",
        "max_value": "max",
    }
    wide_stats = df.agg(
        *named_columns(
            **{
                f"{func} {name}": f"{func}(double({quoted(name)}))"
                for name in columns
                for func in agg_funcs.values()
            }
        )
    )
    stack_exprs = {
        name: {alias: quoted(f"{func} {name}") for alias, func in agg_funcs.items()}
        for name in columns
    }
    return stack_rows(wide_stats, [], label_column, stack_exprs)


def count_rows(df: DataFrame) -> DataFrame:
    """Count total and distinct rows in a single scan; nulls compare equal."""
    row_counts = df.groupBy(*map(quoted, df.columns)).agg(
        *named_columns(_copies="count(*)")
    )
    return row_counts.agg(
        *named_columns(total_rows="coalesce(sum(_copies), 0)", distinct_rows="count(*)")
    )


def find_outliers(
    telemetry: DataFrame, z_threshold: float = 3, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return readings more than ``z_threshold`` standard deviations from their machine's mean."""
    readings = nullify_non_finite_measures(telemetry, measures)
    machine_stats = readings.groupBy("machine_id").agg(
        *named_columns(**{f"mean_{name}": f"avg({name})" for name in measures}),
        *named_columns(**{f"stddev_{name}": sample_stddev(name) for name in measures}),
    )
    joined = LookupTable(materialize(machine_stats, "norms"), "machine_id").join_to(
        readings
    )
    stack_exprs = {
        name: {
            "value": name,
            "z_score": f"try_divide({name} - mean_{name}, stddev_{name})",
        }
        for name in measures
    }
    scored = stack_rows(joined, ["machine_id", "datetime"], "measure", stack_exprs)
    return scored.filter(f"abs(z_score) > {z_threshold} AND NOT isnan(z_score)")


def compute_observed_ranges(
    telemetry: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return the minimum and maximum finite value of each measure per machine."""
    range_exprs = {
        f"{func}_{name}": f"{func}({name})"
        for name in measures
        for func in ("min", "max")
    }
    return (
        nullify_non_finite_measures(telemetry, measures)
        .groupBy("machine_id")
        .agg(*named_columns(**range_exprs))
    )


def find_out_of_range_readings(
    readings: DataFrame,
    ranges: LookupTable,
    keep: Sequence[str],
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Return one row per reading and finite measure outside its machine's range from ``compute_observed_ranges``."""
    stack_exprs = {
        name: {
            "value": finite_or_null(name),
            "min_value": f"min_{name}",
            "max_value": f"max_{name}",
        }
        for name in measures
    }
    unpivoted = stack_rows(ranges.join_to(readings), keep, "measure", stack_exprs)
    return unpivoted.filter("value < min_value OR value > max_value")


def summarize_document_schemas(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Group stored readings by their set of non-null fields, and return counts and the time range of each group."""
    fields = [name for name in documents.columns if name != key]
    present_fields = ", ".join(
        only_if(all_not_null(quoted(name)), literal(name)) for name in fields
    )
    return documents.groupBy(
        named_columns(shape=f"concat_ws(',', {present_fields})")
    ).agg(
        *named_columns(
            documents="count(*)",
            machines="count(DISTINCT machine)",
            first_time="min(event_time)",
            last_time="max(event_time)",
        )
    )
