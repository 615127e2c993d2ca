"""Data cleaning: filter, fill, recode, deduplicate and flag readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeline.functions.aggregates import varies
from gaugeline.functions.times import parse_datetime, utc_date
from gaugeline.functions.values import (
    all_of,
    has_text,
    is_finite,
    literal,
    named_columns,
    number,
    only_if,
    all_not_null,
    quoted,
)
from gaugeline.operators.columns import (
    with_columns,
    with_columns_evaluated_once,
    filter_rows,
)
from gaugeline.plant import MEASURES, VOLT_HIGH


def drop_negative(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is negative; nulls are kept."""
    return filter_rows(df, f"{quoted(column)} IS NULL OR {quoted(column)} >= 0")


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop rows that have a null or NaN in any column."""
    return df.na.drop()


def fill_missing(
    df: DataFrame, value: float, columns: Sequence[str] | None = None
) -> DataFrame:
    """Fill null and NaN with ``value`` in the given columns (default: all numeric columns)."""
    return df.na.fill(
        value, None if columns is None else [quoted(name) for name in columns]
    )


def replace_value(df: DataFrame, old_value: float, new_value: float) -> DataFrame:
    """Replace ``old_value`` with ``new_value`` in every numeric column."""
    return df.na.replace(old_value, new_value)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, with map-side deduplication before the shuffle."""
    return df.distinct()


def flag_range(
    df: DataFrame,
    column: str,
    lower_bound: float,
    upper_bound: float,
    output_column: str = "in_range",
) -> DataFrame:
    """Add a boolean flag for whether ``column`` is within the inclusive bounds; null for null input."""
    return df.withColumn(
        output_column, df[quoted(column)].between(lower_bound, upper_bound)
    )


def flag_above(
    df: DataFrame, column: str, threshold: float, output_column: str = "above_limit"
) -> DataFrame:
    """Add a flag that is 1 where ``column`` exceeds the threshold and 0 otherwise, including for nulls."""
    return with_columns(
        df, **{output_column: f"if({quoted(column)} > {number(threshold)}, 1, 0)"}
    )


def with_event_time(telemetry: DataFrame) -> DataFrame:
    """Add ``event_time`` and its ``date`` to telemetry; both are null unless ``datetime`` is valid."""
    parsed_df = with_columns_evaluated_once(
        telemetry, event_time=parse_datetime("datetime")
    )
    return with_columns(parsed_df, date=utc_date("event_time"))


def filter_valid_timestamps(telemetry: DataFrame) -> DataFrame:
    """Keep telemetry rows with a valid ``datetime`` and add ``event_time`` and ``date``."""
    return with_event_time(telemetry).filter(all_not_null("event_time"))


def clean_telemetry(
    telemetry: DataFrame, high_volt_threshold: float = VOLT_HIGH
) -> DataFrame:
    """Keep distinct readings with a timestamp, a machine ID and finite, non-negative measures; flag high voltage."""
    is_valid = all_of(
        [
            has_text("machine_id"),
            is_finite(*MEASURES),
            *(f"{name} >= 0" for name in MEASURES),
        ]
    )
    readings = filter_valid_timestamps(telemetry.filter(is_valid)).select(
        "date", "event_time", "machine_id", *MEASURES
    )
    return flag_above(
        drop_duplicates(readings), "volt", high_volt_threshold, "high_volt"
    )


def deduplicate_documents(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Deduplicate documents on their non-key columns, keeping the minimum key and a count in ``copies``."""
    content_columns = [quoted(name) for name in documents.columns if name != key]
    deduplicated_df = documents.groupBy(content_columns).agg(
        *named_columns(**{key: f"min({quoted(key)})"}, copies="count(*)")
    )
    return deduplicated_df.select(quoted(key), *content_columns, "copies")


def find_conflicting_readings(
    telemetry: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return each machine and event time that has conflicting readings, listing the measures that differ."""
    readings = filter_valid_timestamps(telemetry.filter(all_not_null("machine_id")))
    versions = readings.groupBy("machine_id", "event_time", *measures).agg(
        *named_columns(copies="count(*)")
    )
    conflict_exprs = [
        only_if(f"{varies(name)} OR count({name}) NOT IN (0, count(*))", literal(name))
        for name in measures
    ]
    version_stats = versions.groupBy("machine_id", "event_time").agg(
        *named_columns(
            readings="sum(copies)",
            versions="count(*)",
            measures=f"concat_ws(',', {', '.join(conflict_exprs)})",
        )
    )
    return version_stats.filter("versions > 1")
