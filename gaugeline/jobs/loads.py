"""Jobs that load files exported by plant systems."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.functions.values import literal
from gaugeline.operators.cleaning import drop_negative, flag_above, flag_range
from gaugeline.operators.columns import cast_to_schema
from gaugeline.operators.inspection import inspect_columns
from gaugeline.operators.orders import with_previous_event, normalize_events
from gaugeline.operators.profiles import summarize_columns
from gaugeline.operators.validation import (
    LINE_REJECTION_RULES,
    summarize_file_quality,
    validate_lines,
)
from gaugeline.plant import (
    MEASURES,
    PROBE_LIMIT,
    PROBE_RANGE,
    PROCESS_SENSORS,
    WATCHED_PROBE,
)
from gaugeline.sinks import Sink
from gaugeline.sinks.tables import SnapshotTable
from gaugeline.sources.files import read_csv, read_csv_as_text, read_shop_floor_export
from gaugeline.storage import materialize


def screen_process_readings(readings: DataFrame) -> DataFrame:
    """Drop rows where the monitored probe is negative (faulty), and flag the rest against its thresholds."""
    valid_df = drop_negative(readings, WATCHED_PROBE)
    return flag_above(
        flag_range(valid_df, WATCHED_PROBE, *PROBE_RANGE), WATCHED_PROBE, PROBE_LIMIT
    )


def load_process_sensors(
    spark: SparkSession, path: str, summary_sink: Sink
) -> DataFrame:
    """Read, filter and flag process sensor CSV data, and write summary statistics for each sensor.

    The schema is inferred to allow extra columns. Known columns are then cast to their expected
    types, since small values or an empty column would make the inferred types vary between runs.
    """
    typed_df = cast_to_schema(read_csv(spark, path), schemas.PROCESS_SENSORS)
    readings = materialize(screen_process_readings(typed_df), "process-readings")
    sensor_cols = [name for name in readings.columns if name.lower() in PROCESS_SENSORS]
    summary_sink.write(summarize_columns(readings, sensor_cols))
    return readings


def load_shop_floor(spark: SparkSession, path: str, target: Sink) -> None:
    """Read the shop-floor export and write its events, each linked to the previous event by quantity.

    Linking scans the events more than once and the files are not splittable, so events are materialized first.
    """
    target.write(
        with_previous_event(
            materialize(normalize_events(read_shop_floor_export(spark, path)), "events")
        )
    )


def inspect_csv_files(
    spark: SparkSession, sources: Mapping[str, str], separator: str = ","
) -> DataFrame:
    """Union the ``inspect_columns`` results for each named CSV file or directory, with its name in ``source``."""
    reports = (
        inspect_columns(read_csv_as_text(spark, path, separator)).selectExpr(
            f"{literal(name)} AS source", "*"
        )
        for name, path in sources.items()
    )
    return reduce(DataFrame.union, reports)


def validate_telemetry_files(
    lines: DataFrame, valid_table: SnapshotTable, quarantine_table: SnapshotTable
) -> DataFrame:
    """Write valid lines as typed rows, quarantine invalid lines with a reason, and return a per-file quality report.

    The report counts the written rows as well as empty lines, which are not stored.
    """
    is_empty = LINE_REJECTION_RULES["empty"]
    validated_df = validate_lines(lines.filter(f"NOT ({is_empty})"))
    valid_table.write(
        validated_df.filter("reason IS NULL").select(
            "file_name", "line_no", "datetime", "machine_id", *MEASURES
        )
    )
    quarantine_table.write(
        validated_df.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "line_text", "reason"
        )
    )
    validation_results = (
        quarantine_table.read()
        .select("file_name", "reason")
        .union(valid_table.read().selectExpr("file_name", "NULL"))
        .union(lines.filter(is_empty).selectExpr("file_name", literal("empty")))
    )
    return summarize_file_quality(validation_results)
