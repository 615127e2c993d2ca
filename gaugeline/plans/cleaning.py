"""Queries for column selection and row-level filtering, flagging and cleaning of readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import cleaning, columns
from gaugeline.plant import VOLT_HIGH, VOLT_ON, VOLT_RANGE
from gaugeline.sources.tables import read_table

VOLTAGE_COLUMNS = ("datetime", "machine_id", "volt")


def select_by_name_pattern(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("machine_id", "pressure"),
    pattern: str = "^v.*",
) -> DataFrame:
    """Select the telemetry columns in ``names`` plus any that match the regex ``pattern``."""
    return columns.select_columns(
        read_table(spark, data_dir, "telemetry"), names, pattern
    )


def select_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the staff ``name`` struct along with its ``firstname`` and ``lastname`` fields."""
    return columns.select_nested(
        read_table(spark, data_dir, "staff"),
        ["name", "name.firstname", "name.lastname"],
    )


def expand_name_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the staff ``name`` struct into one column per field."""
    return columns.expand_struct(read_table(spark, data_dir, "staff"), "name")


def high_voltage_readings(
    spark: SparkSession,
    data_dir: str,
    condition: str = f"volt > {VOLT_HIGH}",
    names: Sequence[str] = VOLTAGE_COLUMNS,
) -> DataFrame:
    """Filter readings by a SQL condition, which defaults to high voltage."""
    return columns.filter_rows(
        read_table(spark, data_dir, "telemetry"), condition, names
    )


def voltage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add voltage range and voltage threshold flags to every reading."""
    readings = read_table(spark, data_dir, "telemetry").select(*VOLTAGE_COLUMNS)
    return cleaning.flag_above(
        cleaning.flag_range(readings, "volt", *VOLT_RANGE), "volt", VOLT_ON
    )


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop telemetry rows with a missing value in any column."""
    return cleaning.drop_missing(read_table(spark, data_dir, "telemetry"))


def fill_missing_measures(
    spark: SparkSession, data_dir: str, default: float = 50
) -> DataFrame:
    """Fill missing telemetry measures with ``default``."""
    return cleaning.fill_missing(read_table(spark, data_dir, "telemetry"), default)


def replace_measure_values(
    spark: SparkSession, data_dir: str, old: float = 10, new: float = 20
) -> DataFrame:
    """Replace ``old`` with ``new`` in every telemetry measure column."""
    return cleaning.replace_value(read_table(spark, data_dir, "telemetry"), old, new)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate telemetry rows."""
    return cleaning.drop_duplicates(read_table(spark, data_dir, "telemetry"))


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (machine, time) keys with conflicting readings, which deduplication does not remove."""
    return cleaning.find_conflicting_readings(read_table(spark, data_dir, "telemetry"))
