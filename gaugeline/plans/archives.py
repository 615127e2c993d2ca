"""Queries that validate, archive and export telemetry, then read back the output."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.formats import csv_format
from gaugeline.jobs import archiving, loads
from gaugeline.operators.cleaning import clean_telemetry, filter_valid_timestamps
from gaugeline.operators.ordering import (
    add_row_numbers_in_file_order,
    sort_into_range_partitions,
)
from gaugeline.plans.workspace import Workspace
from gaugeline.plant import MEASURES
from gaugeline.sinks.archive import DailyArchive
from gaugeline.sources.files import read_telemetry_csv
from gaugeline.sources.replay import write_scratch_text_files
from gaugeline.sources.tables import read_table


def telemetry_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incoming files, quarantine invalid lines and report data quality per file."""
    workspace = Workspace(spark)
    lines = read_table(spark, data_dir, "telemetry_lines", spread=True)
    return loads.validate_telemetry_files(
        lines, workspace.table("telemetry"), workspace.table("quarantine")
    )


def telemetry_daily_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all telemetry as headerless CSV files partitioned by date."""
    archive = DailyArchive(
        spark, Workspace(spark).path("archive"), file_format=csv_format(header=False)
    )
    archiving.archive_telemetry(read_table(spark, data_dir, "telemetry"), archive)
    return archive.read()


def telemetry_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicates, incomplete rows and negative readings, then write the telemetry partitioned by date."""
    cleaned = clean_telemetry(read_table(spark, data_dir, "telemetry"))
    table = DailyArchive(spark, Workspace(spark).path("clean"))
    table.write(cleaned)
    return table.read().select(cleaned.columns)


def archive_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily archive from incoming files without adding duplicates, and return daily row counts."""
    archive = DailyArchive(spark, Workspace(spark).path("archive"))
    archive.add_missing(
        archiving.normalize_readings(read_table(spark, data_dir, "telemetry"))
    )
    landing_dir = write_scratch_text_files(
        read_table(spark, data_dir, "telemetry_lines"), "line_text"
    )
    return archiving.backfill(archive, read_telemetry_csv(spark, landing_dir))


def archive_range_scan(
    spark: SparkSession, data_dir: str, span: str = "20250301060000to20250303180000"
) -> DataFrame:
    """Write telemetry partitioned by date, then scan a time range using partition pruning."""
    archive = DailyArchive(spark, Workspace(spark).path("archive"))
    readings = filter_valid_timestamps(read_table(spark, data_dir, "telemetry"))
    archive.write(readings.select("event_time", "machine_id", *MEASURES, "date"))
    return archiving.scan_time_range(archive, span)


def telemetry_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export telemetry sorted by machine and time, and add row numbers in file order."""
    sorted_readings = sort_into_range_partitions(
        read_table(spark, data_dir, "telemetry"), ["machine_id", "datetime", *MEASURES]
    )
    return add_row_numbers_in_file_order(Workspace(spark).stored(sorted_readings))
