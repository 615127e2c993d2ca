"""Queries on heat-treatment unit sensors and the plant's threshold rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeline.formats import csv_format
from gaugeline.jobs.loads import load_process_sensors
from gaugeline.operators.cleaning import drop_negative
from gaugeline.operators.profiles import summarize_columns
from gaugeline.operators.rules import PLANT_RULES, RULE_SCHEMA, Rule, count_rule_hits
from gaugeline.operators.timeseries import find_episodes_above_limit
from gaugeline.plans.workspace import Workspace
from gaugeline.plant import PROCESS_SENSORS, WATCHED_PROBE
from gaugeline.sources.replay import write_scratch_files
from gaugeline.sources.tables import create_literal_table, read_table


def process_sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sensor CSV export with schema inference, drop negative readings and add threshold flags."""
    export_path = write_scratch_files(
        read_table(spark, data_dir, "process_sensors", spread=True),
        csv_format(header=True),
    )
    return load_process_sensors(spark, export_path, Workspace(spark).table("summary"))


def process_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min and max per sensor over rows where the monitored probe is not negative."""
    valid_readings = drop_negative(
        read_table(spark, data_dir, "process_sensors"), WATCHED_PROBE
    )
    return summarize_columns(valid_readings, PROCESS_SENSORS)


def overheat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a unit's monitored probe stayed above its threshold."""
    return find_episodes_above_limit(read_table(spark, data_dir, "process_sensors"))


def literal_rule_hits(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = PLANT_RULES
) -> DataFrame:
    """Count the readings checked and matched by each rule."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in {rule.source for rule in rules}
    }
    return count_rule_hits(tables, create_literal_table(spark, rules, RULE_SCHEMA))
