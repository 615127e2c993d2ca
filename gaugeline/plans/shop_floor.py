"""Queries on production order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeline import schemas
from gaugeline.formats import csv_format
from gaugeline.jobs.loads import inspect_csv_files, load_shop_floor
from gaugeline.operators import orders
from gaugeline.plans.workspace import Workspace
from gaugeline.sources.replay import write_scratch_files
from gaugeline.sources.tables import read_table


def _export_events_to_csv(spark: SparkSession, data_dir: str) -> str:
    events = read_table(spark, data_dir, "shop_floor", spread=True)
    return write_scratch_files(
        events.toDF(*StructType.fromDDL(schemas.SHOP_FLOOR_EXPORT).names),
        csv_format(header=True),
    )


def csv_folder_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the plant's two CSV exports: type, missing values, distinct values and range."""
    sensor_export_path = write_scratch_files(
        read_table(spark, data_dir, "process_sensors", spread=True),
        csv_format(header=True),
    )
    return inspect_csv_files(
        spark,
        {
            "shop_floor": _export_events_to_csv(spark, data_dir),
            "process_sensors": sensor_export_path,
        },
    )


def shop_floor_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and normalize the CSV export, add each event's predecessor by quantity, and write the result."""
    transitions = Workspace(spark).table("transitions")
    load_shop_floor(spark, _export_events_to_csv(spark, data_dir), transitions)
    return transitions.read()


def shop_floor_csv_export(
    spark: SparkSession, data_dir: str, header: bool = True
) -> DataFrame:
    """Export the events as CSV files and read them back."""
    return Workspace(spark).stored(
        read_table(spark, data_dir, "shop_floor", spread=True), csv_format(header)
    )


def previous_event_by_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the previous event in its production order, by start time."""
    events = orders.normalize_events(read_table(spark, data_dir, "shop_floor"))
    event_times = events.select(
        "record_id", "of_id", "date_start", "date_finish", "type"
    )
    return orders.with_previous_event(event_times, order=["date_start", "record_id"])


def running_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking with its order's cumulative history of quantities and timestamps."""
    return orders.build_cumulative_histories(read_table(spark, data_dir, "shop_floor"))


def aged_quantity_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking with the total quantity booked on its order at least two hours earlier."""
    return orders.compute_aged_quantities(read_table(spark, data_dir, "shop_floor"))


def order_history_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each order's bookings into a list and sum those at least two hours older than the latest."""
    return orders.aggregate_order_histories(read_table(spark, data_dir, "shop_floor"))


def production_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each order's events, quantity, production lines, lead time and latest event type."""
    return orders.summarize_orders(read_table(spark, data_dir, "shop_floor"))


def event_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and wait time of each transition between event types."""
    return orders.compute_transition_matrix(read_table(spark, data_dir, "shop_floor"))


def line_busy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily production time and utilisation for each line."""
    return orders.compute_busy_time(read_table(spark, data_dir, "shop_floor"))
