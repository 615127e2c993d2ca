"""Test the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from gaugeline.operators.sequences import OrderedWindow
from gaugeline.plans import catalog
from gaugeline.plans.cleaning import high_voltage_readings
from tests.support import NAN, assert_rows, physical_plan, write_tables

EXPECTED_SHUFFLES = {
    "voltage_flags": 0,
    "calendar_age": 0,
    "elapsed_time": 0,
    "archive_range_scan": 0,
    "telemetry_sorted_export": 0,
    "telemetry_outliers": 0,
    "telemetry_anomaly_model": 0,
    "ingest_throughput": 1,
    "approx_heavy_senders": 1,
    "approx_measure_quantiles": 1,
    "telemetry_time_rollup": 1,
    "vibration_regression": 1,
    "sigma_clipped_baseline": 0,
    "previous_event_by_start": 1,
    "aged_quantity_sum": 1,
    "line_busy_time": 1,
    "message_loss_audit": 1,
    "readings_as_of_alignment": 1,
    "telemetry_profile": 2,
    "rolling_telemetry_stats": 2,
    "overheat_episodes": 2,
}


def get_query_plan(spark, data_dir, name):
    return physical_plan(catalog()[name](spark, data_dir))


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLES.items())
def test_final_plan_has_no_extra_shuffle_python_worker_or_nested_loop(
    spark, tiny_dir, name, shuffles
):
    plan = get_query_plan(spark, tiny_dir, name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Pandas|NestedLoop|Cartesian", plan)


def test_chained_window_aggregates_scan_hot_key_slices_once(spark, large_scale_paths):
    window = OrderedWindow.of(
        spark.range(100).selectExpr("id DIV 1000 AS key", "id"), ["key"], ["id"]
    )
    result_df = (
        window.sum_before(count="1")
        .max_before(most="count")
        .last_before(last="most")
        .rows()
    )
    assert len(re.findall(r"ReadSchema: .*_row", physical_plan(result_df))) == 1
    assert_rows(
        result_df.select("id", "last"),
        [(n, n - 2 if n > 2 else None) for n in range(100)],
    )


def test_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    plan = physical_plan(
        high_voltage_readings(spark, tiny_dir, "volt > 200 AND machine_id = 'm-1'")
    )
    assert "EqualTo(machine_id,m-1)" in plan
    assert "ReadSchema: struct<datetime:string,machine_id:string,volt:double>" in plan


@pytest.mark.parametrize(
    "condition",
    ["volt < 100", "volt BETWEEN 22 AND 24", "volt < 100 AND machine_id > 'a'"],
)
def test_predicate_that_excludes_nan_is_pushed_down(spark, tiny_dir, condition):
    plan = physical_plan(high_voltage_readings(spark, tiny_dir, condition))
    assert re.search(r"PushedFilters: \[[^]]*Than\w*\(volt,", plan)


def test_parquet_statistics_do_not_prune_matching_nan_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"telemetry": [(None, "m", volt, None, None, None) for volt in (1.0, NAN)]},
    )
    assert_rows(high_voltage_readings(spark, data_dir), [(None, "m", NAN)])


def test_non_negative_filter_is_pushed_down(spark, tiny_dir):
    assert "GreaterThanOrEqual(t_data_1_1,0)" in get_query_plan(
        spark, tiny_dir, "process_sensor_summary"
    )


def test_time_range_scan_prunes_date_partitions(spark, tiny_dir):
    plan = get_query_plan(spark, tiny_dir, "archive_range_scan")
    assert re.search(r"PartitionFilters: \[[^]]*>= 2025-03-01[^]]*<= 2025-03-03", plan)


@pytest.mark.parametrize(
    ("name", "costly_step"),
    [
        ("approx_latency_percentiles", "from_json(StructField(ts"),
        ("telemetry_reporting_gaps", "RLIKE"),
    ],
)
def test_filters_do_not_duplicate_parse_expressions(spark, tiny_dir, name, costly_step):
    assert get_query_plan(spark, tiny_dir, name).count(costly_step) == 1
