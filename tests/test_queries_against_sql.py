"""Test every SQL-expressible query against its reference SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugeline.plans import catalog
from gaugeline.plans.sql import list_sql_queries, build_statement
from gaugeline.session import session_settings
from tests.support import (
    LARGE_SCALE_CONF,
    NON_DEFAULT_SESSION_CONF,
    query_duckdb,
    assert_rows,
)

QUERIES = catalog()

# Queries with a separate code path for hot keys or large lookup tables.
LARGE_SCALE_QUERIES = [
    "aged_quantity_sum",
    "event_transition_matrix",
    "late_reading_audit",
    "line_busy_time",
    "machine_activity_sessions",
    "message_loss_audit",
    "order_history_fold",
    "overheat_episodes",
    "previous_event_by_start",
    "readings_as_of_alignment",
    "running_order_history",
    "shop_floor_transitions",
    "stream_range_alerts",
    "stuck_sensor_runs",
    "telemetry_outliers",
]

# Scenario name -> (data directory fixture, session settings, query names).
SCENARIOS = {
    "plant": ("plant_dir", {}, list_sql_queries()),
    "awkward": ("awkward_dir", {}, list_sql_queries()),
    "unusual_session": ("awkward_dir", NON_DEFAULT_SESSION_CONF, list_sql_queries()),
    "large_scale_paths": ("awkward_dir", LARGE_SCALE_CONF, LARGE_SCALE_QUERIES),
    "empty": ("empty_dir", {}, list_sql_queries()),
}
CASES = [
    (scenario, name) for scenario, (_, _, names) in SCENARIOS.items() for name in names
]


def run_both(spark, data_dir, settings, name):
    session = spark.newSession()
    with session_settings(session, settings):
        return QUERIES[name](session, data_dir).toArrow(), query_duckdb(
            data_dir, build_statement(name)
        )


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield futures for the selected cases, run concurrently because one small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for case in selected_cases:
        fixture_name, settings, _ = SCENARIOS[case["scenario"]]
        data_dir = request.getfixturevalue(fixture_name)
        futures[case["scenario"], case["name"]] = pool.submit(
            run_both, spark, data_dir, settings, case["name"]
        )
    yield futures
    pool.shutdown(cancel_futures=True)


def test_every_reference_query_is_in_catalog():
    assert set(list_sql_queries()) <= set(QUERIES)


@pytest.mark.parametrize(("scenario", "name"), CASES)
def test_query_matches_reference_sql(outcomes, scenario, name):
    result, expected = outcomes[scenario, name].result()
    assert result.column_names == expected.column_names
    assert_rows(result, expected)
    assert expected.num_rows > 0 or scenario == "empty"
