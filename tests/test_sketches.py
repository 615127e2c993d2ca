"""Test that sketch estimates stay within their error bounds of the exact results."""

from collections import Counter

import numpy as np

from gaugeline.operators import sketches
from gaugeline.plans import telemetry, traffic
from gaugeline.plans.sql import build_statement
from tests.support import query_duckdb, collect_rows, run_reference_sql


def assert_quantiles(values, estimates, probabilities, rank_error):
    values = np.asarray(values)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert np.mean(values < estimate) <= probability + rank_error
        assert np.mean(values <= estimate) >= probability - rank_error


def test_daily_distinct(spark, any_dir):
    exact = query_duckdb(
        any_dir,
        f"""
        SELECT event_time::DATE AS date, count(*), count(DISTINCT machine_id),
            count(DISTINCT (datetime, machine_id, volt, rotate, pressure, vibration))
        FROM ({build_statement("timed_telemetry")})
        WHERE event_time IS NOT NULL
        GROUP BY ROLLUP (date)
        """,
    )
    estimated = {
        day: counts
        for day, *counts in collect_rows(
            telemetry.approx_daily_distinct(spark, any_dir)
        )
    }
    assert len(estimated) == exact.num_rows
    for day, total, *distinct_counts in collect_rows(exact):
        assert estimated[day][0] == total
        for estimate, count in zip(estimated[day][1:], distinct_counts):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_distinct_count_distinguishes_null_positions(spark):
    readings = spark.range(2000).selectExpr(
        "'2025-03-01 00:00:00' AS datetime",
        "string(NULL) AS machine_id",
        "if(id % 2 = 0, double(id DIV 2), NULL) AS volt",
        "if(id % 2 = 1, double(id DIV 2), NULL) AS rotate",
    )
    for _, total, machine_count, distinct_count in collect_rows(
        sketches.estimate_daily_distinct_counts(readings)
    ):
        assert (total, machine_count) == (2000, 0)
        assert abs(distinct_count - 2000) <= 100


def test_operating_bands(spark, any_dir):
    groups = (
        run_reference_sql(any_dir, "finite_values")
        .groupby(["machine_id", "measure"])
        .value
    )
    bands = collect_rows(telemetry.approx_measure_quantiles(spark, any_dir))
    assert len(bands) == groups.ngroups
    for machine, measure, reading_count, *quantiles in bands:
        values = groups.get_group((machine, measure))
        assert reading_count == len(values)
        assert_quantiles(values, quantiles, [0.05, 0.5, 0.95], 0.01)


def test_operating_band_merges_sketches_across_partitions(spark):
    readings = spark.range(0, 400_000, numPartitions=64).selectExpr(
        "'m' AS machine_id", "double(id) AS volt"
    )
    [(_, _, count, *quantiles)] = collect_rows(
        sketches.compute_operating_bands(readings, measures=["volt"])
    )
    assert_quantiles(np.arange(count), quantiles, [0.05, 0.5, 0.95], 0.01)


def test_latency_percentiles(spark, any_dir):
    messages = run_reference_sql(any_dir, "decoded_messages").dropna(subset="timestamp")
    latencies_ms = (
        messages.received_at.dt.floor("ms") - messages.timestamp.dt.floor("ms")
    ) // np.timedelta64(1, "ms")
    groups = latencies_ms.groupby([messages.topic, messages.received_at.dt.floor("h")])
    hourly_rows = collect_rows(traffic.approx_latency_percentiles(spark, any_dir))
    assert len(hourly_rows) == groups.ngroups
    for topic, hour, count, *percentiles, max_latency in hourly_rows:
        values = groups.get_group((topic, hour))
        assert (count, max_latency) == (len(values), values.max())
        assert_quantiles(values, percentiles, [0.5, 0.95, 0.99], 0.002)


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total = exact_counts.total()
    assert {name for name, count in exact_counts.items() if count >= 0.01 * total} <= {
        row[0] for row in heavy_hitters
    }
    for machine, estimate, total_messages in heavy_hitters:
        assert total_messages == total
        assert exact_counts[machine] >= 0.008 * total
        assert abs(estimate - exact_counts[machine]) <= 0.002 * total


def test_heavy_senders(spark, any_dir):
    exact_counts = Counter(
        run_reference_sql(any_dir, "decoded_messages").machine.dropna()
    )
    assert_heavy_hitters(
        collect_rows(traffic.approx_heavy_senders(spark, any_dir)), exact_counts
    )


def test_heavy_senders_when_cardinality_exceeds_sketch_capacity(spark):
    sender_expr = "CASE WHEN id % 1000 < 10 THEN 'on the limit' WHEN id % 1000 < 17 THEN 'below' ELSE string(id) END"
    readings = spark.range(0, 300_000, numPartitions=16).selectExpr(
        f"{sender_expr} AS machine"
    )
    exact_counts = Counter(machine for (machine,) in collect_rows(readings))
    assert_heavy_hitters(
        collect_rows(sketches.find_heavy_hitters(readings)), exact_counts
    )
