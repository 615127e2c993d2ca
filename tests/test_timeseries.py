"""Test per-machine time series operators against brute-force results and check their shuffle size."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from statistics import fmean

import pytest

from gaugeline import schemas
from gaugeline.operators import timeseries
from gaugeline.plant import MEASURES
from gaugeline.sources.tables import create_literal_table
from tests.support import INF, NAN, assert_rows, measure_shuffle_bytes


def from_epoch_seconds(seconds):
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def readings():
    """Generate readings before and after the Unix epoch, with gaps, ties, duplicates and non-finite values."""
    rng = random.Random(0)
    rows = [
        (rng.randrange(-1500, 1500), rng.choice(["m", "m", "m", ""]))
        + tuple(
            rng.choice([None, NAN, INF, *[rng.uniform(-9, 9)] * 6]) for _ in MEASURES
        )
        for _ in range(1500)
    ]
    return rows + rows[:200]


@pytest.fixture(scope="module")
def telemetry(spark, readings):
    invalid_rows = [
        (*key, 1.0, 1.0, 1.0, 1.0)
        for key in [(None, "m"), ("", "m"), (str(from_epoch_seconds(0)), None)]
    ]
    rows = [(str(from_epoch_seconds(second)), *rest) for second, *rest in readings]
    return create_literal_table(spark, rows + invalid_rows, schemas.TELEMETRY)


def make_fleet_readings(spark, seconds_apart):
    """Generate 2,000 synthetic readings for each of 20 machines."""
    time_expr = f"date_format(timestamp_seconds(id DIV 20 * {seconds_apart}), 'yyyy-MM-dd HH:mm:ss') AS datetime"
    measure_exprs = [
        f"rand({100 * seed}) AS {measure}" for seed, measure in enumerate(MEASURES)
    ]
    return spark.range(0, 40_000, 1, 2).selectExpr(
        time_expr, "string(id % 20) AS machine_id", *measure_exprs
    )


def shuffle_bytes_per_reading(df):
    return (
        measure_shuffle_bytes(
            df.sparkSession, df.write.format("noop").mode("append").save
        )
        / 40_000
    )


@pytest.mark.parametrize(("step", "max_gap"), [(3, 10), (7, 2), (5, 0)])
def test_resampling_matches_brute_force_interpolation(
    readings, telemetry, step, max_gap
):
    series = defaultdict(lambda: defaultdict(list))
    grid = defaultdict(dict)
    for second, machine, *values in readings:
        for measure, value in zip(MEASURES, values):
            if value is not None and math.isfinite(value):
                series[machine, measure][second].append(value)
    for (machine, measure), values in series.items():
        points = {second: fmean(values[second]) for second in values}
        for a, b in pairwise(sorted(values)):
            if b - a <= max_gap:
                points |= {
                    second: points[a] + (points[b] - points[a]) * (second - a) / (b - a)
                    for second in range(a + 1, b)
                }
        for second in points:
            if second % step == 0:
                grid[machine, from_epoch_seconds(second)][measure] = points[second]
    expected = [(*key, *map(values.get, MEASURES)) for key, values in grid.items()]
    assert_rows(timeseries.resample_to_grid(telemetry, step, max_gap), expected)


@pytest.mark.parametrize(("seconds_apart", "most_bytes"), [(1800, 130), (0, 1)])
def test_resampling_shuffle_size_is_bounded(spark, seconds_apart, most_bytes):
    assert (
        shuffle_bytes_per_reading(
            timeseries.resample_to_grid(
                make_fleet_readings(spark, seconds_apart), 900, 7200
            )
        )
        < most_bytes
    )


@pytest.mark.parametrize("seconds", [1, 10])
def test_rolling_statistics_match_brute_force(readings, telemetry, seconds):
    valid_rows = [
        row[:3] for row in readings if row[2] is not None and math.isfinite(row[2])
    ]
    expected = []
    for end, machine in {row[:2] for row in valid_rows}:
        window = [
            volt
            for second, row_machine, volt in valid_rows
            if row_machine == machine and end - seconds < second <= end
        ]
        expected.append(
            (machine, from_epoch_seconds(end), len(window), fmean(window), max(window))
        )
    assert_rows(
        timeseries.compute_rolling_statistics(telemetry, "volt", seconds), expected
    )


@pytest.mark.parametrize(("seconds_apart", "most_bytes"), [(1800, 60), (0, 1)])
def test_rolling_statistics_shuffle_size_is_bounded(spark, seconds_apart, most_bytes):
    assert (
        shuffle_bytes_per_reading(
            timeseries.compute_rolling_statistics(
                make_fleet_readings(spark, seconds_apart), "volt", 7200
            )
        )
        < most_bytes
    )
