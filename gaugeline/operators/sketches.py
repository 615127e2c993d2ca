"""Approximate aggregations using bounded-size sketches, where an exact result would need a full shuffle."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gaugeline.functions.times import HOUR, floor_time, millis_between
from gaugeline.functions.values import Sql, named_columns, only_if, all_not_null
from gaugeline.operators.cleaning import filter_valid_timestamps
from gaugeline.operators.columns import with_columns, stack_rows
from gaugeline.operators.profiles import nullify_non_finite_measures
from gaugeline.plant import MEASURES

OPERATING_BAND = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_REGISTER_BITS = 14
# Sketches are sized for this fraction of the caller's error tolerance.
_ERROR_MARGIN = 0.25


def _approx_quantiles_expr(
    expr: Sql, quantiles: Mapping[str, float], rank_error: float
) -> Sql:
    accuracy = math.ceil(1 / (rank_error * _ERROR_MARGIN))
    return f"percentile_approx({expr}, array({', '.join(map(str, quantiles.values()))}), {accuracy})"


def estimate_daily_distinct_counts(telemetry: DataFrame) -> DataFrame:
    """Count rows and estimate distinct machines and distinct rows per date, plus a grand total with a null date.

    The grand total merges the daily sketches, so the readings are scanned once.
    """
    # xxhash64 skips nulls, so the IS NULL flags are needed to distinguish nulls in different columns.
    row_hash = (
        "xxhash64("
        + ", ".join(f"{name}, {name} IS NULL" for name in telemetry.columns)
        + ")"
    )
    machine_hash = only_if(all_not_null("machine_id"), "xxhash64(machine_id)")
    daily_sketches = (
        filter_valid_timestamps(telemetry)
        .groupBy("date")
        .agg(
            *named_columns(
                total_rows="count(*)",
                machines=f"hll_sketch_agg({machine_hash}, {_REGISTER_BITS})",
                distinct_rows=f"hll_sketch_agg({row_hash}, {_REGISTER_BITS})",
            )
        )
    )
    estimates = named_columns(
        total_rows="coalesce(sum(total_rows), 0)",
        machines="hll_sketch_estimate(hll_union_agg(machines))",
        distinct_rows="hll_sketch_estimate(hll_union_agg(distinct_rows))",
    )
    return (
        daily_sketches.groupBy("date")
        .agg(*estimates)
        .unionByName(daily_sketches.agg(*estimates), allowMissingColumns=True)
    )


def compute_operating_bands(
    telemetry: DataFrame, rank_error: float = 0.01, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the finite values per machine and measure."""
    wide_stats = (
        nullify_non_finite_measures(telemetry, measures)
        .groupBy("machine_id")
        .agg(
            *named_columns(**{f"count_{name}": f"count({name})" for name in measures}),
            *named_columns(
                **{
                    f"band_{name}": _approx_quantiles_expr(
                        name, OPERATING_BAND, rank_error
                    )
                    for name in measures
                }
            ),
        )
    )
    stack_exprs = {
        name: {
            "readings": f"count_{name}",
            **{alias: f"band_{name}[{i}]" for i, alias in enumerate(OPERATING_BAND)},
        }
        for name in measures
    }
    return stack_rows(wide_stats, ["machine_id"], "measure", stack_exprs).filter(
        "readings > 0"
    )


def compute_latency_percentiles(
    readings: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Return approximate percentiles and the maximum of device-to-broker latency per topic and arrival hour."""
    latencies = with_columns(
        readings.filter(all_not_null("timestamp")),
        hour_start=floor_time("received_at", HOUR),
        delay=millis_between("timestamp", "received_at"),
    )
    hourly_stats = latencies.groupBy("topic", "hour_start").agg(
        *named_columns(
            messages="count(*)",
            tail=_approx_quantiles_expr("delay", LATENCY_QUANTILES, rank_error),
            max_ms="max(delay)",
        )
    )
    quantile_exprs = [
        f"tail[{i}] AS {alias}" for i, alias in enumerate(LATENCY_QUANTILES)
    ]
    return hourly_stats.selectExpr(
        "topic", "hour_start", "messages", *quantile_exprs, "max_ms"
    )


def find_heavy_hitters(
    readings: DataFrame, min_share: float = 0.01, max_error: float = 0.002
) -> DataFrame:
    """Find machines that sent at least ``min_share`` of all messages, using a frequent-items sketch.

    Counts are off by at most ``max_error`` of the total, and no machine below ``min_share - max_error``
    is reported. Each task emits one sketch, regardless of the number of devices.
    """
    # The sketch's count error is at most 3.5 / max_items_tracked of the total.
    max_items_tracked = math.ceil(3.5 / (max_error * _ERROR_MARGIN))
    top_k = math.ceil(1 / (min_share - max_error))
    sketch = readings.filter(all_not_null("machine")).agg(
        *named_columns(
            top=f"approx_top_k(machine, {top_k}, {max_items_tracked})",
            total_messages="count(*)",
        )
    )
    candidates = sketch.selectExpr(
        "inline(top) AS (machine, messages)", "total_messages"
    )
    return candidates.filter(
        f"messages >= {min_share - max_error / 2}D * total_messages"
    )
