"""Summary statistics that can be persisted and merged incrementally.

A summary has one row per machine and measure: ``readings``, ``mean``, ``squares`` (the sum of
squared deviations from that mean), ``min_value`` and ``max_value``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeline.functions.values import has_text, named_columns
from gaugeline.operators.columns import with_columns, stack_rows
from gaugeline.operators.profiles import nullify_non_finite_measures
from gaugeline.plant import MEASURES

SUMMARY_KEY = ("machine_id", "measure")

_SUMMARY_AGGREGATES = {
    "readings": "count({0})",
    "mean": "avg({0})",
    "squares": "var_pop({0}) * count({0})",
    "min_value": "min({0})",
    "max_value": "max({0})",
}


def summarize(telemetry: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Summarise finite values per machine and measure, skipping rows without a machine ID."""
    readings = nullify_non_finite_measures(
        telemetry.filter(has_text("machine_id")), measures
    )
    agg_exprs = {
        f"{stat}_{name}": template.format(name)
        for name in measures
        for stat, template in _SUMMARY_AGGREGATES.items()
    }
    wide_df = readings.groupBy("machine_id").agg(*named_columns(**agg_exprs))
    exprs_by_measure = {
        name: {stat: f"{stat}_{name}" for stat in _SUMMARY_AGGREGATES}
        for name in measures
    }
    return stack_rows(wide_df, ["machine_id"], "measure", exprs_by_measure).filter(
        "readings > 0"
    )


def merge_summaries(existing_summary: DataFrame, new_summary: DataFrame) -> DataFrame:
    """Merge two summaries into the summary of their combined readings.

    The sums of squared deviations are re-centred on the pooled mean before being added (Chan, Golub
    and LeVeque, 1979), which avoids the catastrophic cancellation of a raw sum of squares.
    """
    key_window = f"OVER (PARTITION BY {', '.join(SUMMARY_KEY)})"
    pooled_mean = f"sum(readings * mean) {key_window} / sum(readings) {key_window}"
    combined_df = with_columns(
        existing_summary.unionByName(new_summary), common_mean=pooled_mean
    )
    return combined_df.groupBy(*SUMMARY_KEY).agg(
        *named_columns(
            readings="sum(readings)",
            mean="max(common_mean)",
            squares="sum(squares + readings * pow(mean - common_mean, 2))",
            min_value="min(min_value)",
            max_value="max(max_value)",
        )
    )


def summary_to_statistics(summary: DataFrame) -> DataFrame:
    """Replace ``squares`` with the sample standard deviation: null for a single value, 0 for constant values."""
    stddev = "CASE WHEN min_value < max_value THEN sqrt(squares / (readings - 1)) WHEN readings > 1 THEN 0D END"
    return summary.selectExpr(
        *SUMMARY_KEY,
        "readings",
        "mean",
        f"{stddev} AS stddev",
        "min_value",
        "max_value",
    )
