"""Classify the production status of shop-floor events from their kind, duration, quantity and line.

The log-odds are a sum of one effect per factor. The kind provides a smoothed baseline rate, and
each subsequent factor is fitted to the residuals of the previous ones. Effects are stored as
table rows, so the cardinality of kinds and lines is unbounded.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.times import seconds_between
from gaugeline.functions.values import Sql, literal, named_columns, number, all_not_null
from gaugeline.operators.columns import with_columns
from gaugeline.operators.skew import LookupTable
from gaugeline.sinks.tables import SnapshotTable
from gaugeline.storage import materialize


def _log_bucket(value: Sql) -> Sql:
    """Bucket positive values on a log2 scale and all other values by sign."""
    return f"coalesce('~' || floor(log2({value})), string(sign({value})), 'none')"


# SQL expression for each factor's level, as a non-null string.
_FACTORS = {
    "kind": "coalesce('=' || data_type, 'none')",
    "duration": _log_bucket(seconds_between("date_start", "date_finish")),
    "quantity": _log_bucket("data_quantity"),
    "line": "coalesce(string(line_id), 'none')",
}
_PROBABILITY = "(1 / (1 + exp(-least(greatest(log_odds, -25), 25))))"


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Select the columns used by the model and drop duplicate events."""
    required_columns = (
        "record_id",
        "prod_status",
        "data_type",
        "line_id",
        "date_start",
        "date_finish",
        "data_quantity",
    )
    return events.select(*required_columns).distinct()


def _smoothed_log_odds(cases: DataFrame, factor: str) -> DataFrame:
    return cases.groupBy(factor).agg(
        *named_columns(
            effect="ln((sum(producing) + 1) / (sum(events - producing) + 1))"
        )
    )


def _compute_effect_updates(cases: DataFrame, factor: str) -> DataFrame:
    """Compute a Newton step per level, with shrinkage based on the between-level variance.

    The variance in excess of sampling noise is estimated from the levels themselves and reduced by
    one standard error, so an uninformative factor gets effects near 0.
    """
    residual_aggs = named_columns(
        excess=f"sum(producing - events * {_PROBABILITY})",
        noise=f"sum(events * {_PROBABILITY} * (1 - {_PROBABILITY}))",
    )
    level_stats = cases.groupBy(factor).agg(*residual_aggs)
    excess_variance_expr = "try_divide(sum(excess * excess - noise) - sqrt(2 * sum(noise * noise)), sum(noise * noise))"
    variance = number(
        level_stats.selectExpr(
            f"least(greatest({excess_variance_expr}, 0D), 1D)"
        ).first()[0]
    )
    return level_stats.select(
        factor, *named_columns(effect=f"{variance} * excess / (1 + {variance} * noise)")
    )


def _add_effects(df: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    joined_df = LookupTable(effects, factor).join_to(df, "left")
    return with_columns(joined_df, log_odds="log_odds + coalesce(effect, 0D)").drop(
        "effect"
    )


@dataclass(frozen=True)
class StatusModel:
    """Additive log-odds model with one ``effect`` per ``factor`` and ``level``. Unseen levels contribute 0."""

    effects: DataFrame

    @classmethod
    def train(cls, events: DataFrame) -> Self:
        """Fit the model on labelled events, pre-aggregated by combination of factor levels."""
        grouped_events = events.filter(all_not_null("prod_status")).groupBy(
            *named_columns(**_FACTORS)
        )
        cases = materialize(
            grouped_events.agg(
                *named_columns(events="count(*)", producing="count_if(prod_status)")
            ),
            "status-cases",
        )
        cases = with_columns(cases, log_odds="0D")
        effect_dfs = []
        for factor in _FACTORS:
            effects = materialize(
                (_compute_effect_updates if effect_dfs else _smoothed_log_odds)(
                    cases, factor
                ),
                "status-effects",
            )
            effect_dfs.append(
                effects.selectExpr(
                    f"{literal(factor)} AS factor", f"{factor} AS level", "effect"
                )
            )
            cases = _add_effects(cases, effects, factor)
        return cls(reduce(DataFrame.union, effect_dfs))

    def score(self, events: DataFrame) -> DataFrame:
        """Add the ``probability`` that each event was producing, and the ``predicted`` status."""
        scored_df = with_columns(events, **_FACTORS, log_odds="0D")
        for factor in _FACTORS:
            effects = self.effects.filter(f"factor = {literal(factor)}").selectExpr(
                f"level AS {factor}", "effect"
            )
            scored_df = _add_effects(scored_df, effects, factor)
        return with_columns(
            scored_df.select(*events.columns, *named_columns(probability=_PROBABILITY)),
            predicted="probability >= 0.5",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, replacing any existing model at ``path``."""
        SnapshotTable(spark, path).write(self.effects)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        return cls(SnapshotTable(spark, path).read())


def compute_classification_metrics(scored_df: DataFrame) -> DataFrame:
    """Compute mean log loss and accuracy over the scored events that have a status label."""
    return scored_df.filter(all_not_null("prod_status")).agg(
        *named_columns(
            events="count(*)",
            log_loss="avg(-ln(if(prod_status, probability, 1 - probability)))",
            accuracy="avg(int(predicted = prod_status))",
        )
    )
