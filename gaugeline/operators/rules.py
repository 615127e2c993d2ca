"""Threshold checks driven by a small rule table."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from gaugeline.functions.values import is_finite, literal, named_columns, quoted
from gaugeline.operators.columns import stack_rows
from gaugeline.plant import (
    PROBE_LIMIT,
    PROBE_RANGE,
    VOLT_HIGH,
    VOLT_ON,
    VOLT_RANGE,
    WATCHED_PROBE,
)

RULE_SCHEMA = """
    rule string, source string, sensor string, band struct<low: double, high: double, inclusive: boolean>
"""


class Band(NamedTuple):
    """A range from ``low`` to ``high`` with inclusive or exclusive bounds. ``None`` means unbounded."""

    low: float | None = None
    high: float | None = None
    inclusive: bool = False


class Rule(NamedTuple):
    """A named band for one sensor column of one table: a row of ``RULE_SCHEMA``."""

    rule: str
    source: str
    sensor: str
    band: Band


PLANT_RULES = (
    Rule("volt_in_range", "telemetry", "volt", Band(*VOLT_RANGE, inclusive=True)),
    Rule("volt_on", "telemetry", "volt", Band(low=VOLT_ON)),
    Rule("volt_high", "telemetry", "volt", Band(low=VOLT_HIGH)),
    Rule("temp_negative", "process_sensors", WATCHED_PROBE, Band(high=0)),
    Rule(
        "temp_in_range",
        "process_sensors",
        WATCHED_PROBE,
        Band(*PROBE_RANGE, inclusive=True),
    ),
    Rule("temp_high", "process_sensors", WATCHED_PROBE, Band(low=PROBE_LIMIT)),
)


def count_rule_hits(
    tables: Mapping[str, DataFrame], rule_table: DataFrame
) -> DataFrame:
    """For each rule, count the finite readings (``checked``) and those within its band (``hits``).

    Each table is scanned once and reduced to value counts for the sensors that the rules reference.
    The counts are then joined to the rule table, so any number of rules is supported.
    """
    if (
        rule_table.isEmpty()
        or not rule_table.groupBy("rule").count().filter("count > 1").isEmpty()
    ):
        raise ValueError("a rule table holds one or more rules with different names")
    source_sensors = (
        rule_table.groupBy("source")
        .agg(*named_columns(sensors="collect_set(sensor)"))
        .collect()
    )
    value_counts = reduce(
        DataFrame.union,
        (
            _value_counts(tables[name], name, sensors)
            for name, sensors in source_sensors
        ),
    )
    above_low = (
        "band.low IS NULL OR value > band.low OR band.inclusive AND value = band.low"
    )
    below_high = (
        "band.high IS NULL OR value < band.high OR band.inclusive AND value = band.high"
    )
    evaluated = value_counts.join(rule_table, ["source", "sensor"]).selectExpr(
        "rule",
        "sensor",
        "readings",
        f"if(({above_low}) AND ({below_high}), readings, 0) AS hits",
    )
    zero_filled = evaluated.union(rule_table.selectExpr("rule", "sensor", "0L", "0L"))
    return zero_filled.groupBy("rule", "sensor").agg(
        *named_columns(checked="sum(readings)", hits="sum(hits)")
    )


def _value_counts(readings: DataFrame, source: str, sensors: list[str]) -> DataFrame:
    stack_exprs = {
        sensor: {"source": literal(source), "value": f"double({quoted(sensor)})"}
        for sensor in sensors
    }
    finite_values = stack_rows(readings, [], "sensor", stack_exprs).filter(
        is_finite("value")
    )
    return finite_values.groupBy("source", "sensor", "value").agg(
        *named_columns(readings="count(*)")
    )
