"""Deserialize raw messages and lines into typed readings, and serialize rows into messages.

Malformed payloads never drop a row or fail the job: unparseable values become null.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline import schemas
from gaugeline.functions.delimited import (
    field_text,
    parse_counter,
    parse_measure,
    split_fields,
)
from gaugeline.functions.payloads import EXACT_TIMES, parse_reading
from gaugeline.functions.times import parse_epoch
from gaugeline.functions.values import Sql, literal, only_if, all_not_null, quoted
from gaugeline.operators.columns import with_columns, with_columns_evaluated_once
from gaugeline.plant import MAIN_FEEDS, Feed

# True when a decoded message has a timestamp, a machine and a value for its topic's measure.
IS_COMPLETE = all_not_null("timestamp", "machine", "value")

_FIELD_PARSERS: dict[str, Callable[[Sql], Sql]] = {
    "string": lambda text: text,
    "double": parse_measure,
    "bigint": parse_counter,
    "timestamp": parse_epoch,
}


def topic_matches(pattern: str) -> Sql:
    """Build a predicate that tests whether the topic name fully matches a regular expression."""
    if re.fullmatch(r"[\w-]+", pattern):
        # Unlike a regular expression, an equality predicate can be pushed down to the scan.
        return f"(topic = {literal(pattern)})"
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"(topic RLIKE {anchored_pattern})"


def decode_readings(
    messages: DataFrame, feeds: Sequence[Feed] = MAIN_FEEDS, keep_strays: bool = False
) -> DataFrame:
    """Decode each JSON message using the schema of the first feed that matches its topic.

    Adds ``timestamp``, ``machine``, ``measure`` (from the feed), ``value`` and ``well_formed``
    (whether the payload is a single JSON object). Messages with unmatched topics are dropped,
    or kept with a null ``measure`` if ``keep_strays`` is set.
    """

    def build_feed_case(expr_for_feed: Callable[[Feed], Sql]) -> Sql:
        return f"CASE {' '.join(f'WHEN {topic_matches(feed.pattern)} THEN {expr_for_feed(feed)}' for feed in feeds)} END"

    if not keep_strays:
        messages = messages.filter(
            " OR ".join(topic_matches(feed.pattern) for feed in feeds)
        )
    parsed_df = with_columns_evaluated_once(
        messages,
        _reading=build_feed_case(lambda feed: parse_reading("payload", feed.member)),
    )
    return with_columns(
        parsed_df,
        timestamp="_reading.timestamp",
        machine="_reading.machine",
        measure=build_feed_case(lambda feed: literal(feed.measure)),
        value="_reading.value",
        well_formed="_reading IS NOT NULL",
    ).drop("_reading")


def pivot_measures(
    readings: DataFrame, feeds: Sequence[Feed], keep: Sequence[str] = ()
) -> DataFrame:
    """Convert decoded readings to the wide storage schema: timestamp, machine and one column per measure."""
    measures = dict.fromkeys(feed.measure for feed in feeds)
    measure_exprs = [
        f"{only_if(f'measure = {literal(name)}', 'value')} AS {quoted(name)}"
        for name in measures
    ]
    return readings.selectExpr(*keep, "timestamp", "machine", *measure_exprs)


def decode_fields(df: DataFrame, line_column: str, schema: str) -> DataFrame:
    """Parse a column of comma-separated lines into the columns of a DDL schema.

    ``double`` fields are parsed as measures, ``bigint`` fields as counters and ``timestamp`` fields
    as epoch seconds. Also adds ``field_count`` and ``readable``, which is true when every
    non-empty field in the schema was parsed successfully.
    """
    schema_fields = StructType.fromDDL(schema).fields
    raw_fields = {
        f"_field_{index}": field_text("_fields", index)
        for index in range(len(schema_fields))
    }
    parsed_fields = {
        field.name: _FIELD_PARSERS[field.dataType.simpleString()](raw_column)
        for field, raw_column in zip(schema_fields, raw_fields)
    }
    split_df = with_columns(
        with_columns(df, _fields=split_fields(quoted(line_column))), **raw_fields
    )
    non_empty_count = " + ".join(
        f"int({raw_column} IS NOT NULL)" for raw_column in raw_fields
    )
    decoded_df = with_columns_evaluated_once(
        split_df, **parsed_fields, field_count="size(_fields)", _given=non_empty_count
    )
    parsed_count = " + ".join(
        f"int({quoted(name)} IS NOT NULL)" for name in parsed_fields
    )
    return with_columns(decoded_df, readable=f"_given = {parsed_count}").drop(
        "_fields", "_given", *raw_fields
    )


def decode_telemetry_lines(lines: DataFrame) -> DataFrame:
    """Add the six telemetry columns, parsed from ``line_text``."""
    return decode_fields(lines, "line_text", schemas.TELEMETRY)


def decode_csv_messages(messages: DataFrame) -> DataFrame:
    """Parse CSV payloads into counter, timestamp, machine and three measure columns."""
    return decode_fields(
        with_columns(messages, payload="string(payload)"),
        "payload",
        schemas.CSV_PAYLOAD,
    )


def encode_messages(df: DataFrame, key_column: str) -> DataFrame:
    """Serialize rows into messages: ``key`` is ``key_column`` as a string, ``value`` is the row as JSON.

    Null fields are omitted, timestamps keep microsecond precision, and NaN and infinities become strings.
    """
    value = F.to_json(F.struct("*"), {**EXACT_TIMES, "ignoreNullFields": "true"})
    return df.select(
        F.expr(f"string({quoted(key_column)}) AS key"), value.alias("value")
    )


def decode_published(messages: DataFrame, schema: str) -> DataFrame:
    """Deserialize messages produced by ``encode_messages`` and add their fields as columns."""
    parsed_struct = F.from_json(F.expr("string(value)"), schema, EXACT_TIMES)
    return messages.withColumn("_row", parsed_struct).select("*", "_row.*").drop("_row")
