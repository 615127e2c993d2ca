"""Validation of messages and file lines. ``reason`` is the first matching rejection rule, or null for valid rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from gaugeline.functions.times import parse_datetime
from gaugeline.functions.values import Sql, has_text, named_columns
from gaugeline.operators.columns import with_columns
from gaugeline.operators.decoding import decode_readings, decode_telemetry_lines
from gaugeline.plant import KNOWN_FEEDS, Feed

MESSAGE_REJECTION_RULES = {
    "unknown_topic": "measure IS NULL",
    "empty": "payload IS NULL OR octet_length(payload) = 0",
    "junk": "NOT well_formed",
    "bad_time": "timestamp IS NULL",
    "no_machine": f"NOT {has_text('machine')}",
    "no_measure": "value IS NULL",
}

LINE_REJECTION_RULES = {
    "empty": "line_text = ''",
    "wrong_width": "field_count != 6",
    "bad_measure": "NOT readable",
    "bad_key": f"machine_id IS NULL OR {parse_datetime('datetime')} IS NULL",
}


def _rejection_reason_expr(rules: Mapping[str, Sql]) -> Sql:
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
        )
        + " END"
    )


def validate_messages(
    messages: DataFrame, feeds: Sequence[Feed] = KNOWN_FEEDS
) -> DataFrame:
    """Decode JSON messages and add a rejection ``reason`` column based on ``MESSAGE_REJECTION_RULES``."""
    return with_columns(
        decode_readings(messages, feeds, keep_strays=True),
        reason=_rejection_reason_expr(MESSAGE_REJECTION_RULES),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Decode telemetry lines and add a rejection ``reason`` column based on ``LINE_REJECTION_RULES``."""
    return with_columns(
        decode_telemetry_lines(lines),
        reason=_rejection_reason_expr(LINE_REJECTION_RULES),
    )


def summarize_file_quality(validated_lines: DataFrame) -> DataFrame:
    """Count each file's lines by ``reason``."""
    return validated_lines.groupBy("file_name").agg(
        *named_columns(
            lines="count(*)",
            empty_lines="count_if(reason = 'empty')",
            wrong_width="count_if(reason = 'wrong_width')",
            bad_measure="count_if(reason = 'bad_measure')",
            bad_key="count_if(reason = 'bad_key')",
            good_lines="count_if(reason IS NULL)",
        )
    )
