"""Test timestamp parsers against Python reference implementations using single-character mutations."""

import re
from datetime import datetime, timedelta
from itertools import product

import pytest

from gaugeline.functions import times
from gaugeline.sources.tables import create_literal_table
from tests.support import assert_rows, at

TIME_PATTERN = r"\d\d:\d\d:[0-5]\d"
UTC_OFFSET_HOURS = {"UTC": 0, "GMT": 0, "CET": 1, "JST": 9, "EST": -5}


def parse_if_matches(text, regex, time_format):
    try:
        return (
            datetime.strptime(text, time_format)
            if re.fullmatch(regex, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def whole_seconds(text):
    return parse_if_matches(
        text, rf"\d{{4}}-\d\d-\d\d {TIME_PATTERN}", "%Y-%m-%d %H:%M:%S"
    )


def precise(text):
    return whole_seconds(text) or parse_if_matches(
        text, rf"\d{{4}}-\d\d-\d\d {TIME_PATTERN}\.\d{{1,6}}", "%Y-%m-%d %H:%M:%S.%f"
    )


def twelve_hour(text):
    return parse_if_matches(
        text, rf"\d\d/\d\d/\d{{4}} {TIME_PATTERN} \w\w", "%m/%d/%Y %I:%M:%S %p"
    )


def zoned(text):
    local_text, _, zone = text.rpartition(" ")
    local_time = parse_if_matches(
        local_text,
        rf"\d\d-\w{{3}}-\d{{4}} {TIME_PATTERN}\.\d{{3}}",
        "%d-%b-%Y %H:%M:%S.%f",
    )
    return (
        local_time - timedelta(hours=UTC_OFFSET_HOURS[zone])
        if local_time and zone in UTC_OFFSET_HOURS
        else None
    )


@pytest.mark.parametrize(
    ("parse", "in_python", "intact"),
    [
        (times.parse_datetime, whole_seconds, "2024-02-29 20:50:50"),
        (times.parse_precise_time, precise, "1000-03-31 20:50:50.12345"),
        (times.parse_twelve_hour_time, twelve_hour, "02/29/2000 10:50:50 AM"),
        (times.parse_zoned_time, zoned, "31-Mar-1000 20:50:50.250 EST"),
    ],
)
def test_parses_only_valid_timestamps_in_exact_format(spark, parse, in_python, intact):
    mutations = product(
        range(len(intact) + 1), ["", *"0123456789 -+:./TZJPmy\n\t\x00２"], (0, 1)
    )
    inputs = {
        intact[:index] + replacement + intact[index + width :]
        for index, replacement, width in mutations
    }
    parsed = create_literal_table(
        spark, [(text,) for text in inputs], "text string"
    ).selectExpr("text", parse("text"))
    assert_rows(parsed, [(text, in_python(text)) for text in inputs])


def test_custom_pattern_is_parsed_as_utc(spark, unusual_session):
    df = create_literal_table(
        spark, [("01.03.2025 00h02",), ("30.02.2025 00h02",)], "text string"
    )
    assert_rows(
        df.selectExpr(times.parse_with_pattern("text", "dd.MM.yyyy HH'h'mm")),
        [(at(120),), (None,)],
    )
