"""Compare the decoders with pure-Python reference implementations on generated input.

All payloads and lines are synthetic, and most are deliberately corrupted.
"""

import json
import re
from datetime import datetime
from itertools import product

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gaugeline import schemas
from gaugeline.operators import decoding
from gaugeline.plans.ingest import readings_republish
from gaugeline.plant import MAIN_FEEDS, MEASURES, TEMPERATURE_FEED, Feed
from gaugeline.sources.tables import create_literal_table, read_table
from tests.awkward_tables import (
    EDGE_CASE_NUMBER_STRINGS,
    EDGE_CASE_PAYLOADS,
    EDGE_CASE_TIMESTAMP_STRINGS,
)
from tests.support import INF, NAN, assert_rows, at, collect_rows

few_large_examples = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

TEXT = st.text(st.sampled_from('ab ,:"\\{}[]\t\n\x00é烘😀'), max_size=5)
NUMBERS = st.one_of(st.integers(), st.floats(allow_nan=False, allow_infinity=False))
JSON_VALUES = st.recursive(
    st.one_of(st.none(), st.booleans(), NUMBERS, TEXT),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(["temp", "ts"]), children),
    max_leaves=3,
)


@st.composite
def payloads(draw):
    fields = {
        "ts": draw(
            st.datetimes().map(str) | st.sampled_from(EDGE_CASE_TIMESTAMP_STRINGS)
        ),
        "machine_name": draw(st.text("ab-é 😀", max_size=4) | JSON_VALUES),
        draw(st.sampled_from(["temp", "temp", "humd", "ts"])): draw(
            NUMBERS | JSON_VALUES
        ),
    }
    payload = json.dumps(fields, ensure_ascii=draw(st.booleans())).encode()
    position = draw(st.integers(0, len(payload)))
    mutation = draw(
        st.sampled_from([b"", b'"', b"}", b",", b" ", b"\xc3", b"0", b"\n", b"\\x"])
    )
    return draw(
        st.sampled_from(
            [
                payload,
                payload,
                payload[:position] + mutation + payload[position + 1 :],
                payload + mutation,
            ]
        )
    )


def refuse(constant):
    raise ValueError(constant)


def parse_timestamp(text):
    if isinstance(text, str) and re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
    ):
        try:
            return datetime.strptime(
                text, "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
            )
        except ValueError:
            return None
    return None


def decode_reference(payload):
    try:
        fields = json.loads(
            (payload or b"").decode(), parse_constant=refuse, parse_int=float
        )
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return None, None, None, False
    name = fields.get("machine_name")
    value = fields.get("temp")
    is_valid_name = isinstance(name, str) and not re.search("[\ud800-\udfff]", name)
    machine = name if is_valid_name else None
    temperature = value if isinstance(value, float) else None
    return parse_timestamp(fields.get("ts")), machine, temperature, True


def assert_decoding_matches_reference(spark, raw_payloads):
    messages = [
        ("topic-machine1", 0, offset, at(0), payload)
        for offset, payload in enumerate(raw_payloads)
    ]
    readings_df = decoding.decode_readings(
        create_literal_table(spark, messages, schemas.MESSAGES), [TEMPERATURE_FEED]
    )
    expected = [(payload, *decode_reference(payload)) for payload in raw_payloads]
    assert_rows(
        readings_df.select("payload", "timestamp", "machine", "value", "well_formed"),
        expected,
        tolerance=0,
    )


@few_large_examples
@given(st.lists(payloads(), min_size=60, max_size=60))
def test_generated_payloads_match_reference(spark, raw_payloads):
    assert_decoding_matches_reference(spark, raw_payloads)


def test_unpaired_surrogate_nulls_only_the_affected_machine_name(spark):
    names = [
        r"a\ud83d",
        r"\ude00?",
        r"\ud83d\ude00?",
        "a?",
        r"\\ud83d?",
        r"\ud83dude00",
        r"\u003f",
    ]
    raw_payloads = [
        rf'{{"machine_name": "{name}", "temp": 1, "note": "\ud800"}}'.encode()
        for name in names
    ]
    assert [decode_reference(payload)[1] for payload in raw_payloads] == [
        None,
        None,
        "😀?",
        "a?",
        r"\ud83d?",
        None,
        "?",
    ]
    assert_decoding_matches_reference(spark, raw_payloads)


def test_ignores_large_extra_fields_within_parser_limits(spark):
    within_limits = ["9" * 1000, "[" * 900 + "]" * 900, f'"{"x" * 1_000_000}"']
    over_limits = ["9" * 2000, "[" * 1200 + "]" * 1200]
    messages = [
        ("topic-machine1", 0, n, at(0), f'{{"temp": 1, "x": {x}}}'.encode())
        for n, x in enumerate(within_limits + over_limits)
    ]
    readings_df = decoding.decode_readings(
        create_literal_table(spark, messages, schemas.MESSAGES)
    )
    assert_rows(
        readings_df.select("msg_offset", "value"),
        list(enumerate([1.0, 1.0, 1.0, None, None])),
    )


def test_edge_case_payloads_match_reference(spark):
    assert_decoding_matches_reference(
        spark,
        [*EDGE_CASE_PAYLOADS, b'\xef\xbb\xbf{"temp": 1}', b'{"temp": 1, "temp": 2}'],
    )


@pytest.mark.parametrize(
    "members",
    [
        {"ts": "2025-03-01 10:00:00.000001", "machine_name": "m-1", "temp": -10.5},
        {
            "temp": "fault",
            "board": {"temp": [1, "a"]},
            "ts": "2025-03-01 10:00:00",
            "machine_name": "é",
        },
        {"machine_name": ["m", {"a": 1}], "ts": {"a": "b"}, "temp": [1, {"b": "c"}]},
    ],
)
def test_payloads_truncated_or_corrupted_at_each_position_match_reference(
    spark, members
):
    original = json.dumps(members).encode()
    mutations = [
        b"",
        b"\\x",
        b"\\u1",
        *(bytes([byte]) for byte in b'"\\{}[],: 0e.-x\n\x00\xc3'),
    ]
    raw_payloads = [original[:position] for position in range(len(original))]
    for position, mutation, width in product(
        range(len(original) + 1), mutations, (0, 1)
    ):
        raw_payloads.append(
            original[:position] + mutation + original[position + width :]
        )
    assert_decoding_matches_reference(spark, raw_payloads)


def split_fields_reference(line):
    fields, inside_quotes = [""], False
    for character in line:
        inside_quotes ^= character == '"'
        if character == "," and not inside_quotes:
            fields.append("")
        else:
            fields[-1] += character
    return [
        (text[1:-1] if len(text) > 1 and text[0] == text[-1] == '"' else text) or None
        for text in fields
    ]


def measure_in_python(text):
    if text == "NaN" or (text and set(text) <= set("0123456789+-.eE")):
        try:
            return float(text)
        except ValueError:
            return None
    return None


FIELDS = st.sampled_from(EDGE_CASE_NUMBER_STRINGS) | st.text('01.e+-", é\\', max_size=5)


@few_large_examples
@given(
    st.lists(
        st.lists(FIELDS, min_size=1, max_size=8).map(",".join), min_size=60, max_size=60
    )
)
def test_telemetry_lines_match_reference(spark, generated_lines):
    lines = [*generated_lines, '"a",' * 20_000, "x" * 100_000 + '"']
    decoded_df = decoding.decode_telemetry_lines(
        create_literal_table(spark, [(line,) for line in lines], "line_text string")
    )
    expected = []
    for line in lines:
        fields = split_fields_reference(line)
        timestamp, machine, *measures = (fields + [None] * 6)[:6]
        expected.append(
            (line, len(fields), timestamp, machine, *map(measure_in_python, measures))
        )
    assert_rows(
        decoded_df.select(
            "line_text", "field_count", "datetime", "machine_id", *MEASURES
        ),
        expected,
        tolerance=0,
    )


def test_measure_is_selected_by_topic_only(spark):
    payload = b'{"ts": "2025-03-01 00:00:00.000001", "machine_name": "m", "temp": 1, "humd": 2, "pres": 3, "rpm": 4}'
    topics = [
        "topic-machine1",
        "topic-machine2",
        "topic-machine3",
        "topic-machine10",
        "spindle.7",
        "spindle.7\n",
    ]
    messages_df = create_literal_table(
        spark, [(topic, 0, 0, at(0), payload) for topic in topics], schemas.MESSAGES
    )
    feeds = [*MAIN_FEEDS, Feed(r"spindle\.\d", "rpm", "speed")]
    assert_rows(
        decoding.pivot_measures(
            decoding.decode_readings(messages_df, feeds), feeds, keep=["topic"]
        ).drop("machine"),
        [
            ("topic-machine1", at(1e-6), 1.0, None, None, None),
            ("topic-machine2", at(1e-6), None, 2.0, None, None),
            ("topic-machine3", at(1e-6), None, None, 3.0, None),
            ("spindle.7", at(1e-6), None, None, None, 4.0),
        ],
    )


def test_epoch_seconds_preserve_microsecond_precision(spark):
    messages_df = create_literal_table(
        spark, [(0, 0, at(0), "7,1740787200.000001,m,1,NaN")], schemas.CSV_MESSAGES
    )
    decoded_df = decoding.decode_csv_messages(messages_df).select(
        "counter", "timestamp", "humidity", "pression"
    )
    assert_rows(decoded_df, [(7, at(1e-6), NAN, None)])


def test_published_values_are_standard_json(spark):
    readings_df = create_literal_table(
        spark, [("k", at(1e-6), "", NAN, None, -INF)], schemas.STORED_READINGS
    )
    [(key, value)] = collect_rows(decoding.encode_messages(readings_df, "doc_id"))
    assert key == "k"
    assert json.loads(value, parse_constant=refuse) == {
        "doc_id": "k",
        "event_time": "2025-03-01T00:00:00.000001Z",
        "machine": "",
        "temperature": "NaN",
        "pression": "-Infinity",
    }


def test_published_readings_round_trip(spark, any_dir, unusual_session):
    consumed_df = readings_republish(spark, any_dir).drop("value")
    assert_rows(consumed_df, read_table(spark, any_dir, "stored_readings"), tolerance=0)
