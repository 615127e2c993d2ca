"""Test catalog queries on small synthetic inputs against hand-calculated results."""

import json
from datetime import date, datetime

import pytest

from gaugeline.plans import catalog
from tests.support import INF, NAN, assert_rows, at, write_tables

HOUR, DAY = 3600, 86400
MARCH_1 = date(2025, 3, 1)
MARCH_2 = date(2025, 3, 2)


@pytest.fixture
def ask(spark, tmp_path):
    return lambda query_name, **tables: catalog()[query_name](
        spark, write_tables(tmp_path, tables, files=2)
    )


def make_reading(seconds, machine="m", volt=None, rotate=None):
    return str(at(seconds)), machine, volt, rotate, None, None


def make_event(
    record_id,
    start,
    finish=None,
    quantity=None,
    kind=None,
    order="o",
    line=1,
    producing=True,
):
    timestamps = [
        None if seconds is None else at(seconds) for seconds in (start, finish)
    ]
    return (
        record_id,
        order,
        line,
        None,
        None,
        *timestamps,
        quantity,
        kind,
        None,
        producing,
    )


def make_messages(*readings):
    """Build temperature messages from (arrival time, machine, event time, value) tuples, with times in seconds."""
    payloads = [
        json.dumps({"ts": str(at(seconds)), "machine_name": machine, "temp": value})
        for _, machine, seconds, value in readings
    ]
    return [
        ("topic-machine1", 0, offset, at(readings[offset][0]), payload.encode())
        for offset, payload in enumerate(payloads)
    ]


def test_line_busy_time(ask):
    events = [
        make_event("a", 0, 100),
        make_event("b", 50, 160),
        make_event("c", 60, 70),
        make_event("d", DAY - 56, DAY + 864),
    ]
    events += [
        make_event("e", 500, 600, producing=False),
        make_event("f", 700, 700.0009),
        make_event("g", 0, 9, line=None),
    ]
    assert_rows(
        ask("line_busy_time", shop_floor=events),
        [(1, MARCH_1, 216_000, 0.0025), (1, MARCH_2, 864_000, 0.01)],
    )


def test_message_loss_audit(ask):
    lines = [
        "4,103,m",
        "0,100,m",
        "1,101,m",
        "1,101.0,m",
        "0,104,m",
        "2,105,m",
        "2,106,m",
        "x,107,m",
        "9,100,solo",
    ]
    messages = [(0, offset, at(0), line) for offset, line in enumerate(lines)]
    assert_rows(
        ask("message_loss_audit", csv_messages=messages),
        [("m", 7, 1, 3, 2), ("solo", 1, 0, 0, 0)],
    )


def test_late_reading_audit(ask):
    messages = make_messages(
        (1, "fast", 200, 0),
        (1, "m", 0, 0),
        (2, "m", 140, 0),
        (3, "m", 139.999, 0),
        (4, "m", 79, 0),
    )
    assert_rows(
        ask("late_reading_audit", sensor_messages=messages),
        [("fast", 1, 0, 0, 0, 0), ("m", 4, 3, 2, 1, 121_000)],
    )


def test_device_clock_health(ask):
    messages = make_messages(
        (10, "m", 10, 0),
        (10, "m", 12.5, 0),
        (0, "m", -366 * DAY, 0),
        (0, "slow", -0.25, 0),
    )
    assert_rows(
        ask("device_clock_health", sensor_messages=messages),
        [("m", 3, 1, 2500, 1, 2), ("slow", 1, 0, 0, 0, 0)],
    )


def test_readings_as_of_alignment(ask):
    readings = [
        ("a", at(0), "m", None, 40.0, None),
        ("b", at(0), "m", None, 41.0, None),
        ("c", at(30), "m", None, NAN, None),
        ("d", at(60), "m", 20.0, None, None),
        ("e", at(60.000001), "m", 21.0, None, 990.0),
        ("f", at(60), "other", None, 99.0, 99.0),
    ]
    assert_rows(
        ask("readings_as_of_alignment", stored_readings=readings).drop(
            "machine", "event_time"
        ),
        [
            ("d", 20.0, 41.0, at(0), None, None),
            ("e", 21.0, None, None, 990.0, at(60.000001)),
        ],
    )


def test_overheat_episodes(ask):
    temperature_readings = [
        (0, 251),
        (0, 100),
        (30, -5),
        (60, 283),
        (121, 282),
        (130, 250),
        (140, 260),
    ]
    rows = [
        (at(seconds), 7, value, *[None] * 10) for seconds, value in temperature_readings
    ]
    assert_rows(
        ask("overheat_episodes", process_sensors=rows),
        [
            (7, at(0), at(60), 2, 283, 1),
            (7, at(121), at(121), 1, 282, 0),
            (7, at(140), at(140), 1, 260, 0),
        ],
    )


def test_event_transition_matrix(ask):
    events = [
        make_event("a", 0, 10.9, kind="setup"),
        *[make_event("b", 20, kind="make")] * 2,
        make_event("c", 30, 50, kind="setup"),
    ]
    events += [make_event("d", 46, kind="make")]
    events += [
        make_event("e", 0, 1, kind="setup", order="p"),
        make_event("f", 0, kind="scrap", order="p"),
    ]
    assert_rows(
        ask("event_transition_matrix", shop_floor=events),
        [
            ("setup", "make", 2, 2 / 3, 3.0),
            ("setup", "scrap", 1, 1 / 3, -1.0),
            ("make", "setup", 1, 1.0, None),
        ],
    )


def test_shop_floor_transitions(ask):
    events = [
        make_event("a", 100.9, 110, 5, "make"),
        make_event("b", 200, 210, None, "setup"),
        make_event("c", 0, 130.1, 5, ""),
    ]
    transitions = ask("shop_floor_transitions", shop_floor=events)
    assert_rows(
        transitions.select(
            "record_id",
            "quantity",
            "type",
            "previous_type",
            "previous_date",
            "diff_in_seconds",
        ),
        [
            ("b", 1, "setup", None, None, None),
            ("a", 5, "make", "setup", at(200), -90),
            ("c", 5, None, "make", at(100.9), 30),
        ],
    )


BOOKINGS = [
    make_event("b", 0.5, quantity=2),
    make_event("a", 0.5, quantity=-7),
    make_event("c", 2 * HOUR, quantity=3),
    make_event("d", 5),
]
START_EPOCH_SECONDS = 1_740_787_200


def test_running_order_history(ask):
    assert_rows(
        ask("running_order_history", shop_floor=BOOKINGS),
        [
            ("o", 1, "a", [-7], [START_EPOCH_SECONDS]),
            ("o", 2, "b", [-7, 2], [START_EPOCH_SECONDS] * 2),
            (
                "o",
                3,
                "c",
                [-7, 2, 3],
                [START_EPOCH_SECONDS] * 2 + [START_EPOCH_SECONDS + 2 * HOUR],
            ),
        ],
    )


def test_order_history_fold(ask):
    history = [
        (-7, START_EPOCH_SECONDS),
        (2, START_EPOCH_SECONDS),
        (3, START_EPOCH_SECONDS + 2 * HOUR),
    ]
    assert_rows(
        ask(
            "order_history_fold",
            shop_floor=[*BOOKINGS, make_event("e", 0, quantity=1, order="p")],
        ),
        [("o", history, 2, -5.0), ("p", [(1, START_EPOCH_SECONDS)], 0, None)],
    )


def test_telemetry_reporting_gaps(ask):
    rows = [
        make_reading(0),
        make_reading(2 * HOUR),
        make_reading(2 * HOUR),
        make_reading(4 * HOUR + 1),
        make_reading(3 * HOUR, "other"),
    ]
    assert_rows(
        ask("telemetry_reporting_gaps", telemetry=rows),
        [("m", at(2 * HOUR), at(4 * HOUR + 1), 7201)],
    )


def test_telemetry_time_rollup(ask):
    rows = [
        make_reading(0, volt=1.0),
        make_reading(3599, volt=3.0),
        make_reading(HOUR, volt=8.0),
        make_reading(0, "n", volt=NAN),
    ]
    assert_rows(
        ask("telemetry_time_rollup", telemetry=rows).drop(
            "avg_rotate", "avg_pressure", "avg_vibration"
        ),
        [
            ("machine_hour", "m", at(0), 2, 2.0),
            ("machine_hour", "m", at(HOUR), 1, 8.0),
            ("machine_hour", "n", at(0), 1, None),
            ("machine_day", "m", at(0), 3, 4.0),
            ("machine_day", "n", at(0), 1, None),
            ("fleet_day", None, at(0), 4, 4.0),
        ],
    )


def test_stuck_sensor_runs(ask):
    rows = [
        make_reading(
            n, volt=5.0 if 1 <= n <= 5 else 4.0, rotate=None if n == 4 else 9.0
        )
        for n in range(9)
    ]
    assert_rows(
        ask("stuck_sensor_runs", telemetry=rows * 2),
        [("m", "volt", at(1), at(5), 5, 5.0)],
    )


def test_conflicting_readings(ask):
    rows = [
        *[make_reading(0, volt=1.0, rotate=2.0)] * 2,
        make_reading(0, volt=1.0),
        *[make_reading(1, volt=NAN)] * 2,
    ]
    assert_rows(
        ask("conflicting_readings", telemetry=rows), [("m", at(0), 3, 2, "rotate")]
    )


def test_telemetry_regular_grid(ask):
    rows = [
        make_reading(-300, volt=9.0),
        make_reading(-300, volt=11.0),
        make_reading(-100, volt=INF),
        make_reading(900, volt=22.0),
    ]
    rows += [
        make_reading(1000, volt=0.0),
        make_reading(1000 + 2 * HOUR + 1, volt=0.0),
        make_reading(5 * HOUR, volt=7.0),
    ]
    rows += [make_reading(DAY - HOUR, rotate=0.0), make_reading(DAY + HOUR, rotate=8.0)]
    interpolated_rows = [(at(DAY - HOUR + 900 * n), None, float(n)) for n in range(9)]
    assert_rows(
        ask("telemetry_regular_grid", telemetry=rows).select(
            "grid_time", "volt", "rotate"
        ),
        [
            (at(0), 13.0, None),
            (at(900), 22.0, None),
            (at(5 * HOUR), 7.0, None),
            *interpolated_rows,
        ],
    )


def test_readings_retention(ask):
    def make_expired_timestamp(minute):
        return datetime(2025, 2, 25, 9, minute)

    retained_rows = [
        ("e", None, "m", 1.0, None, None),
        ("f", datetime(2025, 3, 3), "m", NAN, None, None),
    ]
    readings = [
        ("a", make_expired_timestamp(0), "m", 1.0, NAN, None),
        ("b", make_expired_timestamp(39), "m", 2.0, None, None),
        *retained_rows,
    ]
    readings += [
        ("c", make_expired_timestamp(40), "m", 9.0, 50.0, None),
        ("d", make_expired_timestamp(5), None, None, None, None),
    ]
    assert_rows(
        ask("readings_retention", stored_readings=readings),
        [
            ("hourly", None, "m", make_expired_timestamp(0), 3, 4.0, 50.0, None),
            ("hourly", None, None, make_expired_timestamp(0), 1, None, None, None),
            *(
                ("raw", key, machine, timestamp, 1, *measures)
                for key, timestamp, machine, *measures in retained_rows
            ),
        ],
    )


def test_live_report_serving(ask):
    noon = 7 * DAY + 12 * HOUR
    timestamp_key = 20250308120000
    documents = [
        (key, key.upper(), timestamp_key, "m", 0.0, 55.0, None, None) for key in "ba"
    ]
    documents += [
        ("c", "C", timestamp_key, None, 1.0, None, None, None),
        ("d", "D", 20250309180000, "m", 1.0, None, None, None),
    ]
    messages = make_messages(
        (0, "m", noon, 10),
        (1, "m", noon + 59.9, 20),
        (2, "m", noon + 60, 7),
        (3, "m", noon + 120, None),
    )
    result = ask(
        "live_report_serving", sensor_messages=messages, iot_documents=documents
    )
    assert_rows(
        result.drop("page", "pression", "update_time"),
        [
            (1, None, timestamp_key + 100, "m", 7.0, None),
            (2, "C", timestamp_key, None, 1.0, None),
            (3, "A", timestamp_key, "m", 15.0, 55.0),
            (4, "B", timestamp_key, "m", 15.0, 55.0),
        ],
    )


def make_csv_line_rows(*lines):
    return [("a.csv", line_no, at(0), line) for line_no, line in enumerate(lines)]


def test_stored_model_monitoring(ask):
    training_rows = [(None, "m", n, n % 4, n % 5, 3 + 2 * n - n % 5) for n in range(12)]
    lines = make_csv_line_rows(
        f"{at(0)},m,1,0,0,6",
        f"{at(1)},m,2,9,4,10",
        f"{at(2)},m,2,9,4,NaN",
        f"{at(DAY)},new,1,1,1,1",
    )
    assert_rows(
        ask("stored_model_monitoring", telemetry=training_rows, telemetry_lines=lines),
        [("m", MARCH_1, 2, 8.0, 4.0, 5.0), ("new", MARCH_2, 1, 1.0, None, None)],
    )


@pytest.mark.parametrize("name", ["telemetry_profile", "running_telemetry_profile"])
def test_profile_retains_infinity_not_used_in_correlations(ask, name):
    rows = [
        (None, machine, *values)
        for machine in "mno"
        for values in ((1, 2, 3, 4), (4, 3, 2, 1))
    ]
    rows += [
        (None, "m", INF, None, None, None),
        (None, "n", NAN, None, None, None),
        (None, "o", INF, 1, None, None),
    ]
    lines = [
        ",".join(str(field or "") for field in row)
        .replace("inf", "1e999")
        .replace("nan", "NaN")
        for row in rows
    ]
    profiles = ask(name, telemetry=rows, telemetry_lines=make_csv_line_rows(*lines))
    assert_rows(
        profiles.select("machine_id", "avg_volt", "min_volt", "corr_volt_rotate"),
        [("m", INF, 1.0, 1.0)],
    )


def test_line_ingest_preserves_byte_order_mark_on_any_line(ask):
    lines = ["\N{BYTE ORDER MARK}a", "", "\N{BYTE ORDER MARK}a", "\N{BYTE ORDER MARK}"]
    stored = ask(
        "socket_line_ingest",
        csv_messages=[(0, offset, at(0), line) for offset, line in enumerate(lines)],
    )
    assert_rows(stored, [(line,) for line in lines])
