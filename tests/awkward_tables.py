"""Generate small tables covering the data quality issues that the jobs must handle.

All values are synthetic, including the names and the deliberately corrupted text.
One hot key accounts for a third of each table, and timestamps fall on coarse intervals so that
ties and exact boundary values are common.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import INF, NAN

# The last two sort differently by code point than by UTF-16 code unit.
NON_ASCII = ["m–1", "é", "e\N{COMBINING ACUTE ACCENT}", "烘箱", "😀", "～"]
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "m-1 ",
    " m-1",
    "M-1",
    *NON_ASCII,
    "10",
    "#1",
    "null",
    "\\N",
]
QUOTED_TEXTS = ["a,b", 'say "hi"', '"', '""', "end\\", '\\"']
EDGE_CASE_LABELS = [
    *EDGE_CASE_NAMES,
    *QUOTED_TEXTS,
    "two\nlines",
    "cr\rhere",
    "crlf\r\nhere",
    "\t",
    "x" * 9000,
]

EDGE_CASE_NUMBERS = [
    None,
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -1.0,
    10.0,
    22.0,
    24.0,
    30.0,
    200.0,
    1e6,
]
INVALID_NUMBER_STRINGS = [
    "",
    '""',
    "nan",
    "Inf",
    "Infinity",
    " 1",
    "1 ",
    "1.5V",
    "1d",
    "0x1p3",
    "1e",
    "+-1",
    ".",
    '"1,5"',
]
EDGE_CASE_NUMBER_STRINGS = [
    *INVALID_NUMBER_STRINGS,
    "NaN",
    "+2.5",
    "-1e2",
    "5.",
    ".5",
    '"7"',
]

INVALID_TIMESTAMP_STRINGS = [
    None,
    "",
    "n/a",
    "2025-02-30 01:00:00",
    "2025-03-01 24:00:00",
    "2025-03-01 10:00:60",
    "2025-3-1 10:00:00",
    "2025-03-01T10:00:00",
    "2025-03-01 10:00:00.1234567",
    " 2025-03-01 10:00:00",
    "2025-03-01 10:00:00\n",
    "2025-03-01 10:00:00Z",
    "2025-03-01",
    "0000-01-01 00:00:00",
    "２０２５-03-01 10:00:00",
]
PAST_TIMESTAMP_STRINGS = [
    "2025-03-01 10:00:00.5",
    "2000-01-01 00:00:07",
    "1969-12-31 23:59:59",
    "1969-12-31 23:50:59.9995",
    "2024-02-29 23:59:59",
    "2025-01-30 08:00:00",
    "2025-03-01 06:00:00",
    "2025-03-03 18:00:00",
]
EDGE_CASE_TIMESTAMP_STRINGS = [
    *INVALID_TIMESTAMP_STRINGS,
    *PAST_TIMESTAMP_STRINGS,
    "2025-03-09 02:30:00",
    "2025-07-31 18:00:00",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    None,
    datetime(2000, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(2025, 3, 9, 2, 30),
]

EDGE_CASE_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"{}",
        b"[]",
        b"null",
        b"7",
        b"ping",
        b"\xff\xfe\x00",
        b'{"ts": "2025',
    ),
    *(
        b'{"temp": NaN}',
        b"{'temp': 1}",
        b'{"temp": 1,}',
        b'{"temp": 01}',
        b'{"TEMP": 1, "Ts": "x"}',
    ),
    *(
        b'{"temp": 1} x',
        b'{"temp": 1}{"temp": 2}',
        b'{"temp": 1},{"temp": 2}',
        b'{"temp": 1}]',
        b'[{"temp": 1}]',
    ),
    b'{"ts": "2025-03-08 11:50:00.000000", "machine_name": "\xff", "temp": 1}',
    b'{"board": {"temp": 3, "machine_name": "m-1"}}',
]
OTHER_TOPICS = ["machine1", "topic-1", "topic-machine10", "Topic-Machine1", ""]
TOPICS = (
    ["topic-machine1"] * 6 + ["topic-machine2", "topic-machine3"] * 3 + OTHER_TOPICS
)


class _DirtyDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def name(self, key_limit=8):
        return self.mostly(
            "m-1" if self.random() < 1 / 3 else f"m-{self.randrange(2, key_limit)}",
            EDGE_CASE_NAMES,
        )

    def time(self, start, step_seconds, num_steps):
        jitter = self.mostly(0, [1, 999, 1000, 500_000, 999_999], 0.3)
        return start + timedelta(
            seconds=step_seconds * self.randrange(num_steps), microseconds=jitter
        )

    def number(self, edge_case_rate=0.1):
        return self.mostly(
            round(self.gauss(100, 20), 2), EDGE_CASE_NUMBERS, edge_case_rate
        )

    def sparse_measures(self):
        return [self.mostly(self.number(), [None], 0.55) for _ in range(3)]

    def with_copies(self, rows, hot_copies):
        rows = rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * hot_copies
        self.shuffle(rows)
        return rows


def _make_reading(rng):
    machine = rng.name()
    timestamp = datetime(2025, 3, 2) + timedelta(
        minutes=30 * rng.randrange(300), seconds=rng.mostly(0, [1, -1])
    )
    normal_values = [round(rng.gauss(mean, 15), 3) for mean in (180, 450, 100, 40)]
    measures = [
        rng.mostly(value, [None, -1.0, 10.0, 900.0], 0.04) for value in normal_values
    ]
    if machine not in ("m-1", "m-2", "m-3", "m-4", "m-5"):
        measures[rng.randrange(4)] = rng.number(0.3)
    if machine == "m-3":
        measures[2] = 0.1
    if machine == "m-4":
        # Rotation varies only in rows where voltage is null.
        measures[1] = measures[1] if measures[0] is None else 450.3
    return rng.mostly(str(timestamp), EDGE_CASE_TIMESTAMP_STRINGS), machine, *measures


def _make_line(rng, fields):
    values = ["" if field is None else str(field).replace("\n", "") for field in fields]
    values[-1] = rng.mostly(
        values[-1], EDGE_CASE_NUMBER_STRINGS, 0.15 if fields[1] != "m-1" else 0
    )
    line = ",".join(values)
    format_variants = [
        ",".join(f'"{value}"' for value in values),
        ";".join(values),
        ",".join(values[:4]),
    ]
    malformed_lines = [f"{line},ok", f"{line},", f'"{line}']
    return rng.mostly(
        line, ["", " ", ",,,,,", "logger restarted", *malformed_lines, *format_variants]
    )


def _make_lines(rng, telemetry):
    lines = [
        _make_line(rng, rng.mostly(_make_reading(rng), telemetry)) for _ in range(700)
    ]
    rows = [
        (f"gw {n % 4}é.csv", n, rng.time(datetime(2025, 3, 10), 3600, 48), line)
        for n, line in enumerate(lines)
    ]
    return [*rows, ("blank.csv", 1, datetime(2025, 3, 14), "")]


def _make_payload(rng, received_at):
    sent_at = received_at - timedelta(
        seconds=rng.mostly(0, [-45, 60, 61, 120, 121, 50_000], 0.3)
    )
    fields = {
        "ts": rng.mostly(
            str(sent_at), [*INVALID_TIMESTAMP_STRINGS, *PAST_TIMESTAMP_STRINGS, 5, {}]
        ),
        "machine_name": rng.mostly(
            rng.name(5), [7, True, ["m-1"], 'a"b\\', "line\nbreak"], 0.05
        ),
    }
    for field in rng.sample(["temp", "temp", "humd", "pres"], rng.choice([1, 1, 3])):
        fields[field] = rng.mostly(
            rng.randrange(-20, 20) / 4,
            [None, "5", "NaN", True, {"temp": 1}, [1], 3, 1e-7],
        )
    ordered_fields = rng.mostly(fields, [dict(reversed(fields.items()))])
    separators = rng.mostly(None, [(",", ":"), (" , ", " : ")])
    text = json.dumps(
        ordered_fields, ensure_ascii=rng.random() < 0.3, separators=separators
    )
    return rng.mostly(rng.mostly(text, [f" {text}\r\n"]).encode(), EDGE_CASE_PAYLOADS)


def _make_messages(rng):
    rows = []
    for offset in range(1500):
        received_at = rng.time(
            datetime(2025, 3, 8, 11, 45) + timedelta(hours=12 * rng.randrange(2)),
            30,
            60,
        )
        is_redelivery = rows and rng.random() < 0.1
        topic, *_, payload = (
            rng.choice(rows)
            if is_redelivery
            else (rng.choice(TOPICS), _make_payload(rng, received_at))
        )
        rows.append((topic, rng.randrange(2), offset, received_at, payload))
    return rows


def _make_csv_message(rng, offset):
    step = rng.randrange(80)
    counter = rng.mostly(step % 30, [None, "007", "-1", "1.0", "9" * 19, "?"])
    edge_case_epochs = [
        None,
        "0",
        "1741305600.",
        "1741305600.1234567",
        "9999999999.999999",
        "1e9",
    ]
    epoch = rng.mostly(f"{1741305600 + step}.25", edge_case_epochs)
    line = _make_line(
        rng, [counter, epoch, rng.name(5), rng.number(), rng.number(), rng.number()]
    )
    payload = rng.mostly(line, [None, "a\r", "a\r\nb", "\n", f"{line}\n"], 0.05)
    return offset % 2, offset, rng.time(datetime(2025, 3, 7), 1, 100), payload


def _make_stored_reading(rng, index):
    timestamp = rng.mostly(rng.time(datetime(2025, 3, 1), 30, 60), EDGE_CASE_TIMESTAMPS)
    return (
        f"{rng.choice('dDé😀～')}{index}",
        timestamp,
        rng.name(),
        *rng.sparse_measures(),
    )


def _make_document(rng, key):
    public_id = rng.mostly(f"r{rng.randrange(99)}", EDGE_CASE_NAMES, 0.4)
    edge_cases = [None, 20250301, 2**63 - 1, -1, 20250301060001]
    numeric_timestamp = rng.mostly(
        20250301050000 + 10000 * rng.randrange(15), edge_cases, 0.05
    )
    updated_at = rng.mostly(rng.time(datetime(2025, 3, 1), 60, 5), EDGE_CASE_TIMESTAMPS)
    return (
        key,
        public_id,
        numeric_timestamp,
        rng.choice(EDGE_CASE_LABELS),
        *rng.sparse_measures(),
        updated_at,
    )


def _make_update(rng, sequence_number):
    return sequence_number, *_make_document(
        rng, rng.mostly(f"d{rng.randrange(60, 100)}", [None, "d1", "d1", ""], 0.4)
    )


def _make_event(rng, index):
    base_start = rng.time(datetime(2025, 3, 4, 20), 1200, 120)
    duration = timedelta(
        seconds=rng.mostly(rng.randrange(1, 3000), [0, 0.0004, -30, 1200, 200_000])
    )
    start = rng.mostly(base_start, EDGE_CASE_TIMESTAMPS, 0.05) if index else base_start
    return (
        f"{rng.mostly('e', ['E', 'é', '😀', '～', '#', ' '])}{index}",
        rng.name(20) if index else "m-1",
        rng.mostly(rng.choice([1, 1, 2, 3, 4]), [None, 2**40]),
        rng.choice(EDGE_CASE_LABELS),
        rng.mostly("assembly", EDGE_CASE_NAMES),
        start,
        rng.mostly((start or base_start) + duration, [None]),
        rng.mostly(rng.randrange(4), [None, -3, 2**31 - 1], 0.2) if index else 2,
        rng.mostly(rng.choice(["setup", "produce", "check"]), EDGE_CASE_NAMES),
        rng.mostly("plant.Event", EDGE_CASE_LABELS),
        rng.choice([True, True, False, None]),
    )


def _make_process_reading(rng):
    timestamp = datetime(2025, 3, 5, 23) + timedelta(
        seconds=30 * rng.randrange(240), microseconds=rng.mostly(0, [1])
    )
    baseline = rng.mostly(rng.randrange(235, 300), [220, 250, 282])
    probe_values = [
        rng.mostly(baseline + n * rng.randrange(9), [None, -5, 0], 0.05)
        for n in range(9)
    ]
    unit = rng.mostly(rng.choice([1, 1, 2, 3, 4]), [None, 2**40])
    moisture = rng.mostly(rng.random(), [None, -1.0])
    return (
        rng.mostly(timestamp, EDGE_CASE_TIMESTAMPS, 0.05),
        unit,
        *probe_values,
        rng.number(0.02),
        moisture,
    )


def _make_clock_texts():
    times = [
        "12:00:00 AM",
        "12:30:00 pm",
        "02:30:00 aM",
        "11:59:59 PM",
        "00:10:00 AM",
        "13:00:00 PM",
        "01:00:00PM",
    ]
    month_first_dates = ["03/09/2025", "12/31/1969", "02/29/2025", "3/5/2025"]
    twelve_hour_cases = [
        f"{date} {time}" for date in month_first_dates for time in times
    ]
    day_first_dates = [
        "05-Mar-2025",
        "05-jul-2025",
        "31-DEC-1969",
        "30-Feb-2025",
        "05-Mrz-2025",
    ]
    zones = ["UTC", "GMT", "CET", "JST", "EST", "cet", "PST", "CEST", "CET "]
    timezone_cases = [
        f"{date} {time} {zone}"
        for date in day_first_dates
        for time in ("14:07:09.250", "24:00:00.000")
        for zone in zones
    ]
    rounding_cases = [
        "2025-06-30 11:59:30.9",
        "2025-06-30 12:00:30",
        "2025-06-30 12:00:29.999999",
        "2025-06-30 11:58:30",
    ]
    return [
        (str(n), text)
        for n, text in enumerate(
            [
                *EDGE_CASE_TIMESTAMP_STRINGS,
                *twelve_hour_cases,
                *timezone_cases,
                *rounding_cases,
            ]
        )
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Return generated rows for each plant table, keyed by table name."""
    rng = _DirtyDataGenerator(seed)
    telemetry = rng.with_copies(
        [_make_reading(rng) for _ in range(1500)], hot_copies=300
    )
    process_sensors = rng.with_copies(
        [_make_process_reading(rng) for _ in range(900)], hot_copies=50
    )
    names = [
        None,
        (None, None, None),
        *(tuple(rng.choices(EDGE_CASE_NAMES, k=3)) for _ in range(20)),
    ]
    return {
        "telemetry": [*telemetry, (None,) * 6],
        "telemetry_lines": _make_lines(rng, telemetry),
        "sensor_messages": _make_messages(rng),
        "csv_messages": [_make_csv_message(rng, offset) for offset in range(600)],
        "stored_readings": [_make_stored_reading(rng, index) for index in range(900)],
        "iot_documents": [_make_document(rng, f"d{index}") for index in range(80)],
        "iot_updates": rng.with_copies(
            [_make_update(rng, index) for index in range(200)], hot_copies=20
        ),
        "shop_floor": rng.with_copies(
            [_make_event(rng, index) for index in range(600)], hot_copies=300
        ),
        "process_sensors": [*process_sensors, (None,) * 13],
        "staff": [(rng.name(), rng.choice(names), rng.name()) for _ in range(60)],
        "clock_texts": _make_clock_texts(),
    }
