"""Timestamp parsing and arithmetic.

All functions use UTC regardless of the session time zone. Parsers return null instead of
raising when the input is not a valid timestamp in exactly the expected format.
"""

from datetime import UTC, date, datetime

from gaugeline.functions.values import Sql, literal, only_if

# Durations in microseconds, matching Spark's timestamp precision.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Time zone abbreviations emitted by controllers. These are fixed offsets with no daylight saving time.
ZONE_OFFSETS = {
    "UTC": "+00:00",
    "GMT": "+00:00",
    "CET": "+01:00",
    "JST": "+09:00",
    "EST": "-05:00",
}

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_DATETIME_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d {_TIME_PATTERN}"


def _parse_if_matches(text: Sql, regex: str, parse_expr: Sql) -> Sql:
    anchored_regex = literal(rf"\A{regex}\z")
    return only_if(f"{text} RLIKE {anchored_regex}", parse_expr)


def parse_datetime(text: Sql) -> Sql:
    """Parse ``yyyy-MM-dd HH:mm:ss``."""
    return _parse_if_matches(
        text,
        _DATETIME_PATTERN,
        f"timestamp_seconds(unix_timestamp(try_cast({text} AS timestamp_ntz)))",
    )


def parse_precise_time(text: Sql) -> Sql:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits."""
    return _parse_if_matches(
        text,
        _DATETIME_PATTERN + r"(?:\.\d{1,6})?",
        f"try_cast({text} || 'Z' AS timestamp)",
    )


def parse_with_pattern(text: Sql, pattern: str, offset: Sql = "'Z'") -> Sql:
    """Parse a timestamp using a Spark datetime pattern with no time zone. ``offset`` defaults to UTC."""
    return f"try_to_timestamp({text} || ' ' || {offset}, {literal(f'{pattern} XXX')})"


def parse_twelve_hour_time(text: Sql) -> Sql:
    """Parse a month-first, 12-hour timestamp such as ``03/05/2025 02:07:09 PM``."""
    regex = rf"\d\d/\d\d/{_YEAR_PATTERN} {_TIME_PATTERN} [AaPp][Mm]"
    return _parse_if_matches(
        text, regex, parse_with_pattern(text, "MM/dd/yyyy hh:mm:ss a")
    )


def parse_zoned_time(text: Sql) -> Sql:
    """Read a time such as ``05-Mar-2025 14:07:09.250 CET`` in one of ``ZONE_OFFSETS``."""
    regex = rf"\d\d-[A-Za-z]{{3}}-{_YEAR_PATTERN} {_TIME_PATTERN}\.\d{{3}} [A-Z]+"
    offset_cases = " ".join(
        f"WHEN '{zone}' THEN '{offset}'" for zone, offset in ZONE_OFFSETS.items()
    )
    local_time = f"substring_index({text}, ' ', 2)"
    offset = f"CASE substring_index({text}, ' ', -1) {offset_cases} END"
    return _parse_if_matches(
        text, regex, parse_with_pattern(local_time, "dd-MMM-yyyy HH:mm:ss.SSS", offset)
    )


def parse_epoch(text: Sql) -> Sql:
    """Parse Unix epoch seconds with up to six fractional digits, preserving microsecond precision."""
    return _parse_if_matches(
        text,
        r"\d{1,10}(?:\.\d{1,6})?",
        f"timestamp_seconds(try_cast({text} AS decimal(16, 6)))",
    )


def instant(moment: date | datetime) -> Sql:
    """Return a timestamp literal. Dates map to midnight, and naive datetimes are treated as UTC."""
    if not isinstance(moment, datetime):
        moment = datetime(moment.year, moment.month, moment.day)
    return f"TIMESTAMP '{moment.replace(tzinfo=moment.tzinfo or UTC).isoformat()}'"


def floor_time(ts: Sql, interval_micros: int) -> Sql:
    """Round a timestamp down to a multiple of ``interval_micros``."""
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {interval_micros}))"


def utc_date(ts: Sql) -> Sql:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({ts}) / {DAY // SECOND})))"


def utc_hour(ts: Sql) -> Sql:
    """Return the UTC hour of the day, from 0 to 23."""
    return f"int(pmod(unix_micros({ts}), {DAY}) DIV {HOUR})"


def to_numeric_timestamp(ts: Sql) -> Sql:
    """Convert a timestamp to a ``YYYYMMDDHHMMSS`` integer."""
    second_of_hour = f"pmod(unix_seconds({ts}), {HOUR // SECOND})"
    time_part = f"{utc_hour(ts)} * 10000 + {second_of_hour} DIV 60 * 100 + {second_of_hour} % 60"
    date_part = f"year({utc_date(ts)}) * 10000L + month({utc_date(ts)}) * 100 + day({utc_date(ts)})"
    return f"(({date_part}) * 1000000 + {time_part})"


def seconds_between(start: Sql, end: Sql) -> Sql:
    """Return ``end`` minus ``start`` after truncating each to whole seconds."""
    return f"(unix_seconds({end}) - unix_seconds({start}))"


def millis_between(start: Sql, end: Sql) -> Sql:
    """Return ``end`` minus ``start`` after truncating each to whole milliseconds."""
    return f"(unix_millis({end}) - unix_millis({start}))"


def micros_between(start: Sql, end: Sql) -> Sql:
    """Return ``end`` minus ``start`` in microseconds."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def months_until(ts: Sql, end_date: Sql) -> Sql:
    """Return the months from a timestamp to the start of ``end_date``, rounded to eight decimal places.

    As in ``months_between``, the result is a whole number if both fall on the same day of the month
    or both are month ends. Otherwise the fractional part assumes a 31-day month.
    """
    months_between_dates = f"months_between({end_date}, {utc_date(ts)}, false)"
    months = f"{months_between_dates} - pmod(unix_micros({ts}), {DAY}) / {31 * DAY}"
    return f"if({months_between_dates} % 1 = 0, {months_between_dates}, rint(({months}) * 1e8) / 1e8)"
