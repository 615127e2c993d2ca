"""Strict parsing of JSON sensor payloads."""

from gaugeline.functions.times import parse_precise_time
from gaugeline.functions.values import Sql, let, literal, only_if, quoted, struct_of

# Spark's default timestamp format truncates to milliseconds and uses the session time zone.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_END_SENTINEL = "end_of_payload_5d1c7e"

# Standard payload prefix, up to the machine name. A single numeric field follows the name.
_STANDARD_PREFIX = '{"ts": "yyyy-MM-dd HH:mm:ss.SSSSSS", "machine_name": "'
# The name must not contain quotes, escapes, control characters or U+FFFD (the replacement for invalid UTF-8).
_STANDARD_LAYOUT_PATTERN = literal(
    r'\A\{"ts": "[1-9]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}", "machine_name": "[\]-\x{D7FF}#-\[ ]*", '
    r'"(?!ts")[a-z]+": -?(?!0\d)\d+(?:\.\d+)?\}\z'
)


def parse_reading(payload: Sql, value_field: str) -> Sql:
    """Decode a binary payload into ``struct<timestamp, machine, value>``.

    Values come from the JSON fields ``ts``, ``machine_name`` and ``value_field``. The struct is null
    unless the payload is exactly one UTF-8 JSON object. An individual field is null if it is missing,
    has the wrong JSON type, or is a name with an unpaired surrogate, which UTF-8 cannot encode.
    Standard-layout payloads take a substring fast path that is several times faster than JSON
    parsing. All others fall back to Spark's JSON parser, which rejects payloads with numbers
    longer than 1,000 digits or nesting about 1,000 levels deep.
    """
    is_standard = f"string({payload}) RLIKE {_STANDARD_LAYOUT_PATTERN}"
    return f"if({is_standard}, {_parse_standard_layout(payload, value_field)}, {_parse_any_layout(payload, value_field)})"


def _parse_standard_layout(payload: Sql, value_field: str) -> Sql:
    ts_start = _STANDARD_PREFIX.index("y")
    ts_end = _STANDARD_PREFIX.rindex("S") + 1
    ts_text = f"string(substring({payload}, {ts_start + 1}, {ts_end - ts_start}))"
    after_prefix = f"string(substring({payload}, {len(_STANDARD_PREFIX) + 1}))"
    value_text = f"substring_index(string(substring({payload}, 1, octet_length({payload}) - 1)), ' ', -1)"
    value_key = literal(f'"{value_field}":')
    return struct_of(
        timestamp=f"try_cast({ts_text} || 'Z' AS timestamp)",
        machine=f"""substring_index({after_prefix}, '"', 1)""",
        value=only_if(
            f"contains({after_prefix}, {value_key})",
            f"try_cast({value_text} AS double)",
        ),
    )


def _is_single_json_object(text: Sql) -> Sql:
    # from_json ignores anything after the first value. Wrap the payload in an array ending in a sentinel,
    # so trailing content either invalidates the array or shifts the sentinel. The schema has no other
    # fields because from_json tolerates syntax errors inside the fields it extracts.
    json_array = f"""'[' || {text} || ',{{"{_END_SENTINEL}":true}}]'"""
    items = f"from_json({json_array}, 'array<struct<{_END_SENTINEL}: boolean>>', {_STRICT_JSON})"
    return let(
        "items",
        items,
        f"size(items) = 2 AND get(items, 0) IS NOT NULL AND get(items, 1).{_END_SENTINEL}",
    )


def _has_malformed_name(payload: Sql, name: Sql) -> Sql:
    # The parser replaces an unpaired surrogate with "?". Detect this by reparsing the payload with
    # all surrogate escapes replaced and checking whether the name has fewer question marks.
    sanitized_payload = (
        f"regexp_replace(string({payload}), {literal(r'(?<=\\u)[dD][89a-fA-F]')}, '10')"
    )
    reparsed_name = f"from_json({sanitized_payload}, 'machine_name string', {_STRICT_JSON}).machine_name"
    return f"(contains({name}, '?') AND regexp_count({name}, '[?]') > regexp_count({reparsed_name}, '[?]'))"


def _parse_any_layout(payload: Sql, value_field: str) -> Sql:
    # A string field would coerce any JSON value to a string; a variant preserves the original type.
    schema = literal(f"ts string, machine_name variant, {quoted(value_field)} double")
    raw_name = "string(members.machine_name)"
    is_string = "schema_of_variant(members.machine_name) = 'STRING'"
    name = only_if(
        f"{is_string} AND NOT {_has_malformed_name(payload, raw_name)}", raw_name
    )
    reading = struct_of(
        timestamp=parse_precise_time("members.ts"),
        machine=name,
        value=f"members.{quoted(value_field)}",
    )
    return only_if(
        _is_single_json_object(f"try_validate_utf8(string({payload}))"),
        let(
            "members",
            f"from_json(string({payload}), {schema}, {_STRICT_JSON})",
            reading,
        ),
    )
