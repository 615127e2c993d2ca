"""Strict parsing of comma-separated lines.

Spark's CSV reader trims numeric fields and accepts ``1.5d`` or ``Inf`` as numbers. Device lines are validated
more strictly, so a number followed by a unit or error message is never accepted as a reading.
"""

from gaugeline.functions.values import Sql, literal, only_if

# Matches a comma and the following field. Commas inside double quotes are not delimiters.
_FIELD_PATTERN = literal(r',((?:[^,"]++|"[^"]*+"?)*+)')
# A string limited to these characters casts successfully if and only if it is a decimal number.
_NUMERIC_CHARS_PATTERN = literal(r"\A[0123456789.eE+-]+\z")
_COUNTER_PATTERN = literal(r"\A\d{1,18}\z")


def split_fields(line: Sql) -> Sql:
    """Split a line on commas outside double quotes, preserving the quotes."""
    return f"""if(contains({line}, '"'), regexp_extract_all(',' || {line}, {_FIELD_PATTERN}), split({line}, ','))"""


def field_text(fields: Sql, index: int) -> Sql:
    """Return the field at ``index`` without its enclosing quotes, or null if it is empty or missing."""
    field = f"get({fields}, {index})"
    unquoted = only_if(
        f"length({field}) > 2", f"substr({field}, 2, length({field}) - 2)"
    )
    return f"""CASE
        WHEN startswith({field}, '"') AND {field} LIKE '"%"' THEN {unquoted}
        WHEN {field} != '' THEN {field}
    END"""


def parse_measure(text: Sql) -> Sql:
    """Parse a decimal number or ``NaN`` as a double, returning null for any other input."""
    return only_if(
        f"{text} RLIKE {_NUMERIC_CHARS_PATTERN} OR {text} = 'NaN'",
        f"try_cast({text} AS double)",
    )


def parse_counter(text: Sql) -> Sql:
    """Parse 1 to 18 digits as a bigint, returning null for any other input."""
    return only_if(f"{text} RLIKE {_COUNTER_PATTERN}", f"try_cast({text} AS bigint)")
