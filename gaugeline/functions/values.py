"""Helpers for SQL identifiers, literals and scalar predicates."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Spark SQL expression string.
Sql = str


def quoted(name: str) -> Sql:
    """Quote a top-level column name so that dots are not treated as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> Sql:
    """Return ``text`` as an escaped SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def number(value: float) -> Sql:
    """Return ``value`` as a SQL double constant without loss of precision."""
    return f"double('{float(value)!r}')"


def named_columns(**expressions: Sql) -> list[Column]:
    """Build columns for ``select``, ``groupBy`` or ``agg``, aliasing each expression with its keyword."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def struct_of(**fields: Sql) -> Sql:
    """Build a struct using the keywords as field names."""
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def let(name: str, value: Sql, body: Sql) -> Sql:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def all_of(conditions: Iterable[Sql]) -> Sql:
    """Combine conditions with AND."""
    return "(" + " AND ".join(f"({condition})" for condition in conditions) + ")"


def all_not_null(*values: Sql) -> Sql:
    """Check that all values are non-null. NaN and empty strings count as non-null."""
    return all_of(f"{value} IS NOT NULL" for value in values)


def is_finite(*values: Sql) -> Sql:
    """Check that all values are finite numbers (not NaN or infinity). Supports predicate pushdown."""
    return all_of(
        f"{value} > double('-Infinity') AND {value} < double('Infinity')"
        for value in values
    )


def only_if(condition: Sql, value: Sql) -> Sql:
    """Return ``value`` if ``condition`` is true, otherwise null, which aggregates ignore."""
    return f"CASE WHEN {condition} THEN {value} END"


def finite_or_null(value: Sql) -> Sql:
    """Return ``value`` if it is finite, otherwise null."""
    return only_if(is_finite(value), value)


def has_text(value: Sql) -> Sql:
    """Return true for a non-null, non-empty string, otherwise false."""
    return f"({value} IS NOT NULL AND {value} != '')"
