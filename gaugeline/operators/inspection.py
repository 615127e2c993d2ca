"""Type inference and profiling for tables of untyped string columns."""

from pyspark.sql import DataFrame

from gaugeline.functions.values import (
    Sql,
    finite_or_null,
    literal,
    named_columns,
    only_if,
    quoted,
)
from gaugeline.sources.tables import create_literal_table
from gaugeline.storage import materialize


def _matches_pattern(pattern: str) -> Sql:
    return f"text RLIKE {literal(rf'\A(?:{pattern})\z')}"


_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_NUMBER_PATTERN = r"[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|Inf|Infinity)|NaN"

# Candidate types in order of precedence. Each expression casts ``text``, or returns null if it cannot.
_CAST_EXPR_BY_TYPE = {
    "integer": only_if(
        _matches_pattern(r"[+-]?\d+"), "try_cast(text AS decimal(38, 0))"
    ),
    "number": only_if(
        _matches_pattern(_NUMBER_PATTERN), "try_cast(text AS double) + 0D"
    ),
    "timestamp": f"""unix_micros(try_cast(CASE
        WHEN {_matches_pattern(r"\d{4}-\d\d-\d\d")} THEN text || ' 00:00:00Z'
        WHEN {_matches_pattern(_LOCAL_TIME_PATTERN)} THEN text || 'Z'
        WHEN {_matches_pattern(rf"{_LOCAL_TIME_PATTERN}(?:Z|[+-]\d\d(?::?\d\d)?)")} THEN text
    END AS timestamp))""",
    "boolean": only_if("lower(text) IN ('true', 'false')", "lower(text)"),
    "text": "text",
}


def inspect_columns(df: DataFrame) -> DataFrame:
    """Profile each column: the first type that fits all values, null and distinct counts, and numeric range.

    Values are compared as the inferred type. All-null columns are text, and timestamps without a zone are UTC.
    The input is scanned once to count each column's distinct strings, and only those are analysed.
    """
    unpivoted_df = df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, df.columns))})) AS (index, text)"
    )
    value_counts = materialize(
        unpivoted_df.groupBy("index", "text").agg(*named_columns(n="count(*)")),
        "column-values",
    )
    type_checks = [
        only_if(f"every({cast_expr} IS NOT NULL)", literal(type_name))
        for type_name, cast_expr in _CAST_EXPR_BY_TYPE.items()
    ]
    inferred_df = (
        value_counts.filter("text IS NOT NULL")
        .groupBy("index")
        .agg(*named_columns(kind=f"coalesce({', '.join(type_checks)})"))
    )
    type_by_index = dict(inferred_df.collect())

    metadata_rows = [
        (index, name, type_by_index.get(index, "text"))
        for index, name in enumerate(df.columns)
    ]
    metadata_df = create_literal_table(
        df.sparkSession, metadata_rows, "index int, column_name string, kind string"
    )
    joined_df = value_counts.union(metadata_df.selectExpr("index", "NULL", "0")).join(
        metadata_df.hint("broadcast"), "index"
    )
    cast_branches = " ".join(
        f"WHEN {literal(type_name)} THEN string({cast_expr})"
        for type_name, cast_expr in _CAST_EXPR_BY_TYPE.items()
    )
    numeric_value = only_if(
        "kind IN ('integer', 'number')", finite_or_null("try_cast(text AS double)")
    )
    return joined_df.groupBy(
        *named_columns(position="index + 1"), "column_name", "kind"
    ).agg(
        *named_columns(
            total_rows="sum(n)",
            missing="sum(if(text IS NULL, n, 0))",
            distinct_values=f"count(DISTINCT CASE kind {cast_branches} END)",
            min_value=f"min({numeric_value})",
            max_value=f"max({numeric_value})",
        )
    )
