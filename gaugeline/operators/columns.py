"""Select, rename, derive and reshape columns."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.functions.values import Sql, literal, quoted, struct_of


def select_columns(
    df: DataFrame, columns: Sequence[str | Column], pattern: str | None = None
) -> DataFrame:
    """Select the given columns, followed in schema order by any others whose name fully matches ``pattern``."""
    selected_names = {column for column in columns if isinstance(column, str)}
    matching_names = [
        name
        for name in df.columns
        if pattern and name not in selected_names and re.fullmatch(pattern, name)
    ]
    return df.select(
        [
            quoted(column) if isinstance(column, str) else column
            for column in (*columns, *matching_names)
        ]
    )


def select_nested(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Select structs and nested fields by dotted path, such as ``name.firstname``."""
    return df.select([".".join(map(quoted, path.split("."))) for path in paths])


def expand_struct(df: DataFrame, struct_column: str) -> DataFrame:
    """Select each field of a struct as a top-level column; a null struct yields nulls."""
    return df.selectExpr(f"{quoted(struct_column)}.*")


def rename_and_drop(
    df: DataFrame, renames: Mapping[str, str], columns_to_drop: Sequence[str] = ()
) -> DataFrame:
    """Rename and drop columns, ignoring names that are not in the schema."""
    remaining_columns = [name for name in df.columns if name not in columns_to_drop]
    return df.selectExpr(
        *(
            f"{quoted(name)} AS {quoted(renames.get(name, name))}"
            for name in remaining_columns
        )
    )


def filter_rows(
    df: DataFrame, condition: Sql, columns: Sequence[str] | None = None
) -> DataFrame:
    """Filter rows by a SQL condition and optionally select a subset of columns.

    Predicates are pushed down to the scan, except those on floating-point columns where NaN could
    satisfy the condition. NaN sorts above every number, but many Parquet writers omit it from
    their statistics, so the scan would skip row groups whose only matches are NaN.
    """
    nan_sensitive_columns = [
        name
        for name, dtype in df.dtypes
        if dtype in ("float", "double") and _can_match_nan(df, name, condition)
    ]
    filtered_df = with_columns(
        df,
        **{
            name: f"nanvl({quoted(name)}, {quoted(name)})"
            for name in nan_sensitive_columns
        },
    ).filter(condition)
    return filtered_df if columns is None else select_columns(filtered_df, columns)


def _can_match_nan(df: DataFrame, column: str, condition: Sql) -> bool:
    """Return False if the optimizer can prove that no row satisfies the condition when the column is NaN."""
    if df.isStreaming:
        return True
    nan_df = with_columns(df, **{column: "double('NaN')"}).filter(condition)
    max_rows = nan_df._jdf.queryExecution().optimizedPlan().maxRows()
    return max_rows.isEmpty() or max_rows.get() > 0


def cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast columns to the types in a DDL schema, leaving columns outside the schema unchanged."""
    target_types = {
        field.name.lower(): field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    columns_to_cast = [name for name in df.columns if name.lower() in target_types]
    return with_columns(
        df,
        **{
            name: f"cast({quoted(name)} AS {target_types[name.lower()]})"
            for name in columns_to_cast
        },
    )


def with_columns(df: DataFrame, /, **expressions: Sql) -> DataFrame:
    """Add or replace columns in a single projection."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_columns_evaluated_once(df: DataFrame, /, **expressions: Sql) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    The optimizer inlines an ordinary column's expression into every filter that references it.
    Generators act as an optimization barrier, so the values pass through a single-row generator.
    """
    staging_names = {name: f"_staged_{index}" for index, name in enumerate(expressions)}
    staged_df = with_columns(
        df,
        **{staging_names[name]: expression for name, expression in expressions.items()},
    )
    return staged_df.selectExpr(
        "*", f"inline(array({struct_of(**staging_names)}))"
    ).drop(*staging_names.values())


def stack_rows(
    df: DataFrame,
    id_columns: Sequence[str],
    label_column: str,
    exprs_by_label: Mapping[str, Mapping[str, Sql]],
) -> DataFrame:
    """Unpivot each row into one row per label, containing the ID columns, the label and its values."""
    structs = ", ".join(
        struct_of(**{label_column: literal(label)}, **exprs)
        for label, exprs in exprs_by_label.items()
    )
    return df.selectExpr(*map(quoted, id_columns), f"inline(array({structs}))")
