"""Merge record versions into one row per key, using map-side partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugeline.functions.aggregates import last_non_null
from gaugeline.functions.values import Sql, named_columns, quoted


def latest_rows(
    versions: DataFrame, key: Sequence[str], columns: Sequence[str], order: Sql
) -> DataFrame:
    """Return ``columns`` from each key's latest version by ``order``, including null values."""
    row_struct = f"struct({', '.join(map(quoted, columns))})"
    latest_df = versions.groupBy(*map(quoted, key)).agg(
        *named_columns(_latest=f"max_by({row_struct}, {order})")
    )
    return latest_df.select(*map(quoted, key), "_latest.*")


def latest_fields(
    versions: DataFrame, key: Sequence[str], columns: Sequence[str], order: Sql
) -> DataFrame:
    """Return the latest non-null value of each column per key, according to ``order``."""
    agg_exprs = {name: last_non_null(quoted(name), order) for name in columns}
    return versions.groupBy(*map(quoted, key)).agg(*named_columns(**agg_exprs))
