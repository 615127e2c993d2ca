"""Retention job that limits the size of the readings table by rolling old documents up into hourly summaries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas, storage
from gaugeline.functions.aggregates import weighted_mean
from gaugeline.functions.times import HOUR, floor_time, instant
from gaugeline.functions.values import finite_or_null, is_finite, named_columns, only_if
from gaugeline.operators.columns import with_columns
from gaugeline.operators.skew import null_safe_semi_join
from gaugeline.plant import MAIN_FEEDS
from gaugeline.sinks.tables import AppendTable

_MEASURES = [feed.measure for feed in MAIN_FEEDS]
# Summary rows also hold a document count and a value count per measure. Raw documents lack these columns.
_TIERED_SCHEMA = ", ".join(
    [
        schemas.STORED_READINGS,
        "documents bigint",
        *(f"n_{name} bigint" for name in _MEASURES),
    ]
)
_IS_SUMMARY = "documents IS NOT NULL"


def expire_readings(spark: SparkSession, path: str, cutoff: datetime) -> None:
    """Replace stored documents older than ``cutoff`` with one summary per machine and hour.

    Only files containing an expired document or a summary to update are rewritten. Deletes and summary
    updates happen in the same write, so an interrupted run can be retried without double counting.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"there is no collection in {path}")
    table = AppendTable(spark, path, _TIERED_SCHEMA)
    is_expired = f"NOT {_IS_SUMMARY} AND event_time IS NOT NULL AND event_time < {instant(cutoff)}"
    hour = named_columns(event_time=floor_time("event_time", HOUR))

    def find_affected_rows(stored_df: DataFrame) -> DataFrame:
        expired_df = stored_df.filter(is_expired)
        return expired_df.union(
            null_safe_semi_join(
                stored_df.filter(_IS_SUMMARY),
                expired_df.select("machine", *hour).distinct(),
            )
        )

    def roll_up_hourly(stored_df: DataFrame) -> DataFrame:
        aggregations = {"documents": "sum(coalesce(documents, 1))"}
        for name in _MEASURES:
            weight = only_if(is_finite(name), f"coalesce(n_{name}, 1)")
            aggregations |= {
                name: weighted_mean(finite_or_null(name), weight),
                f"n_{name}": f"sum({weight})",
            }
        should_roll_up = f"({_IS_SUMMARY} OR {is_expired})"
        summaries = (
            stored_df.filter(should_roll_up)
            .groupBy("machine", *hour)
            .agg(*named_columns(**aggregations))
        )
        return stored_df.filter(f"NOT {should_roll_up}").unionByName(
            summaries, allowMissingColumns=True
        )

    table.rewrite(table.read(), find_affected_rows, roll_up_hourly)


def read_tiers(spark: SparkSession, path: str) -> DataFrame:
    """Read the readings table with ``tier`` set to ``raw`` for documents and ``hourly`` for summaries."""
    stored_df = AppendTable(spark, path, _TIERED_SCHEMA).read()
    tiered_df = with_columns(
        stored_df,
        tier=f"if({_IS_SUMMARY}, 'hourly', 'raw')",
        documents="coalesce(documents, 1)",
    )
    return tiered_df.select(
        "tier", "doc_id", "machine", "event_time", "documents", *_MEASURES
    )
