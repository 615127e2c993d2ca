"""Monitor the residuals between observed vibration and each machine's stored model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.aggregates import weighted_mean
from gaugeline.functions.values import named_columns
from gaugeline.models.machines import filter_complete_readings, regression_prediction
from gaugeline.operators.cleaning import filter_valid_timestamps
from gaugeline.operators.columns import with_columns
from gaugeline.operators.skew import LookupTable
from gaugeline.plant import MEASURES
from gaugeline.sinks import Sink
from gaugeline.sinks.tables import KeyedTable, SnapshotTable
from gaugeline.storage import materialize
from gaugeline.streaming.runner import MicroBatch, Run

_REPORT_KEY = ["machine_id", "date"]
_REPORT_SCHEMA = "machine_id string, date date, readings bigint, avg_vibration double, avg_predicted double, rmse double"


def _aggregate_by_day(parts: DataFrame) -> DataFrame:
    means = {
        name: weighted_mean(name, "readings")
        for name in ("avg_vibration", "avg_predicted")
    }
    rmse = f"sqrt({weighted_mean('rmse * rmse', 'readings')})"
    return parts.groupBy(*_REPORT_KEY).agg(
        *named_columns(readings="sum(readings)", **means, rmse=rmse)
    )


def open_residual_report(spark: SparkSession, path: str) -> KeyedTable:
    """Open the residual report table, which merges new metrics into one row per machine and day."""
    return KeyedTable(
        spark,
        path,
        _REPORT_KEY,
        _REPORT_SCHEMA,
        combine=_aggregate_by_day,
        partitions=["date"],
    )


def monitor_vibration(
    telemetry: DataFrame, model_path: str, sink: Sink, runner: Run
) -> StreamingQuery:
    """Score incoming readings with stored ``fit_regressions`` models and update an ``open_residual_report`` table.

    The models are copied when the job starts, so they can be retrained while it runs. The stream is stateless,
    and a late reading updates its day's row. A machine without a model has a null prediction and RMSE.
    """
    models = LookupTable(
        materialize(SnapshotTable(telemetry.sparkSession, model_path).read(), "models"),
        "machine_id",
    )
    prediction = regression_prediction()

    def score_batch(batch: MicroBatch) -> None:
        metrics = {
            "avg_vibration": "vibration",
            "avg_predicted": prediction,
            "rmse": f"abs(vibration - {prediction})",
        }
        sink.write(
            _aggregate_by_day(
                with_columns(
                    models.join_to(batch.rows, "left"), readings="1L", **metrics
                )
            ),
            batch.token,
        )

    return runner.each_batch(
        filter_valid_timestamps(filter_complete_readings(telemetry)).select(
            *_REPORT_KEY, *MEASURES
        ),
        score_batch,
    )
