"""End-to-end plant pipeline: process files, topics, process readings and shop-floor events in sequential stages."""

import logging
import time
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.values import literal, named_columns
from gaugeline.jobs.loads import screen_process_readings
from gaugeline.operators.decoding import decode_telemetry_lines
from gaugeline.operators.orders import with_previous_event, normalize_events
from gaugeline.sinks.tables import AppendTable, SnapshotTable
from gaugeline.sources.streams import stream_table
from gaugeline.sources.tables import read_table
from gaugeline.streaming.ingest import ingest_topics
from gaugeline.streaming.runner import Run
from gaugeline.streaming.telemetry import store_running_profiles

logger = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline stage that reads one table, writes to its own directory and returns the stored result."""

    name: str
    table: str
    read: Callable[[SparkSession, str, str], DataFrame]
    store: Callable[[DataFrame, str], DataFrame]


def _profile_files(lines: DataFrame, folder: str) -> DataFrame:
    snapshots = AppendTable(lines.sparkSession, f"{folder}/result")
    store_running_profiles(
        decode_telemetry_lines(lines), snapshots, Run(f"{folder}/progress")
    ).awaitTermination()
    return snapshots.read_last_write()


def _ingest_topics(messages: DataFrame, folder: str) -> DataFrame:
    result_table = AppendTable(messages.sparkSession, f"{folder}/result")
    ingest_topics(messages, result_table, Run(f"{folder}/progress")).awaitTermination()
    return result_table.read()


def _replace(df: DataFrame, folder: str) -> DataFrame:
    result_table = SnapshotTable(df.sparkSession, f"{folder}/result")
    result_table.write(df)
    return result_table.read()


def _ingest_process_readings(readings: DataFrame, folder: str) -> DataFrame:
    return _replace(screen_process_readings(readings), folder)


def _link_events(events: DataFrame, folder: str) -> DataFrame:
    return _replace(with_previous_event(normalize_events(events)), folder)


STAGES = (
    Stage("file_profile", "telemetry_lines", stream_table, _profile_files),
    Stage("topic_ingest", "sensor_messages", stream_table, _ingest_topics),
    Stage("batch_ingest", "process_sensors", read_table, _ingest_process_readings),
    Stage("transform", "shop_floor", read_table, _link_events),
)
STAGE_NAMES = tuple(stage.name for stage in STAGES)


def run_plant(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    stages: Sequence[str] = STAGE_NAMES,
) -> DataFrame:
    """Run the selected stages in pipeline order and return the input and output row counts of each.

    The run stops at the first failed stage. When rerun with the same ``output_dir``, streaming
    stages resume from their checkpoints and batch stages overwrite their results.
    """
    if not stages or not set(stages) <= set(STAGE_NAMES):
        raise ValueError(
            f"choose stages among {', '.join(STAGE_NAMES)}, not {list(stages)}"
        )
    reports = []
    for stage_no, stage in enumerate(STAGES, start=1):
        if stage.name not in stages:
            continue
        start_time = time.monotonic()
        output_df = stage.store(
            stage.read(spark, data_dir, stage.table), f"{output_dir}/{stage.name}"
        )
        logger.info("stage %s took %.1f s", stage.name, time.monotonic() - start_time)
        reports.append(
            _count_stage_rows(
                stage_no,
                stage.name,
                read_table(spark, data_dir, stage.table),
                output_df,
            )
        )
    return reduce(DataFrame.union, reports)


def _count_stage_rows(
    stage_no: int, name: str, input_df: DataFrame, output_df: DataFrame
) -> DataFrame:
    tagged_df = input_df.selectExpr("false AS stored").union(
        output_df.selectExpr("true AS stored")
    )
    return tagged_df.agg(
        *named_columns(
            stage_no=str(stage_no),
            stage=literal(name),
            rows_in="count_if(NOT stored)",
            rows_out="count_if(stored)",
        )
    )
