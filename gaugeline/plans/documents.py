"""Queries on the stored document collections."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.formats import JSON_LINES
from gaugeline.jobs import documents, retention
from gaugeline.operators.cleaning import deduplicate_documents
from gaugeline.operators.lookups import PAGE_SIZE, Span
from gaugeline.operators.ordering import latest_first_order, with_row_numbers
from gaugeline.operators.profiles import summarize_document_schemas
from gaugeline.operators.timeseries import align_as_of
from gaugeline.plans.workspace import Workspace
from gaugeline.plant import DOCUMENT_BASE_URL
from gaugeline.sinks.tables import wide_column_table
from gaugeline.sources.files import read_documents
from gaugeline.sources.replay import write_scratch_files
from gaugeline.sources.tables import read_table, table_path
from gaugeline.streaming.serving import publish_minute_means
from gaugeline.streaming.views import MINUTE_REPORT


def document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents, upsert the pending updates and return the collection."""
    workspace = Workspace(spark)
    collection = documents.document_collection(spark, workspace.path("documents"))
    collection.write(read_table(spark, data_dir, "iot_documents"))
    documents.upsert_documents(
        read_table(spark, data_dir, "iot_updates"),
        collection,
        workspace.table("rejects"),
    )
    return collection.read()


def keyed_table_append(
    spark: SparkSession, data_dir: str, keyspace: str = "plant", name: str = "readings"
) -> DataFrame:
    """Append the stored readings to a wide-column table keyed by machine and time."""
    workspace = Workspace(spark)
    table = wide_column_table(
        spark, workspace.path("keyspaces"), keyspace, name, documents.READING_KEY
    )
    documents.append_readings(
        read_table(spark, data_dir, "stored_readings"),
        table,
        workspace.table("rejects"),
    )
    return table.read()


def document_first_page(
    spark: SparkSession,
    data_dir: str,
    size: int = PAGE_SIZE,
    base_url: str = DOCUMENT_BASE_URL,
) -> DataFrame:
    """Return the read service's list response: the first page of documents with their links."""
    collection = read_table(spark, data_dir, "iot_documents")
    return documents.write_list_response(
        collection, Workspace(spark).path("answer"), size, base_url
    )


def document_range_lookup(
    spark: SparkSession, data_dir: str, span: str = "20250301060000to20250301180000"
) -> DataFrame:
    """Return the read service's range response: the first page of documents in ``span`` (bounds exclusive)."""
    collection = read_table(spark, data_dir, "iot_documents")
    return documents.write_range_response(
        collection, span, Workspace(spark).path("answer")
    )


def live_report_serving(
    spark: SparkSession,
    data_dir: str,
    span: str = "20250307060000to20250309180000",
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Stream per-minute means into the read service's collection, then paginate a time range, newest first."""
    Span.parse(span)
    workspace = Workspace(spark)
    collection = documents.document_collection(spark, workspace.path("documents"))
    collection.write(read_table(spark, data_dir, "iot_documents"))
    messages = MINUTE_REPORT.subscribe(spark, table_path(data_dir, "sensor_messages"))
    publish_minute_means(messages, collection, workspace.run).awaitTermination()
    return documents.write_paginated_response(
        collection.read(), span, workspace.path("answer"), size
    )


def mixed_collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents with different fields as one table and summarize their distinct schemas."""
    collection_path = write_scratch_files(
        read_table(spark, data_dir, "stored_readings", spread=True), JSON_LINES
    )
    return summarize_document_schemas(
        read_documents(spark, collection_path, schemas.STORED_READINGS)
    )


def json_document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents as JSON Lines and read them back."""
    return Workspace(spark).stored(
        read_table(spark, data_dir, "iot_documents", spread=True), JSON_LINES
    )


def readings_latest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add row numbers to the stored readings in descending event-time order."""
    return with_row_numbers(
        read_table(spark, data_dir, "stored_readings"),
        latest_first_order("event_time", "doc_id"),
    )


def replay_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings without the duplicates that restarts inserted under new keys."""
    return Workspace(spark).stored(
        deduplicate_documents(read_table(spark, data_dir, "stored_readings"))
    )


def readings_retention(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: datetime = datetime(2025, 2, 25, 9, 40),
    second_cutoff: datetime = datetime(2025, 3, 3),
) -> DataFrame:
    """Write the readings, roll up those before each cutoff into hourly summaries, and return both tiers."""
    collection = Workspace(spark).collection("readings")
    collection.write(read_table(spark, data_dir, "stored_readings"))
    for cutoff in (first_cutoff, second_cutoff):
        retention.expire_readings(spark, collection.path, cutoff)
    return retention.read_tiers(spark, collection.path)


def readings_as_of_alignment(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = 60
) -> DataFrame:
    """As-of join each temperature to its machine's latest humidity and pressure within ``tolerance_seconds``."""
    readings = read_table(spark, data_dir, "stored_readings")
    return align_as_of(
        readings, "temperature", ["humidity", "pression"], tolerance_seconds
    )
