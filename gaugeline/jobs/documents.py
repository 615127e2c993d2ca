"""Bulk writes to keyed collections, and JSON responses for the read service."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline import schemas
from gaugeline.formats import JSON_LINES
from gaugeline.functions.values import has_text, named_columns, all_not_null
from gaugeline.operators.lookups import (
    PAGE_SIZE,
    Span,
    all_pages,
    get_first_page,
    get_page_in_range,
)
from gaugeline.operators.merging import latest_fields
from gaugeline.operators.ordering import sort_into_range_partitions
from gaugeline.plant import DOCUMENT_BASE_URL, MAIN_FEEDS
from gaugeline.sinks import Sink
from gaugeline.sinks.tables import KeyedTable, SnapshotTable

READING_KEY = ("machine", "event_time")


def document_collection(spark: SparkSession, path: str) -> KeyedTable:
    """Open the read service's document table at ``path``. Writes update only the fields they provide."""
    return KeyedTable(spark, path, ["doc_id"], schemas.DOCUMENTS, keep_fields=True)


def upsert_documents(updates: DataFrame, collection: Sink, reject_sink: Sink) -> None:
    """Upsert partial documents into a collection that is keyed by ``doc_id`` and preserves unset fields.

    Updates are first merged per document, ordered by ``update_time`` and ``update_id``, so redelivery
    and write order do not affect the result. Updates with a null key go to ``reject_sink``.
    """
    reject_sink.write(updates.filter("doc_id IS NULL"))
    fields = [name for name in updates.columns if name not in ("doc_id", "update_id")]
    valid_updates = updates.filter(all_not_null("doc_id"))
    collection.write(
        latest_fields(
            valid_updates, ["doc_id"], fields, "struct(update_time, update_id)"
        )
    )


def append_readings(readings: DataFrame, table: Sink, reject_sink: Sink) -> None:
    """Append stored readings to a wide-column table with the primary key ``READING_KEY``.

    If several documents set the same measure for a key, the highest ``doc_id`` takes precedence. Rows
    with an incomplete key go to ``reject_sink``.
    """
    has_key = f"{has_text('machine')} AND {all_not_null('event_time')}"
    reject_sink.write(readings.filter(f"NOT ({has_key})"))
    measures = [feed.measure for feed in MAIN_FEEDS]
    table.write(
        latest_fields(readings.filter(has_key), READING_KEY, measures, "doc_id")
    )


def write_list_response(
    documents: DataFrame,
    path: str,
    page_size: int = PAGE_SIZE,
    base_url: str = DOCUMENT_BASE_URL,
) -> DataFrame:
    """Write the first page of a collection as JSON documents and return the written rows."""
    return _write_response(get_first_page(documents, page_size, base_url), path)


def write_range_response(
    documents: DataFrame,
    range_spec: str,
    path: str,
    page_size: int = PAGE_SIZE,
    base_url: str = DOCUMENT_BASE_URL,
) -> DataFrame:
    """Write one JSON object with the requested ``range`` and its first page of documents as ``response``.

    Returns the written page.
    """
    time_range = Span.parse(range_spec)
    bounds = f"array('{time_range.start_stamp}', '{time_range.end_stamp}')"
    response_cols = named_columns(
        range=bounds, response="sort_array(collect_list(struct(*)))"
    )
    response_df = _write_response(
        get_page_in_range(documents, time_range, page_size, base_url).agg(
            *response_cols
        ),
        path,
    )
    return response_df.selectExpr("inline(response)")


def write_paginated_response(
    documents: DataFrame, range_spec: str, path: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Write all documents in a time range as paginated JSON, newest first, and return the written rows."""
    return _write_response(
        sort_into_range_partitions(
            all_pages(documents, Span.parse(range_spec), page_size), ["position"]
        ),
        path,
    )


def _write_response(df: DataFrame, path: str) -> DataFrame:
    response_table = SnapshotTable(df.sparkSession, path, file_format=JSON_LINES)
    response_table.write(df)
    return response_table.read()
