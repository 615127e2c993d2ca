"""Queries for the read service: document pagination and time range filtering."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame

from gaugeline.functions.values import Sql, literal, named_columns, quoted
from gaugeline.operators.columns import with_columns
from gaugeline.operators.ordering import latest_first_order, with_row_numbers
from gaugeline.plant import DOCUMENT_BASE_URL

PAGE_SIZE = 10

# Format of time range bounds and document timestamps: YYYYMMDDHHMMSS.
_STAMP_FORMAT = "%Y%m%d%H%M%S"


@dataclass(frozen=True)
class Span:
    """A UTC time range with exclusive bounds, each formatted as ``YYYYMMDDHHMMSS``."""

    start_stamp: str
    end_stamp: str

    @classmethod
    def parse(cls, text: str) -> Self:
        """Read a request such as ``20250301060000to20250301180000``; raises ValueError otherwise."""
        match = re.fullmatch(r"([0-9]{14})to([0-9]{14})", text)
        if not match:
            raise ValueError(
                f"a span has the form YYYYMMDDHHMMSStoYYYYMMDDHHMMSS, not {text!r}"
            )
        time_range = cls(*match.groups())
        if time_range.start > time_range.end:
            raise ValueError(f"the span {text!r} ends before it starts")
        return time_range

    @property
    def start(self) -> datetime:
        """The lower bound as a datetime."""
        return datetime.strptime(self.start_stamp, _STAMP_FORMAT)

    @property
    def end(self) -> datetime:
        """The upper bound as a datetime."""
        return datetime.strptime(self.end_stamp, _STAMP_FORMAT)

    def contains(self, stamp: Sql) -> Sql:
        """Build a predicate that tests whether a ``YYYYMMDDHHMMSS`` integer is strictly between the bounds."""
        return f"{stamp} > {int(self.start_stamp)} AND {stamp} < {int(self.end_stamp)}"


def _require_page_size(page_size: int) -> None:
    if page_size < 1:
        raise ValueError(f"a page holds at least one row, not {page_size}")


def get_first_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` sorted rows, numbered by ``position``. Each task keeps only its local top N."""
    _require_page_size(limit)
    sort_struct = f"struct({', '.join(map(quoted, order_by))}, struct(*) AS _row)"
    page_df = (
        df.orderBy(*map(quoted, order_by))
        .limit(limit)
        .agg(*named_columns(entries=f"sort_array(collect_list({sort_struct}))"))
    )
    return page_df.selectExpr("posexplode(entries._row)").selectExpr(
        "pos + 1 AS position", "col.*"
    )


def with_links(documents: DataFrame, base_url: str = DOCUMENT_BASE_URL) -> DataFrame:
    """Add each document's ``url``, which is null when ``public_id`` is null."""
    return with_columns(documents, url=f"{literal(base_url)} || public_id")


def get_first_page(
    documents: DataFrame, page_size: int = PAGE_SIZE, base_url: str = DOCUMENT_BASE_URL
) -> DataFrame:
    """Return the first page of documents by ``doc_id``, adding URLs and dropping internal storage fields."""
    return with_links(get_first_rows(documents, ["doc_id"], page_size), base_url).drop(
        "doc_id", "update_time"
    )


def get_page_in_range(
    documents: DataFrame,
    time_range: Span,
    page_size: int = PAGE_SIZE,
    base_url: str = DOCUMENT_BASE_URL,
) -> DataFrame:
    """Return the earliest page of documents strictly within a time range, adding URLs and dropping ``doc_id``."""
    in_range_df = documents.filter(time_range.contains("stamp"))
    return with_links(
        get_first_rows(in_range_df, ["stamp", "doc_id"], page_size), base_url
    ).drop("doc_id")


def all_pages(
    documents: DataFrame, time_range: Span, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate documents strictly within a time range, newest first, replacing ``doc_id`` with ``position`` and ``page``."""
    _require_page_size(page_size)
    numbered_df = with_row_numbers(
        documents.filter(time_range.contains("stamp")),
        latest_first_order("stamp", "machine", "doc_id"),
    )
    output_columns = [quoted(name) for name in documents.columns if name != "doc_id"]
    return numbered_df.selectExpr(
        "position", f"(position - 1) DIV {page_size} + 1 AS page", *output_columns
    )
