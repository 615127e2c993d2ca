"""Output sinks. They share a common ``write`` interface, so any job can write to any sink."""

from typing import Protocol

from pyspark.sql import DataFrame


class Sink(Protocol):
    """A destination for batch writes."""

    def write(self, df: DataFrame, token: str | None = None) -> None:
        """Write a batch, raising on failure. A batch replayed after a crash has the same idempotency token."""
