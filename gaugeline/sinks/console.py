"""Console sink for monitoring a stream."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline import storage
from gaugeline.functions.payloads import EXACT_TIMES
from gaugeline.sinks import Sink


@dataclass(frozen=True)
class Console:
    """Prints each batch's row count and its rows as JSON Lines, then optionally forwards it to another sink.

    All rows are printed unless ``max_rows`` is set. Spark's built-in console sink collects the whole
    batch on the driver before printing; this sink fetches one partition at a time.
    """

    max_rows: int | None = None
    then: Sink | None = None

    def write(self, df: DataFrame, token: str | None = None) -> None:
        """Print one batch and forward it to the downstream sink, if any."""
        with storage.cached(df):
            print(f"{df.count()} rows" + (f" in batch {token}" if token else ""))
            display_df = df if self.max_rows is None else df.limit(self.max_rows)
            json_lines = display_df.select(
                F.to_json(F.struct("*"), {**EXACT_TIMES, "ignoreNullFields": "false"})
            )
            for (line,) in json_lines.toLocalIterator():
                print(line)
            if self.then:
                self.then.write(df, token)
