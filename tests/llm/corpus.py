"""Helpers for building small test corpora. All texts are synthetic, including the deliberate edge cases."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources.tables import create_literal_table

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  leading and trailing  \n",
    "no break space \x00 nul\x1fsep \u0085next",
    "Ünïcödé 烘焙 😀😀 é İß",
    "line\nline\r\nline\n\n \nline",
    "x" * 5000,
    "again " * 90,
]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    """Generate sentences of synthetic words. With the default vocabulary size, different seeds share no phrases."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni po su".split()
    words = [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_words(text: str, positions: Sequence[int], prefix: str) -> str:
    """Replace the word at each given position with ``prefix`` followed by that position."""
    return " ".join(
        f"{prefix}{position}" if position in positions else word
        for position, word in enumerate(words_of(text))
    )


def make_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to three partitions."""
    return create_literal_table(spark, rows, schema).coalesce(3)


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs."""
    return make_dataframe(spark, list(enumerate(texts)))


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect one column as a list, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()
