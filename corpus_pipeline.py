"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output and the data directory.
All stages except the last preserve their input columns, regardless of column names. Every stage
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import byte_bpe, frames
from gaugeline.llm.decontamination import find_benchmark_passages
from gaugeline.llm.near_duplicates import JaccardJoin
from gaugeline.llm.quality_rules import apply_quality_rules
from gaugeline.llm.queries import ENCODING_RANKS, read_corpus_table
from gaugeline.llm.substrings import remove_repeated_passages
from gaugeline.llm.vocabularies import tokenizer_file


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the ID and text, and nest the input row in a struct to avoid collisions with output columns."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_rows(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule or have null or empty text. Duplicates are kept or dropped together."""
    return _unpack_rows(apply_quality_rules(_pack_rows(docs)).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first row of each group ordered by ID, then text.

    Null IDs sort last. Documents with no words are never grouped and are all kept.
    """
    return JaccardJoin().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 20 or more words, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Null and empty texts are unchanged, null IDs sort
    last, and rows with the same ID and text are not treated as repeats of each other.
    """
    deduped_df = remove_repeated_passages(_pack_rows(docs), measure_longest=False)
    remaining_df = _unpack_rows(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    )
    return remaining_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share an n-gram with a benchmark item. Null and empty texts are kept."""
    flagged_df = find_benchmark_passages(
        _pack_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_rows(flagged_df.filter("NOT contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``token_ids`` and ``n_tokens`` columns. Null text produces no tokens."""
    return byte_bpe.encode_texts(
        docs, byte_bpe.vocabulary_from_ranks(tokenizer_file(ENCODING_RANKS))
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = frames.keep(stage(spark, docs, sf_dir), name)
    return docs
