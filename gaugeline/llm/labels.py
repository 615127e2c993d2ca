"""Split documents into training and holdout sets, and sample labelled documents for training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import frames


def is_held_out(folds: int) -> Column:
    """Flag rows where the CRC-32 of the ``doc_id`` string modulo ``folds`` is 1. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        1
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents as ``text``, ``label`` and a deterministic sampling hash, ``draw``.

    Only labels 0 and 1 are used, and ids with conflicting labels are dropped. Each id contributes its
    minimum text, and rows are deduplicated by text and label. Null ids and null texts are excluded.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    candidates = label_ranges.filter(
        "doc_id IS NOT NULL AND label = highest"
    ).withColumn("draw", F.xxhash64("doc_id"))
    sampled_labels = F.broadcast(candidates.orderBy("draw").limit(max_rows))
    texts = documents.select("doc_id", frames.valid_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    text_per_id = (
        texts.groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
        .filter("text IS NOT NULL")
    )
    return text_per_id.groupBy("text", "label").agg(F.min("draw").alias("draw"))
