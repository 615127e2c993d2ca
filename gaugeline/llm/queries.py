"""Named corpus queries, each applying one operator with its standard settings to a full table.

Each query takes a Spark session and a data directory containing the ``TABLES`` as ``<name>.parquet``.
Queries report counts and hashes; call the operators directly to get texts, spans and token ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import byte_bpe, quality_rules
from gaugeline.llm.decontamination import find_benchmark_passages
from gaugeline.llm.extraction import extract_main_text, fit_block_classifier
from gaugeline.llm.labels import is_held_out
from gaugeline.llm.line_quality import score_quality, train_line_model
from gaugeline.llm.near_duplicates import JaccardJoin
from gaugeline.llm.substrings import remove_repeated_passages
from gaugeline.llm.suffix_tree import score_with_tree, train_suffix_tree
from gaugeline.llm.token_counts import count_tokens
from gaugeline.llm.toxicity import learn_lexicon, score_toxicity
from gaugeline.llm.vocabularies import tokenizer_file
from gaugeline.sources.tables import table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES`` from a data directory, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word windows and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "longest_repeat"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, dropping boilerplate such as menus, ads and comments."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count at word 5-gram Jaccard similarity >= 0.8."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin().classes(documents).select("doc_id", "class_id", "n_links")


def quality_rule_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality_rules.apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"), report=count_cols
    )
    base_failed = quality_rules.TOO_SHORT.rejects(
        evaluated
    ) | quality_rules.REPEATED_PHRASES.rejects(evaluated)
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree and its root, trained on 80% of the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    documents = documents.select("doc_id", "text", is_held_out(5).alias("held_out"))
    tree = train_suffix_tree(documents.filter("NOT held_out"))
    scored = score_with_tree(documents, tree).withColumn(
        "train_tokens", F.lit(tree.train_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded bytes."""
    vocabulary = byte_bpe.vocabulary_from_ranks(
        tokenizer_file(ENCODING_RANKS, tokenizer_dir)
    )
    encoded = byte_bpe.encode_texts(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, packed=True
    )
    digests = [
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    ]
    return byte_bpe.decode_tokens(encoded, vocabulary).select(
        "doc_id", "n_tokens", *digests
    )


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a random field over its lines, trained on two thirds of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_line_model(documents, _read_training_labels(spark, data_dir))
    return _select_predictions(score_quality(documents, model), cutoff=0.5)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    vocabulary = tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir).read_text(
        encoding="utf-8"
    )
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-word windows shared with benchmark items and hash the matched item ids."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a weighted lexicon, trained on two thirds of the labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    lexicon = learn_lexicon(documents, _read_training_labels(spark, data_dir))
    return _select_predictions(score_toxicity(documents, lexicon), cutoff=0.7)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out(3))


def _select_predictions(scored: DataFrame, cutoff: float) -> DataFrame:
    predicted = (F.col("score") >= cutoff).cast("int")
    return scored.select(
        "doc_id",
        is_held_out(3).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
