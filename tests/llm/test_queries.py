"""Test the named corpus queries and the pipeline with sample data, empty tables and conflicting column names."""

import hashlib
import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from gaugeline.llm import frames, queries
from gaugeline.llm.sql import get_statement
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    generate_text,
    make_dataframe,
    words_of,
)
from tests.support import assert_rows, collect_rows, write_parquet

OUTPUT_SCHEMAS = {
    queries.substring_dedup: "doc_id long, n_words long, n_removed long, kept_sha256 string, longest_repeat long",
    queries.html_main_text: "page_id long, url string, text string, n_chars long",
    queries.ngram_jaccard_join: "doc_id long, class_id long, n_links long",
    queries.quality_rule_cascade: """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
        n_repeat_words long, base_failed boolean, kept boolean""",
    queries.suffix_tree_scores: """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double""",
    queries.byte_bpe_round_trip: "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    queries.line_quality_scores: "doc_id long, held_out boolean, score double, predicted int",
    queries.token_counts: "doc_id long, n_bytes long, n_tokens long, over_limit boolean",
    queries.benchmark_decontamination: """doc_id long, n_words long, n_hit long, n_items long, items_sha256 string,
        contaminated boolean""",
    queries.toxicity_scores: "doc_id long, held_out boolean, score double, predicted int",
}
# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = sorted(
    {
        name
        for schema in OUTPUT_SCHEMAS.values()
        for name in re.findall(r"(\w+) \w+(?:,|$)", schema)
    }.union(
        "block bucket class_key count cuts draw hit_spans item_ids key label node rank removed root row".split(),
        "token_ids variant words REJECTED_BY with.dot".split(),
    )
    - {"doc_id", "page_id", "url", "text", "n_chars"}
)


def write_corpus(
    data_dir: Path, extra_columns: list[str], **tables: list[tuple]
) -> str:
    for name, schema in queries.TABLES.items():
        rows = [(*row, *extra_columns) for row in tables.get(name, [])]
        write_parquet(
            data_dir / f"{name}.parquet",
            rows,
            schema + "".join(f", `{column}` string" for column in extra_columns),
        )
    return str(data_dir)


EDGE_CASE_TABLES = {
    "documents": [
        (n if n % 5 else None, text, *[None] * 3)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30)])
    ]
    * 2,
    "pages": [(None, None, None), (1, "", ""), (1, "u", "<article>a</article>")] * 2,
    "benchmark": [(None, None), (1, "one"), (1, "one")],
    "labels": [
        (None, 1, 1),
        (1, None, None),
        *[(3, 1, 1)] * 2,
        (4, 0, 0),
        (6, 1, 0),
        (7, 0, 1),
        (8, 1, 0),
        (9, 0, 1),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tiny_dir, tmp_path_factory):
    """Run every query on every dataset concurrently, since a single small query leaves most cores idle."""
    data_dirs = {
        "sample": tiny_dir,
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), []),
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd"), CONFLICTING_COLUMNS, **EDGE_CASE_TABLES
        ),
    }

    def run_query(query, data_dir):
        result_df = query(spark.newSession(), data_dir)
        return result_df.dtypes, result_df.toArrow()

    frames.prepare_session(spark)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (query, name): pool.submit(run_query, query, data_dir)
            for query in OUTPUT_SCHEMAS
            for name, data_dir in data_dirs.items()
        }


@pytest.fixture
def sample(results, tiny_dir):
    def join_with_input(query, table):
        _, result = results[query, "sample"].result()
        return result.to_pandas().merge(
            pq.read_table(f"{tiny_dir}/{table}.parquet").to_pandas()
        )

    return join_with_input


@pytest.mark.parametrize("folder", ["sample", "empty", "odd"])
@pytest.mark.parametrize("query", OUTPUT_SCHEMAS)
def test_returns_one_complete_row_per_input_row(results, tiny_dir, query, folder):
    dtypes, result = results[query, folder].result()
    assert dtypes == [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(OUTPUT_SCHEMAS[query])
    ]
    table = "pages" if query is queries.html_main_text else "documents"
    input_rows = {
        "sample": collect_rows(pq.read_table(f"{tiny_dir}/{table}.parquet")),
        "empty": [],
        "odd": EDGE_CASE_TABLES[table],
    }
    assert_rows(result.select([0]), [row[:1] for row in input_rows[folder]])
    assert {name for name in result.column_names if result[name].null_count} <= {
        "doc_id",
        "page_id",
        "url",
        "class_id",
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.quality_rule_cascade,
        queries.benchmark_decontamination,
    ],
)
def test_query_matches_reference_sql(results, tiny_dir, query):
    with duckdb.connect() as connection:
        for name in queries.TABLES:
            connection.read_parquet(f"{tiny_dir}/{name}.parquet").to_view(name)
        assert_rows(
            results[query, "sample"].result()[1],
            connection.sql(get_statement(query.__name__)).to_arrow_table(),
        )


def test_extracts_article_text_from_sample_pages(sample):
    pages = sample(queries.html_main_text, "pages")
    articles = [
        re.sub("<[^>]*>", " ", re.search("<article>.*</article>", page, re.DOTALL)[0])
        for page in pages.html
    ]
    assert list(pages.text) == [
        " ".join(html.unescape(article).split()) for article in articles
    ]


def test_bpe_round_trip_is_lossless(sample):
    documents = sample(queries.byte_bpe_round_trip, "documents")
    assert list(documents.decoded_sha256) == [
        hashlib.sha256(text.encode()).hexdigest() for text in documents.text
    ]


def test_suffix_tree_outperforms_baseline_on_held_out_documents(sample):
    documents = sample(queries.suffix_tree_scores, "documents")
    assert list(documents.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in documents.doc_id
    ]
    assert set(documents.train_tokens) == {
        documents.n_tokens[~documents.held_out].sum()
    }
    assert (
        documents.score[documents.held_out].sum()
        > documents.base_score[documents.held_out].sum()
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.line_quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_are_accurate_on_held_out_rows_without_label_leakage(
    spark, plant_dir, tmp_path, query, label
):
    labels = pq.read_table(f"{plant_dir}/labels.parquet").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    labels.assign(
        **{label: labels[label].where(~held_out, 1 - labels[label])}
    ).to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{plant_dir}/documents.parquet")

    predictions = (
        query(spark, str(tmp_path)).toArrow().to_pandas().merge(labels[held_out])
    )
    assert predictions.held_out.all()
    assert (predictions.predicted == predictions[label]).mean() > 0.95
    assert (predictions.predicted == predictions[label]).groupby(
        predictions[label]
    ).mean().min() > 0.8


def test_pipeline_applies_every_stage(spark, tmp_path, encoding_vocabulary):
    original = generate_text(1, 200)
    passage = generate_text(2, 60)
    question = generate_text(3, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        replace_words(original, [100], "near"),
        f"{generate_text(4, 80)}\n{passage}",
        f"{generate_text(5, 80)}\n{passage}",
        passage,
        f"{generate_text(6, 80)} {question}",
        " | ".join(words_of(generate_text(7, 80))),
    ]
    rows = [
        (doc_id, text, None, "made-up", None)
        for doc_id, text in [*enumerate(texts), (None, generate_text(8, 30_000))]
    ]
    data_dir = write_corpus(
        tmp_path, CONFLICTING_COLUMNS, documents=rows * 2, benchmark=[(1, question)]
    )
    result = corpus_pipeline.run(spark, data_dir).toArrow()

    expected_texts = {
        10: original,
        12: texts[12],
        13: f"{generate_text(5, 80)}\n",
        None: generate_text(8, 30_000),
    }
    reference_tokenizer = Tokenizer.from_str(encoding_vocabulary)
    expected = [
        (doc_id, text, len(text), reference_tokenizer.encode(text).ids)
        for doc_id, text in expected_texts.items()
    ]
    assert_rows(result.select(["doc_id", "text", "n_chars", "token_ids"]), expected)
    assert all(
        set(result[name].to_pylist()) == {name}
        for name in CONFLICTING_COLUMNS
        if name not in ("token_ids", "n_tokens")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, tmp_path, name, stage):
    documents_df = make_dataframe(spark, [], queries.TABLES["documents"]).withColumn(
        "kept", F.lit("mine")
    )
    result_df = stage(spark, documents_df, write_corpus(tmp_path, []))
    added_dtypes = (
        [("token_ids", "array<int>"), ("n_tokens", "bigint")]
        if stage is corpus_pipeline.encode
        else []
    )
    assert result_df.dtypes == documents_df.dtypes + added_dtypes
    assert result_df.isEmpty()
