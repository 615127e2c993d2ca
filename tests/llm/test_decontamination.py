"""Test decontamination against a brute-force n-gram search. The benchmark items are synthetic."""

import re

import pytest

from gaugeline.llm.decontamination import find_benchmark_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    make_dataframe,
)
from tests.support import assert_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def normalize_and_tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(text, items):
    words = normalize_and_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, normalize_and_tokenize(item))
        for item_id, item in items
        if normalize_and_tokenize(item)
    ):
        size = min(len(item_words), 10)
        ngrams = {item_words[i : i + size] for i in range(len(item_words) - size + 1)}
        for i in range(len(words)):
            if words[i : i + size] in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    num_spans = sum(i - 1 not in hit_positions for i in hit_positions)
    return (
        len(words),
        len(hit_positions),
        num_spans,
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("automaton_bytes", [100_000, 250])
def test_matches_brute_force_with_single_and_multiple_automata(spark, automaton_bytes):
    question = generate_text(0, 25)
    items = [
        (2, question),
        (10, question[40:]),
        (3, "Ünïcödé, 烘焙!"),
        (4, None),
        (5, "?!"),
    ]
    items += [(6, "again " * 12), (6, "ONE"), (None, "leading and")]
    items += [(20 + n, generate_text(n, 2 + n, vocabulary=2)) for n in range(1, 9)]
    words = normalize_and_tokenize(question)
    texts = [
        *EDGE_CASE_TEXTS,
        question.upper(),
        f"{generate_text(1, 20_000)} {'-'.join(words[3:13])}",
    ]
    texts += [" ".join(words[:9]), " ".join(words[9:18])]
    texts += [
        f"x{' '.join(words[:10])}",
        "ünïcödé 烘焙",
        *(generate_text(n, 40, vocabulary=3) for n in range(10)),
    ]
    benchmark_df = make_dataframe(spark, items, BENCHMARK_SCHEMA)
    result_df = find_benchmark_passages(
        make_documents(spark, texts), benchmark_df, automaton_bytes=automaton_bytes
    )
    assert_rows(
        result_df.selectExpr(
            "doc_id", "n_words", "n_hit", "size(hit_spans)", "item_ids", "contaminated"
        ),
        [
            (doc_id, *brute_force_contamination(text, items))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_multiple_automata_preserve_duplicate_rows_without_broadcast(
    spark, large_scale_paths
):
    benchmark_df = make_dataframe(
        spark, list(enumerate(["aa bb", "bb cc", "cc dd", "ff gg"])), BENCHMARK_SCHEMA
    )
    rows = [*[(None, "aa bb cc dd ee ff gg")] * 9, (1, None), (1, "ee")]
    result_df = find_benchmark_passages(
        make_dataframe(spark, rows), benchmark_df, automaton_bytes=10
    )
    assert_rows(
        result_df.selectExpr("doc_id", "n_hit", "size(hit_spans)", "item_ids"),
        [*[(None, 6, 2, ["0", "1", "2", "3"])] * 9, *[(1, 0, 0, [])] * 2],
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    schema = "item_id long, question string, answer string"
    benchmark_df = make_dataframe(
        spark, [(1, "Which café is best?", "The blue one")], schema
    )
    texts = ["é é", "😀 — WHICH   café\nis... best? I say: the BLUE one!"]
    result_df = find_benchmark_passages(
        make_documents(spark, texts).coalesce(1), benchmark_df, ["question", "answer"]
    )
    spans = collect_by_doc_id(result_df, "hit_spans")[1]
    assert [texts[1][span["start"] : span["end"]] for span in spans] == [
        "WHICH   café\nis... best",
        "the BLUE one",
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_benchmark_passages(
        make_documents(spark, ["a b"]), make_dataframe(spark, [], BENCHMARK_SCHEMA)
    )
    assert_rows(result_df.select("n_words", "n_hit", "contaminated"), [(2, 0, False)])
