"""Test substring deduplication against a brute-force reference that tracks every n-gram in a set."""

from collections import Counter

import pytest

from gaugeline.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_words,
    collect_by_doc_id,
    make_documents,
    generate_text,
    make_dataframe,
    words_of,
)
from tests.support import assert_rows, collect_rows


def sliding_windows(words, window_size):
    return [
        tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)
    ]


def deduplicate_brute_force(texts, window_size):
    documents = list(map(words_of, texts))
    seen = set()
    longest_repeat = Counter()
    for length in (window_size << doublings for doublings in range(12)):
        counts = Counter(
            ngram for words in documents for ngram in sliding_windows(words, length)
        )
        for doc_id, words in enumerate(documents):
            if any(counts[ngram] > 1 for ngram in sliding_windows(words, length)):
                longest_repeat[doc_id] = length
    for doc_id, words in enumerate(documents):
        removed_positions = set()
        for i, ngram in enumerate(sliding_windows(words, window_size)):
            removed_positions.update(range(i, i + window_size) if ngram in seen else ())
            seen.add(ngram)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), longest_repeat[
            doc_id
        ], " ".join(remaining_words)


def assert_matches_brute_force(spark, texts, window_size, **options):
    result_df = remove_repeated_passages(
        make_documents(spark, texts), window_size, **options
    )
    rows = collect_rows(
        result_df.select("doc_id", "n_words", "n_removed", "longest_repeat", "text")
    )
    assert_rows(
        [(*row[:-1], " ".join(words_of(row[-1]))) for row in rows],
        deduplicate_brute_force(texts, window_size),
    )


def test_removes_duplicate_passages_across_and_within_documents(spark):
    passage = generate_text(0, 60)
    original = generate_text(1, 100)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(n, 30)}\n{passage} {generate_text(n + 100, n)}"
            for n in range(2, 25)
        ),
        original,
        original.replace(" ", " \t"),
        replace_words(original, [19, 40, 60, 99], "new"),
        replace_words(original, range(0, 100, 20), "other"),
        f"{generate_text(50, 20)} between {generate_text(50, 20)}",
        f"{generate_text(51, 19)} between {generate_text(51, 19)}",
        generate_text(52, 3000),
    ]
    assert_matches_brute_force(spark, texts, 20, block_bytes=2000)


@pytest.mark.parametrize("window", [1, 7])
def test_removes_short_repeats_with_window_not_divisible_by_four(spark, window):
    assert_matches_brute_force(
        spark,
        [generate_text(seed, 12 + seed % 3, vocabulary=2) for seed in range(40)],
        window,
    )


def test_preserves_whitespace_in_remaining_text(spark):
    documents_df = make_documents(spark, ["a b c", "x\n\na  b c\ty\nz a b c", None])
    result_df = remove_repeated_passages(documents_df, 3, measure_longest=False)
    assert collect_by_doc_id(result_df, "text") == ["a b c", "x\n\ny\nz ", None]
    assert collect_by_doc_id(result_df, "removed")[1] == [
        {"first_word": 1, "n_words": 3},
        {"first_word": 6, "n_words": 3},
    ]


def test_handles_null_negative_and_duplicate_ids_without_broadcast(
    spark, large_scale_paths
):
    rows = [(None, "a b"), (2**63 - 1, "a b"), (-5, "c d"), (3, "c d")]
    rows += [*[(7, "e f")] * 9, (9, "g h i"), (9, "g h j")]
    result_df = remove_repeated_passages(
        make_dataframe(spark, rows), 2, measure_longest=False
    ).select("doc_id", "n_removed")
    assert_rows(
        result_df,
        [(None, 2), (2**63 - 1, 0), (-5, 0), (3, 2), *[(7, 0)] * 9, (9, 0), (9, 2)],
    )
