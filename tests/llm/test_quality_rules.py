"""Test quality rule statistics, rejection reasons and cascade ordering."""

import re
import time
from collections import Counter

import numpy as np

from gaugeline.llm.quality_rules import Rule, apply_quality_rules, plan_cascade
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    words_of,
)
from tests.support import assert_rows


def compute_expected_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_counts(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "<a> & b | #1",
        *(generate_text(seed, 400, vocabulary=2) for seed in range(5)),
        generate_text(9, 50_000),
    ]
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_df = apply_quality_rules(
        make_documents(spark, texts), report=stat_columns
    ).select("doc_id", *stat_columns)
    assert_rows(
        result_df,
        [(doc_id, *compute_expected_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_reports_rejecting_rule_with_inclusive_thresholds(spark):
    words = words_of(generate_text(0, 100))
    expected_reasons = {
        generate_text(1, 20): None,
        generate_text(1, 19): "too_short",
        " ".join(words[:85] + words[:15]): None,
        " ".join(words[:84] + words[:15]): "repeated_phrases",
        " | ".join(words): "symbols",
        " ".join(words).upper(): "capitals",
        " ".join(str(1000 + n) for n in range(30)): "digits",
        " ".join(word * 4 for word in words): "word_length",
        "".join(
            f"{generate_text(n, 1)} and {n} more\nhome\nnews\nshop\n" for n in range(20)
        ): "repeated_lines",
        " ".join(word for word in words for _ in range(3)): "echoed_words",
    }
    result_df = apply_quality_rules(make_documents(spark, list(expected_reasons)))
    assert collect_by_doc_id(result_df, "rejected_by") == list(
        expected_reasons.values()
    )
    assert collect_by_doc_id(result_df, "kept") == [
        reason is None for reason in expected_reasons.values()
    ]


def make_rule_with_cost(cpu_seconds, word_threshold):
    def should_reject(counts):
        deadline = time.thread_time() + cpu_seconds
        while time.thread_time() < deadline:
            continue
        return counts["n_words"] <= word_threshold

    return should_reject


def test_orders_rules_by_marginal_rejections_per_unit_cost(spark):
    rules = [
        Rule("shadowed", make_rule_with_cost(0.03, 40)),
        Rule("slow", make_rule_with_cost(0.3, 80)),
        Rule("quick", make_rule_with_cost(0, 50)),
    ]
    steps = plan_cascade(
        make_documents(spark, [generate_text(0, length) for length in range(1, 101)]),
        rules,
    )
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("quick", 0.5),
        ("slow", 0.6),
        ("shadowed", 0),
    ]


def test_later_rules_skip_rejected_documents(spark):
    busy_wait = make_rule_with_cost(0.2, 0)

    def reject_batch_with_short_text(counts):
        busy_wait(counts)
        return np.full(len(counts["n_words"]), (counts["n_words"] <= 5).any())

    rules = [
        Rule("witness", reject_batch_with_short_text),
        Rule("short", make_rule_with_cost(0, 5)),
    ]
    result_df = apply_quality_rules(
        make_documents(spark, ["few words", generate_text(0, 9)] * 30), rules
    )
    assert collect_by_doc_id(result_df, "kept") == [False, True] * 30
