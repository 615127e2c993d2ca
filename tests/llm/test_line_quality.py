"""Test the line-level random field's marginals and training on document labels. The low-quality text is synthetic."""

from itertools import pairwise, product

import numpy as np
import pytest

from gaugeline.llm.labels import labelled_sample
from gaugeline.llm.line_quality import chain_marginals, score_quality, train_line_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_text,
    make_dataframe,
)
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(coupling):
    bounds = np.array([0, 1, 1, 8, 11])
    unary_scores = np.random.default_rng(0).normal(0, 2, 11)
    expected = []
    for start, end in pairwise(bounds):
        labellings = np.array(list(product([0, 1], repeat=end - start)))
        weights = np.exp(
            labellings @ unary_scores[start:end]
            + coupling * (np.diff(labellings) == 0).sum(axis=1)
        )
        expected.extend(weights @ labellings / weights.sum())
    np.testing.assert_allclose(
        chain_marginals(unary_scores, bounds, coupling), expected
    )


def junk(seed):
    text = generate_text(seed, 80)
    return [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
    ][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *(generate_text(n, 10 + n) for n in range(90)),
        *(f"{generate_text(n, 8)}\n{junk(n)}" for n in range(45)),
        None,
        "",
    ]
    labels = [(doc_id, int(doc_id < 90)) for doc_id in range(len(texts))]
    return train_line_model(
        make_documents(spark, texts), make_dataframe(spark, labels, LABELS_SCHEMA)
    )


def test_classifies_unseen_documents(spark, model):
    texts = [
        *(generate_text(n, 60) for n in range(500, 509)),
        generate_text(509, 50_000),
        *map(junk, range(500, 510)),
    ]
    scores = collect_by_doc_id(
        score_quality(make_documents(spark, texts), model), "score"
    )
    assert min(scores[:10]) > 0.5 > max(scores[10:])


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    good_text = generate_text(600, 90)
    bad_text = junk(600)
    text = f"{good_text}\n\n{bad_text}"
    scored_row = score_quality(make_documents(spark, [text]), model).first()
    lines = scored_row.line_scores
    assert [text[line.start : line.end] for line in lines] == [
        *good_text.split("\n"),
        *bad_text.split("\n"),
    ]
    assert lines[0].good > 0.5 > lines[-1].good
    lengths = [line.end - line.start for line in lines]
    assert scored_row.score == pytest.approx(
        np.average([line.good for line in lines], weights=lengths)
    )


def test_edge_case_scores_are_in_range_and_equal_for_duplicates(spark, model):
    scores = collect_by_doc_id(
        score_quality(
            make_documents(spark, [*EDGE_CASE_TEXTS, "a\n" * 100_000] * 2), model
        ),
        "score",
    )
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[: len(scores) // 2] == scores[len(scores) // 2 :]


def test_model_without_labels_returns_neutral_score(spark):
    documents_df = make_documents(spark, [generate_text(0, 50)])
    untrained_model = train_line_model(
        documents_df, make_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert collect_by_doc_id(score_quality(documents_df, untrained_model), "score") == [
        0.5
    ]


def test_labelled_sample_respects_limit_and_excludes_invalid_labels(spark):
    document_rows = [
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (3, "d"),
        (4, None),
        (None, "e"),
        (5, "f"),
        (6, "a"),
        (7, "g"),
    ]
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 1),
        (None, 1),
        (5, 0),
        (6, 1),
        (7, 9),
    ]
    documents_df = make_dataframe(spark, document_rows)
    labels_df = make_dataframe(spark, label_rows, LABELS_SCHEMA)
    assert_rows(
        labelled_sample(documents_df, labels_df, "quality", 100).select(
            "text", "label"
        ),
        [("a", 1), ("f", 0)],
    )
    assert labelled_sample(documents_df, labels_df, "quality", 1).count() <= 1
