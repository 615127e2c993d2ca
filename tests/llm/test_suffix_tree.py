"""Compare the suffix tree with a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from gaugeline.llm.suffix_tree import score_with_tree, train_suffix_tree
from gaugeline.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_dataframe,
    words_of,
)
from tests.support import assert_rows, measure_shuffle_bytes

END_TOKEN = None


def tokenize(text):
    return [word.encode().lower() for word in words_of(text)] + [END_TOKEN]


class ReferenceSuffixTree:
    def __init__(self, texts, depth=3, min_count=3):
        self.depth, self.counts = depth, Counter()
        for tokens in ([END_TOKEN, *tokenize(text)] for text in texts):
            for end in range(2, len(tokens) + 1):
                self.counts.update(
                    tuple(tokens[start:end])
                    for start in range(max(0, end - depth - 1), end)
                )
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.counts[()] = sum(self.counts[token,] for token in self.vocabulary)
        self.followers = defaultdict(list)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= min_count:
                self.followers[ngram[:-1]].append(ngram[-1])
        informative_contexts = filter(self.diverges, self.followers)
        self.kept = {
            context[start:]
            for context in informative_contexts
            for start in range(len(context))
        }

    def diverges(self, context):
        next_tokens = self.followers[context]
        probs, parent_probs = (
            [self.counts[*c, w] / self.counts[c] for w in next_tokens]
            for c in (context, context[1:])
        )
        prob_pairs = zip(
            [*probs, 1 - sum(probs)], [*parent_probs, 1 - sum(parent_probs)]
        )
        divergence = sum(p * math.log(p / q) for p, q in prob_pairs if p > 1e-9)
        return 2 * self.counts[context] * divergence > len(probs) * math.log(
            self.counts[()]
        )

    def probability(self, context, token):
        if not context:
            return (self.counts[token,] + 0.5) / (
                self.counts[()] + 0.5 * (len(self.vocabulary) + 1)
            )
        next_tokens = self.followers[context] if context in self.kept else ()
        discounted_probs = {
            w: (self.counts[*context, w] - 0.75) / self.counts[context]
            for w in next_tokens
        }
        return discounted_probs.get(token, 0) + (
            1 - sum(discounted_probs.values())
        ) * self.probability(context[1:], token)

    def scores(self, text):
        tokens = [END_TOKEN, *tokenize(text)]
        transitions = [
            (tuple(tokens[max(0, i - self.depth) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]
        return (
            len(transitions),
            sum(self.counts[token,] > 0 for _, token in transitions),
            sum(math.log10(self.probability((), token)) for _, token in transitions),
            sum(
                math.log10(self.probability(*transition)) for transition in transitions
            ),
        )


def patterned(seed):
    """Generate synthetic text in which the word after "b" depends on the word before it."""
    rng = random.Random(seed)
    return "Start " + " ".join(
        rng.choice(["a b c", "X b y", generate_text(rng.random(), 2, 60)])
        for _ in range(25)
    )


@pytest.fixture(scope="module")
def training():
    return [*map(patterned, range(60)), *EDGE_CASE_TEXTS]


@pytest.fixture(scope="module")
def tree(spark, training):
    return train_suffix_tree(make_documents(spark, training))


def test_scores_match_reference_for_seen_unseen_edge_case_and_duplicate_rows(
    spark, training, tree
):
    rows = [
        *enumerate([*training, patterned(100), generate_text(0, 20_000)]),
        (None, "a b"),
        (None, "x B y"),
        (0, training[0]),
    ]
    reference = ReferenceSuffixTree(training)
    scored_df = score_with_tree(make_dataframe(spark, rows), tree).select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    assert_rows(scored_df, [(doc_id, *reference.scores(text)) for doc_id, text in rows])
    assert tree.context_counts == [
        sum(len(context) == length for context in reference.kept)
        for length in (1, 2, 3)
    ]


def test_learns_phrase_seen_three_times_among_millions_of_tokens(spark):
    # Synthetic corpus: the phrase occurs at fewer than one in a million positions.
    texts = ["a rare telling phrase"] * 3 + ["filler " * 100_000] * 30
    reference = ReferenceSuffixTree(texts)
    tree = train_suffix_tree(make_documents(spark, texts))
    assert tree.train_tokens > 3_000_000
    assert (b"telling",) in reference.kept
    scored_df = score_with_tree(make_documents(spark, texts[:1]), tree)
    assert_rows(
        scored_df.select("n_tokens", "n_known", "base_score", "score"),
        [reference.scores(texts[0])],
    )


def test_scores_are_independent_of_arrow_batch_size(spark, training):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        documents_df = make_documents(spark, training)
        scored_df = score_with_tree(documents_df, train_suffix_tree(documents_df))
    reference = ReferenceSuffixTree(training)
    expected = [
        (doc_id, *reference.scores(text)) for doc_id, text in enumerate(training)
    ]
    assert_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score", "score"),
        expected,
    )


def test_prunes_uninformative_contexts_and_probabilities_sum_to_one(training):
    reference = ReferenceSuffixTree(training)
    assert {(b"a", b"b"), (b"x", b"b"), (END_TOKEN,)} <= reference.kept
    assert (b"c", b"a", b"b") not in reference.kept
    for context in reference.kept:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.vocabulary, b"unknown"]
        ) == pytest.approx(1)


def test_word_order_affects_score_but_not_base_score(spark, tree):
    texts = [patterned(200), " ".join(reversed(patterned(200).split()))]
    original_row, reversed_row = (
        score_with_tree(make_documents(spark, texts), tree).orderBy("doc_id").collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > original_row.base_score > reversed_row.score


def test_tree_trained_on_empty_input_has_no_known_tokens(spark):
    scored_df = score_with_tree(
        make_documents(spark, ["a b"]), train_suffix_tree(make_documents(spark, []))
    )
    assert_rows(
        scored_df.select("n_tokens", "n_known", "base_score", "score"),
        [(3, 0, 0.0, 0.0)],
    )


def test_scoring_does_not_shuffle_tokens(spark, tree):
    # The synthetic vocabulary is so small that the lookups add negligible shuffle data.
    rng, token_count = random.Random(0), 600_000
    documents_df = make_documents(
        spark, [" ".join(rng.choices("abcd", k=token_count // 3)) for _ in range(3)]
    )
    assert (
        measure_shuffle_bytes(spark, lambda: score_with_tree(documents_df, tree))
        < token_count / 2
    )


def test_empty_input_returns_no_scores_and_leaves_catalog_unchanged(spark, tree):
    tables_before = spark.catalog.listTables()
    assert_rows(score_with_tree(make_documents(spark, []), tree), [])
    assert spark.catalog.listTables() == tables_before


@pytest.fixture(scope="module")
def unrepeated(spark):
    """Return a synthetic 150,000-word corpus in which almost no bigram occurs three times."""
    return make_documents(
        spark, [generate_text(seed, 50_000, 1000) for seed in range(3)]
    )


def test_rare_ngrams_are_counted_without_their_contexts(spark, unrepeated):
    # Including contexts would cost two 8-byte fingerprints per word for each of the three n-gram lengths.
    assert (
        measure_shuffle_bytes(spark, lambda: train_suffix_tree(unrepeated))
        < 3 * 12 * 150_000
    )


def test_training_and_scoring_skip_ngrams_containing_rare_ngrams(
    spark, unrepeated, tree
):
    # Bigrams cost one 8-byte fingerprint per word, and each additional n-gram length would cost the same.
    assert (
        measure_shuffle_bytes(spark, lambda: train_suffix_tree(unrepeated))
        < 2 * 8 * 150_000
    )
    assert (
        measure_shuffle_bytes(spark, lambda: score_with_tree(unrepeated, tree))
        < 2 * 8 * 150_000
    )


@pytest.mark.parametrize(("depth", "min_count"), [(1, 1), (4, 2)])
def test_scores_match_reference_with_custom_depth_and_min_count(
    spark, training, depth, min_count
):
    texts = [*training, patterned(100)]
    reference = ReferenceSuffixTree(training, depth, min_count)
    scored_df = score_with_tree(
        make_documents(spark, texts),
        train_suffix_tree(make_documents(spark, training), depth, min_count),
    )
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)]
    assert_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score", "score"),
        expected,
    )
