"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each non-blank line is either good or bad. Its unary log-odds are linear in the features of the current,
previous and next lines, and a single coupling weight rewards adjacent lines with the same label. A
document's score is the length-weighted mean of its lines' probabilities of being good.

Labels are only available per document, and bad documents also contain good lines. Line labels are
therefore latent, and training fits the document score to the document label.
"""

from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import arrays, frames
from gaugeline.llm.fitting import fit_map_estimate, sigmoid
from gaugeline.llm.labels import labelled_sample
from gaugeline.llm.texts import Texts, window_fingerprints

_PROSE_MARKS = ".,;:?'\"()-"
_CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    _PROSE_MARKS,
    "".join(sorted(set(punctuation) - set(_PROSE_MARKS))),
)
_NUM_FEATURES = len(_CHARACTER_CLASSES) + 7
_PHRASE_WORDS = 3
_FINITE_DIFFERENCE_STEP = 1e-5


class _Lines:
    """Line spans, byte lengths and per-line features for a batch of texts."""

    def __init__(self, column: pa.Array):
        self.texts = texts = Texts.of(column)
        words = texts.words()
        self.spans = lines = texts.lines(words)
        self.lengths = lines.ends - lines.starts
        line_word_bounds = np.append(
            np.searchsorted(words.starts, lines.starts), len(words)
        )
        n_words = np.diff(line_word_bounds)

        def mean_over_words(values: np.ndarray) -> np.ndarray:
            return arrays.totals(values, line_word_bounds) / n_words

        def byte_fraction(chars: str) -> np.ndarray:
            return (
                arrays.totals(
                    texts.among(chars.encode()),
                    np.append(lines.starts, len(texts.data)),
                )
                / self.lengths
            )

        fingerprints = arrays.mix64(words.fingerprints() + words.owners.view(np.uint64))
        starts = words.window_starts(_PHRASE_WORDS)
        phrases = arrays.distinct(
            window_fingerprints(fingerprints, starts, _PHRASE_WORDS)
        )
        repeat_starts = np.delete(starts, phrases.first)
        self.features = np.column_stack(
            [
                np.ones(len(lines)),
                np.log(n_words) / 4,
                np.log(mean_over_words(words.ends - words.starts)) / 2,
                mean_over_words(words.ends - words.starts == 1),
                mean_over_words(~arrays.run_start_mask(fingerprints)),
                mean_over_words(
                    arrays.coverage_mask(
                        len(words), repeat_starts, repeat_starts + _PHRASE_WORDS
                    )
                ),
                np.isin(
                    texts.data[words.ends[line_word_bounds[1:] - 1] - 1], list(b".?")
                ),
                *(np.sqrt(byte_fraction(chars)) for chars in _CHARACTER_CLASSES),
            ]
        )


def _add_neighbour_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features to each line, zero-padded at document boundaries."""
    is_first_line = arrays.run_start_mask(arrays.bounds_to_parent_indices(bounds))[
        :, None
    ]
    lagged = np.roll(features, 1, axis=0) * ~is_first_line
    leading = np.roll(features * ~is_first_line, -1, axis=0)
    return np.hstack([features, lagged, leading])


def chain_marginals(
    logits: np.ndarray, bounds: np.ndarray, coupling: float
) -> np.ndarray:
    """Run forward-backward on a batch of chains and return each position's marginal probability of label 1."""
    chain_lengths = np.diff(bounds)
    forward = _forward_messages(logits, chain_lengths, coupling)
    backward = _forward_messages(logits[::-1], chain_lengths[::-1], coupling)[::-1]
    return sigmoid(forward + logits + backward)


def _forward_messages(
    logits: np.ndarray, chain_lengths: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute the forward message into each position, as log-odds.

    Uses a prefix product of 2 x 2 matrices, computed by recursive doubling so that long chains need few passes.
    """
    positions = arrays.concat_ranges(0, chain_lengths)
    transitions = sigmoid(np.outer(logits, [-1, 1]))[:, :, None] * np.exp(
        coupling * np.eye(2)
    )
    stride = 1
    while (indices := np.flatnonzero(positions >= stride)).size:
        product = transitions[indices - stride] @ transitions[indices]
        transitions[indices] = product / product.sum(axis=(1, 2), keepdims=True)
        stride *= 2
    log_messages = np.log(transitions.sum(axis=1))
    return np.where(
        positions > 0, np.roll(log_messages[:, 1] - log_messages[:, 0], 1), 0.0
    )


def _length_shares(lengths: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return lengths / np.repeat(arrays.totals(lengths, bounds), np.diff(bounds))


@dataclass(frozen=True)
class LineModel:
    """CRF weights for current, previous and next line features, and the coupling that rewards equal adjacent labels."""

    weights: np.ndarray
    coupling: float


def train_line_model(
    documents: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    max_rows: int = 5000,
    max_lines: int = 200_000,
) -> LineModel:
    """Fit the model on a ``labelled_sample`` of at most ``max_rows`` documents and ``max_lines`` total lines.

    Label 1 means good. If there are no usable labels, every line gets probability 0.5.
    """

    def extract_features(texts: pa.Array) -> frames.Columns:
        lines = _Lines(texts)
        matrix = np.column_stack([lines.lengths, lines.features])
        return {
            "n_lines": lines.spans.counts,
            "lines": arrays.blobs(lines.spans.bounds * matrix.shape[1], matrix),
        }

    with frames.working_tables(documents.sparkSession, "line-model") as materialize:
        sample_df = labelled_sample(documents, labels, column, max_rows)
        features_df = frames.annotate(
            sample_df, extract_features, "n_lines long, lines binary"
        ).drop("text")
        features_df = materialize(
            features_df.filter(F.col("n_lines").between(1, max_lines))
        )
        line_counts = features_df.select("draw", "n_lines").toArrow().sort_by("draw")
        n_docs = int(
            np.searchsorted(
                np.cumsum(line_counts["n_lines"].to_numpy()), max_lines, side="right"
            )
        )
        train_data = features_df.orderBy("draw").limit(n_docs).toArrow()

    bounds = arrays.lengths_to_bounds(train_data["n_lines"].to_numpy())
    matrix = arrays.unpack_blobs(train_data["lines"], np.float64)[1].reshape(
        -1, 1 + _NUM_FEATURES
    )
    line_weights = _length_shares(matrix[:, 0], bounds)
    features = _add_neighbour_features(matrix[:, 1:], bounds)

    def compute_scores_and_gradients(
        parameters: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        # The derivative of a marginal with respect to another line's logit is their covariance, which is symmetric.
        # Perturbing all logits by the line weights therefore gives the score's gradient with respect to each logit.
        logits = features @ parameters[:-1]
        coupling = parameters[-1]
        marginals = chain_marginals(logits, bounds, coupling)
        logit_grad = (
            chain_marginals(
                logits + _FINITE_DIFFERENCE_STEP * line_weights, bounds, coupling
            )
            - marginals
        ) / _FINITE_DIFFERENCE_STEP
        coupling_grad = (
            chain_marginals(logits, bounds, coupling + _FINITE_DIFFERENCE_STEP)
            - marginals
        ) / _FINITE_DIFFERENCE_STEP
        gradients = np.column_stack(
            [features * logit_grad[:, None], line_weights * coupling_grad]
        )
        return arrays.totals(line_weights * marginals, bounds), arrays.totals(
            gradients, bounds
        )

    prior = np.append(np.zeros(features.shape[1]), 1.0)
    fitted_params = fit_map_estimate(
        compute_scores_and_gradients,
        train_data["label"].to_numpy(),
        prior,
        stiffness=0.2,
    )
    return LineModel(fitted_params[:-1], float(fitted_params[-1]))


def score_quality(documents: DataFrame, model: LineModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``line_scores`` (each line's code point range and probability of being good).

    Null or blank texts score 0. Identical texts get identical scores.
    """

    def score_batch(column: pa.Array) -> frames.Columns:
        lines = _Lines(column)
        spans, bounds = lines.spans, lines.spans.bounds
        probs = chain_marginals(
            _add_neighbour_features(lines.features, bounds) @ model.weights,
            bounds,
            model.coupling,
        )
        start, end = (
            lines.texts.characters_before(offsets, spans.owners)
            for offsets in (spans.starts, spans.ends)
        )
        return {
            "score": arrays.totals(
                _length_shares(lines.lengths, bounds) * probs, bounds
            )
            .round(12)
            .clip(0, 1),
            "line_scores": arrays.lists(
                bounds, arrays.to_struct_array(start=start, end=end, good=probs)
            ),
        }

    schema = (
        "score double, line_scores array<struct<start: int, end: int, good: double>>"
    )
    return frames.annotate(documents, score_batch, schema)
