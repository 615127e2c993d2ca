"""Rule-based quality filtering as a short-circuit cascade.

A document is kept if no rule rejects it, so rule order affects only the cost. Each rule is
profiled on a sample. The cascade then runs the rules with the most rejections per second first
and evaluates each rule only on documents that have not yet been rejected.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import arrays, frames
from gaugeline.llm.texts import Spans, Texts, window_fingerprints

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


class _TextBatch:
    """A batch of texts, lazily split into words and lines."""

    def __init__(self, column: pa.Array):
        self.texts = Texts.of(column)

    @cached_property
    def words(self) -> Spans:
        return self.texts.words()

    @cached_property
    def lines(self) -> Spans:
        return self.texts.lines(self.words)

    @cached_property
    def word_prints(self) -> np.ndarray:
        return _per_text_fingerprints(self.words)

    def count_of(self, characters: bytes) -> np.ndarray:
        return arrays.totals(self.texts.among(characters), self.texts.bounds)


def _per_text_fingerprints(spans: Spans) -> np.ndarray:
    """Return span fingerprints salted by text index, so identical spans match only within the same text."""
    return arrays.mix64(spans.fingerprints() + spans.owners.view(np.uint64))


def _count_word_chars(scan: _TextBatch) -> np.ndarray:
    n_continuation_bytes = np.diff(
        np.searchsorted(scan.texts.continuations, scan.texts.bounds)
    )
    return (
        arrays.totals(scan.words.ends - scan.words.starts, scan.words.bounds)
        - n_continuation_bytes
    )


def _count_duplicate_lines(scan: _TextBatch) -> np.ndarray:
    is_duplicate = np.ones(len(scan.lines), bool)
    is_duplicate[arrays.distinct(_per_text_fingerprints(scan.lines)).first] = False
    return arrays.totals(is_duplicate, scan.lines.bounds)


def _count_repeated_words(scan: _TextBatch) -> np.ndarray:
    starts = scan.words.window_starts(REPEAT_WINDOW)
    windows = arrays.distinct(
        window_fingerprints(scan.word_prints, starts, REPEAT_WINDOW)
    )
    repeated = starts[(windows.counts > 1)[windows.inverse]]
    return arrays.totals(
        arrays.coverage_mask(len(scan.words), repeated, repeated + REPEAT_WINDOW),
        scan.words.bounds,
    )


# Per-text counts available to rules. Words are split on ASCII whitespace; blank lines are not counted.
STATISTICS: dict[str, Callable[[_TextBatch], np.ndarray]] = {
    "n_words": lambda scan: scan.words.counts,
    "n_lines": lambda scan: scan.lines.counts,
    "word_chars": _count_word_chars,
    "n_symbols": lambda scan: scan.count_of(SYMBOLS),
    "n_digits": lambda scan: scan.count_of(digits.encode()),
    "n_upper": lambda scan: scan.count_of(ascii_uppercase.encode()),
    "n_lower": lambda scan: scan.count_of(ascii_lowercase.encode()),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
    "n_echo_words": lambda scan: arrays.totals(
        ~arrays.run_start_mask(scan.word_prints), scan.words.bounds
    ),
}


class Counts:
    """Lazily computed and cached ``STATISTICS`` for a batch of texts, looked up by name."""

    def __init__(self, column: pa.Array, cache: dict[str, np.ndarray] | None = None):
        self._column = column
        self._known = cache or {}

    @cached_property
    def _scan(self) -> _TextBatch:
        return _TextBatch(self._column)

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = STATISTICS[name](self._scan)
        return self._known[name]

    def only(self, mask: np.ndarray) -> "Counts":
        """Return the counts for the texts selected by ``mask``, reusing cached statistics."""
        if mask.all():
            return self
        return Counts(
            self._column.filter(mask),
            {name: values[mask] for name, values in self._known.items()},
        )


@dataclass(frozen=True)
class Rule:
    """A named predicate that flags the texts to reject."""

    name: str
    rejects: Callable[[Counts], np.ndarray]


TOO_SHORT = Rule("too_short", lambda stats: stats["n_words"] < 20)
REPEATED_PHRASES = Rule(
    "repeated_phrases",
    lambda stats: 100 * stats["n_repeat_words"] > 30 * stats["n_words"],
)
STANDARD_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule(
        "symbols",
        lambda stats: (stats["n_symbols"] > 5)
        & (10 * stats["n_symbols"] > stats["n_words"]),
    ),
    Rule(
        "capitals",
        lambda stats: (stats["n_upper"] > stats["n_lower"])
        & (4 * stats["n_upper"] > stats["word_chars"]),
    ),
    Rule("digits", lambda stats: 2 * stats["n_digits"] > stats["word_chars"]),
    Rule(
        "word_length",
        lambda stats: (stats["word_chars"] < 2 * stats["n_words"])
        | (stats["word_chars"] > 20 * stats["n_words"]),
    ),
    Rule(
        "repeated_lines", lambda stats: 3 * stats["n_dup_lines"] > 2 * stats["n_lines"]
    ),
    Rule("echoed_words", lambda stats: 2 * stats["n_echo_words"] > stats["n_words"]),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule in the cascade, with its CPU seconds per document and its rejection rate on documents that reach it."""

    rule: Rule
    cost: float
    selectivity: float


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    sample_rows: int = 2000,
) -> list[CascadeStep]:
    """Order the rules by rejection rate per unit cost, measured on about ``sample_rows`` random documents.

    Each rejection rate is computed on the documents that pass all earlier rules. Ties (for example,
    on empty input) preserve the given order.
    """
    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    sample = documents.sample(fraction, seed=0).select(frames.valid_text())
    profile = frames.map_batches(
        sample,
        partial(_profile_rules, rules),
        "rejected array<boolean>, cost array<double>",
    )
    profile_rows = profile.collect()
    rejected = np.array([row.rejected for row in profile_rows], bool).reshape(
        len(profile_rows), len(rules)
    )
    costs = (
        np.mean([row.cost for row in profile_rows], axis=0)
        if profile_rows
        else np.zeros(len(rules))
    )

    steps, remaining = [], list(range(len(rules)))
    while remaining:
        selectivity = rejected.sum(axis=0) / max(len(rejected), 1)
        best = max(
            remaining,
            key=lambda index: (
                selectivity[index] / max(costs[index], 1e-12),
                -costs[index],
            ),
        )
        steps.append(
            CascadeStep(rules[best], float(costs[best]), float(selectivity[best]))
        )
        remaining.remove(best)
        rejected = rejected[~rejected[:, best]]
    return steps


def _profile_rules(rules: Sequence[Rule], column: pa.Array) -> frames.Columns:
    rejected = np.empty((len(column), len(rules)), bool)
    costs = np.empty((len(column), len(rules)))
    for index, rule in enumerate(rules):
        start_time = time.thread_time()
        rejected[:, index] = rule.rejects(Counts(column))
        costs[:, index] = (time.thread_time() - start_time) / len(column)
    return {"rejected": rejected.tolist(), "cost": costs.tolist()}


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the ``STATISTICS`` named in ``report``.

    ``kept`` depends only on the text, so duplicate rows get the same value. ``rejected_by`` is the first
    rule in the cascade to reject the row, or null; if several would, it depends on the profiled order.
    All counts are 0 for null or empty texts, so the standard rules reject them as too short.
    """
    cascade = [step.rule for step in plan_cascade(documents, rules, sample_rows)]
    schema = ", ".join([*(f"{name} long" for name in report), "rejected_by string"])
    annotated = frames.annotate(
        documents, partial(_run_cascade, cascade, report), schema
    )
    return annotated.withColumn("kept", F.col("rejected_by").isNull())


def _run_cascade(
    cascade: Sequence[Rule], report: Sequence[str], column: pa.Array
) -> frames.Columns:
    stats = Counts(column)
    report_columns = {name: stats[name] for name in report}
    rejected_by = np.full(len(column), None, object)
    remaining_indices = np.arange(len(column))
    for rule in cascade:
        if not len(remaining_indices):
            break
        rejected = rule.rejects(stats)
        rejected_by[remaining_indices[rejected]] = rule.name
        remaining_indices, stats = remaining_indices[~rejected], stats.only(~rejected)
    return {**report_columns, "rejected_by": rejected_by}
