"""Substring deduplication: remove repeated passages by doubling the window length at each level.

A window can only repeat if all shorter windows inside it do, so only the first level scans every
window, at a quarter of the target length. Each later level doubles the length and scans only the
passages that repeated at the previous level, until no candidates remain.

Within a level, passages are hash-partitioned into blocks of a few megabytes. A block sends each
distinct window once to the shard that owns its fingerprint, which reports whether any other block
contains it. This limits skew: even a window that makes up a third of the corpus costs its shard
only one entry per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import arrays, frames
from gaugeline.llm.texts import Texts, window_fingerprints
from gaugeline.operators.skew import LookupTable

_DOCUMENT_KEY = ["rank", "variant"]
_MESSAGE_SCHEMA = "block long, shard long, entries binary"
_PASSAGE_SCHEMA = "rank long, variant long, first_word int, n_words int, is_cut boolean, text binary, n_bytes long"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<first_word: int, n_words: int>>"

# Window status returned by a shard: only in this block, first seen in this block, or seen earlier in another block.
_ALONE, _FIRST, _PRECEDED = range(3)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 20,
    measure_longest: bool = True,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. "Earlier" means a smaller
    ``doc_id`` or a smaller offset in the same document, and is evaluated on the original input.
    ``text`` is replaced by the remaining text, preserving its whitespace. Adds the input's ``n_words``,
    ``n_removed``, the ``removed`` word ranges and ``longest_repeat``: the largest length among ``window``,
    ``2 * window``, ``4 * window``, ... at which a window of the document occurs anywhere else, or 0. Longer
    levels do not affect what is removed, so doubling stops at ``window`` if ``measure_longest`` is false.

    Null texts stay null and have no words. Null ids sort last. Different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and all get the same result.
    Windows are compared by fingerprint, with a false match rate of about 1 in 10^13 at any corpus size.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = documents.select(
        _document_sort_key().alias("place"),
        frames.valid_text().cast("binary").alias("text"),
    )
    full_texts = texts.selectExpr(
        "place.*", "0 AS first_word", "text", "octet_length(text) AS n_bytes"
    )
    with frames.working_tables(documents.sparkSession, "levels") as store:
        level_results = []
        for length, passages in _iter_doubling_levels(
            full_texts, window, block_bytes, store
        ):
            level_results.append(
                passages.withColumn("length", F.lit(length).cast("long"))
            )
            if length == window and not measure_longest:
                break
        repeats = reduce(DataFrame.unionByName, level_results).filter(
            F.col("length") >= window
        )
        cuts = F.collect_list(
            F.when(F.col("is_cut"), F.struct("first_word", "n_words"))
        )
        doc_results = repeats.groupBy(*_DOCUMENT_KEY).agg(
            cuts.alias("cuts"), F.max("length").alias("longest")
        )
        doc_results = frames.keep(doc_results, "cuts")

    join_key = frames.temp_column_name()
    result_col = frames.temp_column_name()
    result = F.col(result_col)
    lookup = doc_results.selectExpr(
        f"string(struct(rank, variant)) AS {join_key}",
        f"struct(cuts, longest) AS {result_col}",
    )
    joined = LookupTable(lookup, join_key).join_to(
        documents.withColumn(join_key, _document_sort_key().cast("string")), "left"
    )
    deduplicated = frames.annotate(
        joined, _remove_word_ranges, _RESULT_SCHEMA, frames.valid_text(), result["cuts"]
    )
    return deduplicated.withColumn(
        "longest_repeat", F.coalesce(result["longest"], F.lit(0))
    ).drop(join_key, result_col)


def _document_sort_key() -> Column:
    """Build the key that orders documents in the corpus, as a struct of two non-null integers."""
    rank = f"coalesce(bigint(doc_id), {2**63 - 1})"
    variant = f"shiftrightunsigned(xxhash64(text), 2) + if(doc_id IS NULL, {2**62}, 0)"
    return F.expr(f"struct({rank} AS rank, {variant} AS variant)")


@dataclass(frozen=True)
class _Level:
    length: int
    window: int
    blocks: int

    @property
    def next_length(self) -> int:
        return (
            min(2 * self.length, self.window)
            if self.length < self.window
            else 2 * self.length
        )

    @property
    def decides(self) -> bool:
        return self.length == self.window

    @property
    def shards(self) -> int:
        return math.ceil(self.blocks / 2)

    @property
    def entry(self) -> np.dtype:
        """The dtype of a window entry sent to a shard. 32-bit keys suffice while a collision only adds a candidate."""
        key_field = [("key", "<u4" if self.length < self.window else "<u8")]
        return np.dtype(
            key_field + [(name, "<i8") for name in _DOCUMENT_KEY if self.decides]
        )


def _iter_doubling_levels(
    candidates: DataFrame, window: int, block_bytes: int, store: frames.Store
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's window length and the passages whose windows of that length all occur at least twice."""
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    length = math.ceil(window / 4)
    total_bytes = _total_bytes(candidates)
    while True:
        level = _Level(
            length,
            window,
            blocks=max(parallelism, math.ceil(total_bytes / block_bytes)),
        )
        candidates = store(
            _find_repeated_passages(candidates.filter("n_bytes > 0"), level)
        )
        yield length, candidates
        length = level.next_length
        total_bytes = _total_bytes(candidates)
        if not total_bytes:
            return


def _total_bytes(passages: DataFrame) -> int:
    return passages.agg(F.sum("n_bytes")).first()[0] or 0


def _find_repeated_passages(candidates: DataFrame, level: _Level) -> DataFrame:
    block_id = F.pmod(F.xxhash64(*_DOCUMENT_KEY), F.lit(level.blocks)).alias("block")
    partitioned = candidates.select(
        block_id, *_DOCUMENT_KEY, "first_word", "text"
    ).repartition("block")
    blocks = partitioned.dropDuplicates(["block", *_DOCUMENT_KEY, "first_word"])
    requests = frames.map_groups(
        blocks,
        ["block"],
        lambda passages: _Block(passages, level).questions(),
        _MESSAGE_SCHEMA,
    )
    responses = frames.map_groups(
        requests, ["shard"], partial(_resolve_shard_entries, level), _MESSAGE_SCHEMA
    )
    arrow_schema = frames.arrow_schema(_PASSAGE_SCHEMA)

    def extract_repeats(passages: pa.Table, block_responses: pa.Table) -> pa.Table:
        return pa.table(
            frames.to_record_batch(
                _Block(passages, level).repeats(block_responses), arrow_schema
            )
        )

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(extract_repeats, _PASSAGE_SCHEMA)
    )


class _Block:
    """The windows of a block's passages, in corpus order regardless of input row order."""

    def __init__(self, passages: pa.Table, level: _Level):
        self._level = level
        self._passages = passages.sort_by(
            [(name, "ascending") for name in (*_DOCUMENT_KEY, "first_word")]
        )
        self._words = Texts.of(self._passages["text"]).words()
        self._starts = self._words.window_starts(level.length)
        self._windows = arrays.distinct(
            window_fingerprints(self._words.fingerprints(), self._starts, level.length)
        )

    def _of_passage(self, name: str, word_indices: np.ndarray) -> np.ndarray:
        return self._passages[name].to_numpy()[self._words.owners[word_indices]]

    def questions(self) -> frames.Columns:
        """Build one request per shard. One fingerprint selects the shard; an independent one is the key within it."""
        starts = self._starts[self._windows.first]
        entries = np.empty(len(starts), self._level.entry)
        entries["key"] = window_fingerprints(
            self._words.fingerprints(seed=1), starts, self._level.length
        )
        for name in entries.dtype.names[1:]:
            entries[name] = self._of_passage(name, starts)
        shard_ids = (self._windows.values >> 32) * self._level.shards >> 32
        shard_starts = np.flatnonzero(arrays.run_start_mask(shard_ids))
        return {
            "block": self._of_passage("block", starts[shard_starts]),
            "shard": shard_ids[shard_starts],
            "entries": arrays.blobs(np.append(shard_starts, len(entries)), entries),
        }

    def repeats(self, responses: pa.Table) -> frames.Columns:
        """Return the runs of repeated windows, with their text if the next level needs it, and the runs to remove."""
        windows, words = self._windows, self._words
        _, statuses = arrays.unpack_blobs(
            responses.sort_by("shard")["entries"], np.uint8
        )
        is_repeated = ((statuses != _ALONE) | (windows.counts > 1))[windows.inverse]
        should_remove = np.full(len(self._starts), self._level.decides)
        should_remove[windows.first[statuses != _PRECEDED]] = False

        repeated_runs = self._runs(is_repeated)
        cuts = self._runs(should_remove)
        first, last = np.concatenate([repeated_runs, cuts], axis=1)
        is_cut = np.arange(len(first)) >= repeated_runs.shape[1]
        is_candidate = ~is_cut & (last - first + 1 >= self._level.next_length)
        text = words.stretches(first[is_candidate], last[is_candidate]).take(
            pa.array(is_candidate.cumsum() - 1, mask=~is_candidate)
        )
        return {
            **{name: self._of_passage(name, first) for name in _DOCUMENT_KEY},
            "first_word": self._of_passage("first_word", first)
            + first
            - words.bounds[words.owners[first]],
            "n_words": last - first + 1,
            "is_cut": is_cut,
            "text": text,
            "n_bytes": pc.binary_length(text),
        }

    def _runs(self, mask: np.ndarray) -> np.ndarray:
        """Return the first and last word index of each run of consecutive windows selected by ``mask``."""
        starts = self._starts[mask]
        is_run_start = arrays.run_start_mask(
            starts + self._words.owners[starts] - np.arange(len(starts))
        )
        return np.stack(
            [
                starts[is_run_start],
                starts[np.roll(is_run_start, -1)] + self._level.length - 1,
            ]
        )


def _resolve_shard_entries(level: _Level, questions: pa.Table) -> frames.Columns:
    """Build a shard's response to each block's request, with one status per entry."""
    bounds, entries = arrays.unpack_blobs(questions["entries"], level.entry)
    keys = arrays.distinct(np.ascontiguousarray(entries["key"]))
    duplicates = np.flatnonzero(keys.counts[keys.inverse] > 1)
    statuses = np.full(len(entries), _ALONE, np.uint8)
    statuses[duplicates] = _FIRST
    if level.decides:
        order = duplicates[
            np.lexsort(
                [entries[name][duplicates] for name in reversed(entries.dtype.names)]
            )
        ]
        statuses[order[~arrays.run_start_mask(entries["key"][order])]] = _PRECEDED
    routing_cols = {name: questions[name].to_numpy() for name in ("block", "shard")}
    return {**routing_cols, "entries": arrays.blobs(bounds, statuses)}


def _remove_word_ranges(column: pa.Array, cuts: pa.Array) -> frames.Columns:
    """Remove the word ranges in ``cuts`` from each text, including their trailing whitespace."""
    texts = Texts.of(column)
    words = texts.words()
    flat_cuts = cuts.flatten()
    text_indices = np.repeat(
        np.arange(len(texts)), cuts.value_lengths().fill_null(0).to_numpy()
    )
    # Pad each text with one slot so that ranges from adjacent texts are not merged.
    padded_bounds = words.bounds + np.arange(len(texts) + 1)
    cut_starts = padded_bounds[text_indices] + flat_cuts.field("first_word").to_numpy()
    run_starts, run_ends = arrays.find_true_runs(
        arrays.coverage_mask(
            padded_bounds[-1],
            cut_starts,
            cut_starts + flat_cuts.field("n_words").to_numpy(),
        )
    )
    bounds = np.searchsorted(run_starts, padded_bounds)
    text_indices = arrays.bounds_to_parent_indices(bounds)

    terminator_offsets = texts.bounds[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[run_ends - text_indices],
        terminator_offsets[text_indices],
    )
    keep_mask = ~arrays.coverage_mask(
        len(texts.data), words.starts[run_starts - text_indices], byte_ends
    )
    keep_mask[terminator_offsets] = False
    remaining_text = arrays.blobs(
        arrays.lengths_to_bounds(arrays.totals(keep_mask, texts.bounds)),
        texts.data[keep_mask],
    )
    return {
        "text": pc.if_else(column.is_valid(), remaining_text, None),
        "n_words": words.counts,
        "n_removed": arrays.totals(run_ends - run_starts, bounds),
        "removed": arrays.lists(
            bounds,
            arrays.to_struct_array(
                first_word=run_starts - padded_bounds[text_indices],
                n_words=run_ends - run_starts,
            ),
        ),
    }
