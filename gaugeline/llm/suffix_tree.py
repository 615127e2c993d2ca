"""Language-model scoring with a probabilistic suffix tree over words (after Ron, Singer and Tishby, 1996).

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with one end token each. The
root is a unigram model over the full vocabulary. Every other node is a context of preceding tokens,
retained because its next-token distribution differs from that of its suffix. Each token is scored
using its longest matching context in the tree.

The tree grows with the corpus, so it is stored entirely in tables keyed by 64-bit n-gram fingerprints.
To count or look up n-grams, a block of texts sends one packed message to each bucket (a key range).
N-grams are deduplicated within each block, so common ones do not skew the buckets.

An n-gram is at most as frequent as its context and its suffix. Buckets therefore report which of a
block's n-grams are frequent, and for n >= 3 the block sends only those with a frequent context and suffix.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import arrays, frames
from gaugeline.llm.texts import Texts

# End-of-text token. Also serves as the start-of-text token before the first word.
_END_TOKEN = 0
_DISCOUNT = 0.75
# Target number of tokens per bucket, which bounds per-task memory.
_BUCKET_TOKENS = 1 << 19
# Lookup data is larger than the text, so lookups run in passes, each freeing its disk space before the next.
_TURNS = 2


@dataclass(frozen=True)
class SuffixTree:
    """A trained model with one table per n-gram length: unigrams, bigrams and so on.

    Each table holds an n-gram's ``key``, ``count`` and ``passed``: the backoff weight that it gives, as a
    context, to its suffix's prediction. The weight is below 1 exactly for the contexts retained in the tree.
    """

    train_tokens: int
    distinct_tokens: int
    levels: list[DataFrame]

    @property
    def context_counts(self) -> list[int]:
        """The number of retained contexts of each length, starting at one token."""
        return [level.where("passed < 1").count() for level in self.levels[:-1]]


@dataclass(frozen=True)
class _Block:
    """The tokens of consecutive rows, starting at row id ``first_row``."""

    first_row: int
    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table) -> "_Block":
        _, symbols = arrays.unpack_blobs(row["symbols"], np.uint64)
        _, codes = arrays.unpack_blobs(row["codes"], np.uint32)
        _, bounds = arrays.unpack_blobs(row["bounds"], np.int64)
        return cls(row["block"][0].as_py(), symbols[codes], bounds)

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end-position mask, keys and context keys of the n-grams of the given length."""
        keys = self.tokens
        contexts = np.zeros_like(self.tokens)
        end_mask = np.ones(len(keys), bool)
        for context_length in range(1, length):
            contexts = np.roll(keys, 1)
            keys = keys + arrays.mix64(contexts)
            if context_length > 1:
                end_mask = np.roll(end_mask, 1)
                end_mask[self.bounds[:-1]] = False
        return end_mask, keys[end_mask], contexts[end_mask]

    def extended(
        self, ends: np.ndarray, keys: np.ndarray, is_frequent: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend n-grams (n >= 2) to (n+1)-grams with a frequent context and suffix; return end positions and keys."""
        is_continuation = np.ones(len(self.tokens), bool)
        is_continuation[self.bounds[:-1]] = False
        context_indices = np.flatnonzero(
            is_frequent[:-1]
            & is_frequent[1:]
            & (np.diff(ends) == 1)
            & is_continuation[ends[1:]]
        )
        return ends[1:][context_indices], keys[1:][context_indices] + arrays.mix64(
            keys[context_indices]
        )

    def candidates(self, length: int, frequent_masks: list[np.ndarray]) -> np.ndarray:
        """Return the keys of this length that may be frequent, given masks of the frequent bigrams, trigrams, etc."""
        ends = np.arange(len(self.tokens))
        keys = self.sequences(min(length, 2))[1]
        for mask in frequent_masks:
            ends, keys = self.extended(ends, keys, _match_indices(keys, mask) >= 0)
        return keys


def _match_indices(keys: np.ndarray, found_mask: np.ndarray) -> np.ndarray:
    """Return each key's index among the sorted distinct keys selected by ``found_mask``, or -1 if not selected."""
    return pd.Index(_sorted_unique(keys).compress(found_mask)).get_indexer(keys)


def _suffix_keys(keys: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Derive suffix keys (first token dropped) from n-gram keys and their context keys (last token dropped)."""
    return keys - arrays.mix64(contexts)


@contextmanager
def _tokenize(
    documents: DataFrame, row: str
) -> Iterator[tuple[DataFrame, DataFrame, int]]:
    """Yield the documents (``text`` replaced by a ``row`` id and ``n_tokens``), their blocks and the token count."""
    block_col, batch_offset_col, first_row_col = (
        frames.temp_column_name() for _ in range(3)
    )

    def tokenize_batch(column: pa.Array) -> frames.Columns:
        words = Texts.of(column).lowered().words()
        codes, symbols = pd.factorize(
            np.insert(words.fingerprints(), words.bounds[1:], _END_TOKEN)
        )
        fields = {
            "symbols": symbols,
            "codes": codes.astype(np.uint32),
            "bounds": arrays.lengths_to_bounds(words.counts + 1),
        }
        # Store the packed block for the whole batch in its first row.
        first_row_bounds = np.minimum(np.arange(len(column) + 1), 1)
        packed = {
            name: arrays.blobs(first_row_bounds * len(values), values)
            for name, values in fields.items()
        }
        return {
            "n_tokens": words.counts + 1,
            batch_offset_col: np.arange(len(column)),
            block_col: arrays.to_struct_array(**packed),
        }

    schema = f"n_tokens long, {batch_offset_col} long, {block_col} struct<symbols binary, codes binary, bounds binary>"
    tokenized = (
        frames.annotate(documents, tokenize_batch, schema)
        .drop("text")
        .withColumn(row, F.monotonically_increasing_id())
    )
    tokenized = tokenized.withColumn(
        first_row_col, F.col(row) - F.col(batch_offset_col)
    ).drop(batch_offset_col)
    with frames.bucketed_table(tokenized, first_row_col, "blocks") as rows:
        blocks = rows.select(
            F.col(first_row_col).alias("block"), f"{block_col}.*"
        ).where("length(bounds) > 0")
        yield rows.drop(block_col, first_row_col), blocks, rows.agg(
            F.sum("n_tokens")
        ).first()[0] or 0


def _map_blocks(
    blocks: DataFrame,
    responses: list[DataFrame],
    func: Callable[[_Block, list[pa.Table]], frames.Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and the ``found`` masks of its earlier responses, starting with bigrams."""

    def apply_with_responses(
        packed: pa.Table, block_responses: pa.Table
    ) -> frames.Columns:
        return func(
            _Block.of(packed),
            [_replies_for_length(block_responses, length) for length in lengths],
        )

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield frames.to_record_batch(
                    func(_Block.of(batch.slice(i, 1)), []), arrow_schema
                )

    # The tree contains every token of the corpus, so unigram responses would prune almost nothing.
    arrow_schema = frames.arrow_schema(schema)
    lengths = range(2, len(responses) + 1)
    if not lengths:
        return blocks.mapInArrow(apply_to_batches, schema)
    found_masks = reduce(DataFrame.union, responses[1:]).select(
        "block", "bucket", "length", "found"
    )
    return frames.map_cogroups(
        blocks, found_masks, ["block"], apply_with_responses, schema
    )


def _replies_for_length(responses: pa.Table, length: int) -> pa.Table:
    """Return a block's responses for one n-gram length, in key order."""
    return responses.filter(responses["length"].to_numpy() == length).sort_by("bucket")


def _bucket_count(blocks: DataFrame, n_tokens: int) -> int:
    return max(
        math.ceil(n_tokens / _BUCKET_TOKENS),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )


def _range_indices(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """Assign each key to one of ``n_ranges`` equal-width key ranges."""
    return (keys >> 32) * n_ranges >> 32


def _partition_keys(keys: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted keys, returning the non-empty bucket ids and their slice bounds."""
    bucket_ids = _range_indices(keys, n_buckets)
    bucket_starts = np.flatnonzero(arrays.run_start_mask(bucket_ids))
    return bucket_ids[bucket_starts], np.append(bucket_starts, len(keys))


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return sorted_keys[arrays.run_start_mask(sorted_keys)]


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and the bounds of each run of equal keys in that order."""
    order = np.argsort(keys)
    return order, np.append(
        np.flatnonzero(arrays.run_start_mask(keys[order])), len(keys)
    )


def _bucket_of_key(n_buckets: int) -> Column:
    """Compute the bucket id of a row's ``key``, matching ``_partition_keys``."""
    return F.shiftrightunsigned(F.shiftrightunsigned("key", 32) * n_buckets, 32)


def train_suffix_tree(
    documents: DataFrame, depth: int = 3, min_count: int = 3
) -> SuffixTree:
    """Train a suffix tree on all documents, with contexts of up to ``depth`` tokens.

    An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size. A context is retained
    if its divergence from its suffix passes the Bayesian information criterion, or if it is the suffix of a longer
    retained context. Duplicate rows count each time. A null text is one end token; empty input gives an empty tree.
    """
    with (
        frames.working_tables(documents.sparkSession, "sequences") as store,
        _tokenize(documents.select("text"), "row") as (_, blocks, total_tokens),
    ):
        n_buckets = _bucket_count(blocks, total_tokens)
        responses = [_count_ngrams(blocks, [], 1, n_buckets)]
        unigrams = store(
            responses[0].selectExpr("inline(arrays_zip(keys, counts)) AS (key, count)")
        )
        ngram_counts = [
            unigrams.withColumns(
                {
                    "suffix": F.lit(None).cast("long"),
                    "suffix_count": F.lit(total_tokens),
                }
            )
        ]
        for length in range(2, depth + 2):
            responses.append(
                store(_count_ngrams(blocks, responses, min_count, n_buckets))
            )
            suffixes = ngram_counts[-1].selectExpr(
                "key AS suffix", "count AS suffix_count"
            )
            ngram_counts.append(
                store(
                    _with_contexts(blocks, responses[-1], length).join(
                        suffixes, "suffix"
                    )
                )
            )
        levels = [
            frames.keep(level, "tree")
            for level in _prune(ngram_counts, total_tokens, store)
        ]
    return SuffixTree(total_tokens, levels[0].count(), levels)


def _count_ngrams(
    blocks: DataFrame, prior_responses: list[DataFrame], min_count: int, n_buckets: int
) -> DataFrame:
    """Count the n-grams of the next length, given ``prior_responses`` for all shorter lengths.

    For each block and bucket, ``found`` marks, in key order, the candidates that occur at least ``min_count`` times.
    Each frequent n-gram is listed in the ``keys`` and ``counts`` of exactly one block that contains it.
    """
    length = len(prior_responses) + 1

    def emit_partial_counts(block: _Block, responses: list[pa.Table]) -> frames.Columns:
        frequent_masks = [
            pc.list_flatten(response["found"]).to_numpy() for response in responses
        ]
        keys, counts = np.unique(
            block.candidates(length, frequent_masks), return_counts=True
        )
        payload = {"keys": keys, "counts": counts.astype(np.uint32)}
        bucket_ids, bounds = _partition_keys(keys, n_buckets)
        routing_cols = {
            "block": np.full(len(bucket_ids), block.first_row),
            "bucket": bucket_ids,
        }
        return routing_cols | {
            name: arrays.blobs(bounds, values) for name, values in payload.items()
        }

    def merge_counts(messages: pa.Table) -> frames.Columns:
        bounds, keys = arrays.unpack_blobs(messages["keys"], np.int64)
        order, run_bounds = _runs(keys)
        counts = np.diff(
            arrays.lengths_to_bounds(
                arrays.unpack_blobs(messages["counts"], np.uint32)[1][order]
            )[run_bounds]
        )
        is_frequent = counts >= min_count
        found_mask = np.empty(len(keys), bool)
        totals = np.zeros(len(keys), np.int64)
        found_mask[order] = np.repeat(is_frequent, np.diff(run_bounds))
        totals[order[run_bounds[:-1][is_frequent]]] = counts[is_frequent]
        output_indices = np.flatnonzero(totals)
        output_bounds = np.searchsorted(output_indices, bounds)
        return {
            "block": messages["block"].to_numpy(),
            "bucket": messages["bucket"].to_numpy(),
            "found": arrays.lists(bounds, found_mask),
            "keys": arrays.lists(output_bounds, keys[output_indices]),
            "counts": arrays.lists(output_bounds, totals[output_indices]),
        }

    messages = _map_blocks(
        blocks,
        prior_responses,
        emit_partial_counts,
        "block long, bucket long, keys binary, counts binary",
    )
    schema = "block long, bucket long, found array<boolean>, keys array<long>, counts array<long>"
    return frames.map_groups(messages, ["bucket"], merge_counts, schema).withColumn(
        "length", F.lit(length)
    )


def _with_contexts(blocks: DataFrame, responses: DataFrame, length: int) -> DataFrame:
    """Add context and suffix keys to each frequent n-gram, using the block that ``_count_ngrams`` assigned it to."""

    def resolve_contexts(packed: pa.Table, block_ngrams: pa.Table) -> frames.Columns:
        keys, counts = (
            pc.list_flatten(block_ngrams[name]).to_numpy().astype(np.uint64)
            for name in ("keys", "counts")
        )
        _, all_keys, all_contexts = _Block.of(packed).sequences(length)
        indices = pd.Index(keys).get_indexer(all_keys)
        hits = np.flatnonzero(indices >= 0)
        contexts = np.empty_like(keys)
        contexts[indices[hits]] = all_contexts[hits]
        columns = {
            "key": keys,
            "context": contexts,
            "suffix": _suffix_keys(keys, contexts),
            "count": counts,
        }
        return {name: values.view(np.int64) for name, values in columns.items()}

    frequent_ngrams = responses.select("block", "keys", "counts").where(
        "size(keys) > 0"
    )
    return frames.map_cogroups(
        blocks,
        frequent_ngrams,
        ["block"],
        resolve_contexts,
        "key long, context long, suffix long, count long",
    )


def _prune(
    ngram_counts: list[DataFrame], total_tokens: int, store: frames.Store
) -> list[DataFrame]:
    """Build the tree levels, pruning from the longest contexts down. Pruned contexts get a backoff weight of 1."""
    levels = [ngram_counts[-1].selectExpr("key", "count", "1D AS passed")]
    retained = ngram_counts[-1].limit(0)
    for longer_ngrams, contexts in pairwise(reversed(ngram_counts)):
        retained = store(
            _select_contexts(contexts, longer_ngrams, retained, total_tokens)
        )
        level = contexts.join(retained.select("key", "passed"), "key", "left")
        levels.insert(
            0, level.selectExpr("key", "count", "coalesce(passed, 1D) AS passed")
        )
    return levels


def _select_contexts(
    contexts: DataFrame,
    longer_ngrams: DataFrame,
    longer_retained: DataFrame,
    total_tokens: int,
) -> DataFrame:
    """Select the contexts of one length to retain, with backoff weights from interpolated absolute discounting."""
    next_token_stats = longer_ngrams.groupBy(F.col("context").alias("key")).agg(
        F.count("*").alias("followers"),
        F.sum("count").alias("followed"),
        F.sum("suffix_count").alias("suffix_followed"),
        F.expr("sum(count * ln(count / suffix_count))").alias("log_ratios"),
    )
    # Pool the infrequent next tokens into one additional outcome.
    rare_count = F.expr("count - followed")
    suffix_rare_count = F.expr("suffix_count - suffix_followed")
    log_ratios = F.col("log_ratios") + F.when(
        rare_count > 0, rare_count * F.ln(rare_count / suffix_rare_count)
    ).otherwise(0)
    log_likelihood_gain = log_ratios - F.expr("count * ln(count / suffix_count)")
    passes_bic = 2 * log_likelihood_gain > F.col("followers") * math.log(
        max(total_tokens, 1)
    )

    required_suffixes = longer_retained.selectExpr(
        "suffix AS key", "true AS is_needed"
    ).distinct()
    retained = (
        contexts.join(next_token_stats, "key")
        .join(required_suffixes, "key", "left")
        .where(passes_bic | F.col("is_needed"))
    )
    return retained.select(
        "key",
        "suffix",
        ((rare_count + _DISCOUNT * F.col("followers")) / F.col("count")).alias(
            "passed"
        ),
    )


def score_with_tree(documents: DataFrame, tree: SuffixTree) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score``.

    Both scores are log10 probabilities of the whole text. ``base_score`` uses only the root, with add-0.5 smoothing
    over the vocabulary and one unknown token; ``score`` uses the full tree. A null or empty text is one end token.
    """
    row = frames.temp_column_name()
    with (
        frames.working_tables(documents.sparkSession, "tokens") as store,
        _tokenize(documents, row) as (rows, blocks, total_tokens),
    ):
        n_buckets = _bucket_count(blocks, max(total_tokens, tree.train_tokens))
        split_points = map(
            int,
            rows.select(row).approxQuantile(
                row, [i / _TURNS for i in range(1, _TURNS)], 0.01
            ),
        )
        splits = [
            blocks.where(f"block >= {low} AND block < {high}")
            for low, high in pairwise([0, *split_points, 2**63 - 1])
        ]
        scores = reduce(
            DataFrame.union,
            [_score_blocks(split, tree, n_buckets, row, store) for split in splits],
        )
        return frames.keep(
            rows.drop("base_score", "score", "n_known").join(scores, row).drop(row),
            "scores",
        )


def _score_blocks(
    blocks: DataFrame, tree: SuffixTree, n_buckets: int, row: str, store: frames.Store
) -> DataFrame:
    """Score the texts in the blocks and materialize the result, keyed by the ``row`` id column."""
    score_fn = partial(
        _score_block,
        row,
        len(tree.levels),
        tree.train_tokens + 0.5 * (tree.distinct_tokens + 1),
    )
    schema = f"{row} long, base_score double, score double, n_known long"
    with frames.working_tables(blocks.sparkSession, "lookups") as store_lookup:
        responses = []
        for level in tree.levels:
            responses.append(
                store_lookup(_look_up_ngrams(blocks, responses, level, n_buckets))
            )
        return store(
            frames.map_cogroups(
                blocks, reduce(DataFrame.union, responses), ["block"], score_fn, schema
            )
        )


def _look_up_ngrams(
    blocks: DataFrame,
    prior_responses: list[DataFrame],
    level: DataFrame,
    n_buckets: int,
) -> DataFrame:
    """Look up candidates in a tree level, returning a found mask and matched values per block and bucket, in key order.

    ``prior_responses`` holds the lookup responses for all earlier levels.
    """
    length = len(prior_responses) + 1

    def build_requests(block: _Block, responses: list[pa.Table]) -> frames.Columns:
        keys = _sorted_unique(
            block.candidates(length, [_found_mask(response) for response in responses])
        )
        bucket_ids, bounds = _partition_keys(keys, n_buckets)
        return {
            "block": np.full(len(bucket_ids), block.first_row),
            "bucket": bucket_ids,
            "keys": arrays.blobs(bounds, keys),
        }

    def resolve_requests(requests: pa.Table, known_ngrams: pa.Table) -> frames.Columns:
        bounds, keys = arrays.unpack_blobs(requests["keys"], np.int64)
        indices = pd.Index(known_ngrams["key"].to_numpy()).get_indexer(keys)
        found_mask = indices >= 0
        hits = indices[found_mask]
        hit_bounds = arrays.lengths_to_bounds(found_mask)[bounds]
        return {
            "block": requests["block"].to_numpy(),
            "bucket": requests["bucket"].to_numpy(),
            "found": arrays.blobs(bounds, found_mask),
            "counts": arrays.blobs(hit_bounds, known_ngrams["count"].to_numpy()[hits]),
            "passed": arrays.blobs(hit_bounds, known_ngrams["passed"].to_numpy()[hits]),
        }

    requests = _map_blocks(
        blocks, prior_responses, build_requests, "block long, bucket long, keys binary"
    )
    known_ngrams = level.withColumn("bucket", _bucket_of_key(n_buckets))
    schema = "block long, bucket long, found binary, counts binary, passed binary"
    return frames.map_cogroups(
        requests, known_ngrams, ["bucket"], resolve_requests, schema
    ).withColumn("length", F.lit(length))


def _found_mask(answers: pa.Table) -> np.ndarray:
    """Return a mask of which keys requested by a block were found in the level."""
    return arrays.unpack_blobs(answers["found"], bool)[1]


def _iter_ngram_stats(
    block: _Block, answers: pa.Table, longest: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the count and backoff weight of the n-gram ending at each token (0 and 1 if absent)."""
    for length in range(1, longest + 1):
        if length <= 2:
            ends = np.arange(len(block.tokens))
            keys = block.sequences(length)[1]
        level_responses = _replies_for_length(answers, length)
        _, counts = arrays.unpack_blobs(level_responses["counts"], np.int64)
        _, backoff_weights = arrays.unpack_blobs(level_responses["passed"], np.float64)
        hits = np.full(len(block.tokens), -1)
        hits[ends] = indices = _match_indices(keys, _found_mask(level_responses))
        yield np.append(counts, 0)[hits], np.append(backoff_weights, 1)[hits]
        if 2 <= length < longest:
            ends, keys = block.extended(ends, keys, indices >= 0)


def _score_block(
    row: str, longest: int, mass: float, packed: pa.Table, answers: pa.Table
) -> frames.Columns:
    block = _Block.of(packed)
    ngram_stats = _iter_ngram_stats(block, answers, longest)
    counts, backoff_weights = next(ngram_stats)
    is_known = counts > 0
    probs = unigram_probs = (counts + 0.5) / mass
    for level_stats in ngram_stats:
        context_counts = np.roll(counts, 1)
        context_weights = np.roll(backoff_weights, 1)
        counts, backoff_weights = level_stats
        discounted_probs = np.divide(
            counts - _DISCOUNT,
            context_counts,
            out=np.zeros(len(unigram_probs)),
            where=(context_weights < 1) & (counts > 0),
        )
        probs = discounted_probs + context_weights * probs
    return {
        row: block.first_row + np.arange(len(block.bounds) - 1),
        "base_score": arrays.totals(np.log10(unigram_probs), block.bounds),
        "score": arrays.totals(np.log10(probs), block.bounds),
        "n_known": arrays.totals(is_known, block.bounds),
    }
