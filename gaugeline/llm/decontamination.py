"""Benchmark contamination detection with an Aho-Corasick automaton.

Items and documents are normalised the same way: A-Z is lowercased and words are separated by one space.
Words consist of digits, letters and any non-ASCII characters. One automaton holds the n-grams of all
items, so each text is scanned once regardless of the number of items, with no shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import arrays, frames
from gaugeline.llm.texts import Texts
from gaugeline.operators.skew import LookupTable

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SPANS_TYPE = "array<struct<first_word: int, end_word: int, start: int, end: int>>"

# Merges overlapping or adjacent spans found by different automata.
_MERGE_SPANS_SQL = """aggregate(array_sort({spans}), CAST(array() AS {type}), (merged, span) ->
    CASE WHEN span.first_word <= try_element_at(merged, -1).end_word THEN
        array_append(slice(merged, 1, size(merged) - 1), named_struct(
            'first_word', element_at(merged, -1).first_word,
            'end_word', greatest(element_at(merged, -1).end_word, span.end_word),
            'start', element_at(merged, -1).start,
            'end', greatest(element_at(merged, -1).end, span.end)))
    ELSE array_append(merged, span) END)"""


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 512 << 10,
) -> DataFrame:
    """Annotate documents with the spans that match ``window`` consecutive words of a benchmark item, and the item ids.

    ``benchmark`` has ``item_id`` and the text ``fields``, such as question and answer. A field shorter than
    ``window`` is matched whole; null fields and fields without words are ignored. Adds ``hit_spans`` (word
    indices and code point offsets in the original text, end-exclusive), ``item_ids`` as sorted
    strings, ``n_words``, ``n_hit`` and ``contaminated``. Item ids are deduplicated; an item with a
    null id still produces hits but is not listed. Null text has no words.

    An automaton uses about 400 bytes per byte of benchmark text, so a benchmark larger than ``automaton_bytes``
    is split into shards of about that size, each scanned separately. The result is the same, and
    only the hits are materialised between scans.
    """
    passages = F.explode(F.array(*map(frames.valid_text, fields))).alias("text")
    items = (
        benchmark.select(F.col("item_id").cast("string"), passages)
        .filter("text != ''")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(1, math.ceil(total_bytes / automaton_bytes))
    item_shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))

    shards = [items.filter(item_shard == shard_id) for shard_id in range(num_shards)]
    scanned_df = (
        _scan(documents, items, window)
        if num_shards == 1
        else _scan_in_parts(documents, shards, window)
    )
    n_hit = F.expr(
        "aggregate(hit_spans, 0L, (total, span) -> total + span.end_word - span.first_word)"
    )
    return scanned_df.withColumns(
        {"n_hit": n_hit, "contaminated": F.size("hit_spans") > 0}
    )


def _scan(documents: DataFrame, items: DataFrame, window: int) -> DataFrame:
    broadcast_items = documents.sparkSession.sparkContext.broadcast(items.toArrow())
    schema = f"n_words long, hit_spans {_SPANS_TYPE}, item_ids array<string>"
    return frames.annotate(
        documents,
        lambda column: _find_matches(_build_automaton(broadcast_items, window), column),
        schema,
    )


def _scan_in_parts(
    documents: DataFrame, shards: Sequence[DataFrame], window: int
) -> DataFrame:
    """Scan once per shard, aggregating earlier hits by distinct text and merging them into the final scan."""
    join_key = frames.temp_column_name()
    prior_hits_col = frames.temp_column_name()
    keyed_df = documents.withColumn(join_key, frames.text_digest())
    with frames.working_tables(documents.sparkSession, "parts") as store:
        scans = (
            _scan(keyed_df.select(join_key, "text"), items, window).filter(
                "size(hit_spans) > 0"
            )
            for items in shards[:-1]
        )
        hits = [
            store(scan.select(join_key, "hit_spans", "item_ids").distinct())
            for scan in scans
        ]
        hits_agg = F.struct(
            *(
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("hit_spans", "item_ids")
            )
        )
        prior_hits = frames.keep(
            reduce(DataFrame.union, hits)
            .groupBy(join_key)
            .agg(hits_agg.alias(prior_hits_col)),
            "hits",
        )

    scanned_df = _scan(
        LookupTable(prior_hits, join_key).join_to(keyed_df, "left"), shards[-1], window
    )
    concat_prior_hits = (
        f"concat(coalesce({prior_hits_col}.{{0}}, array()), {{0}})".format
    )
    spans = F.expr(
        _MERGE_SPANS_SQL.format(spans=concat_prior_hits("hit_spans"), type=_SPANS_TYPE)
    )
    item_ids = F.array_sort(F.array_distinct(F.expr(concat_prior_hits("item_ids"))))
    return scanned_df.withColumns({"hit_spans": spans, "item_ids": item_ids}).drop(
        join_key, prior_hits_col
    )


class _NormalisedBatch:
    """A batch's normalised words, each surrounded by single spaces, in one string with one character per byte."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        self.texts = Texts.of(column).lowered()
        self.words = self.texts.words(_SEPARATORS)
        keep_mask = ~self.texts.among(_SEPARATORS)
        keep_mask[self.words.ends] = True
        # Offsets of the space before each word, plus the trailing space.
        self.spaces = arrays.lengths_to_bounds(self.words.ends - self.words.starts + 1)
        data = np.insert(self.texts.data[keep_mask], 0, 0)
        data[self.spaces] = ord(" ")
        self._content = data.tobytes().decode("latin-1")

    def between(self, start: int, end: int) -> str:
        """Return the words from ``start`` to ``end`` (exclusive), including the surrounding spaces."""
        return self._content[self.spaces[start] : self.spaces[end] + 1]


@lru_cache(maxsize=1)
def _build_automaton(items: Broadcast, window: int) -> ahocorasick.Automaton:
    """Build an automaton that maps each n-gram to its word count and item ids. Cached per worker."""
    normalised = _NormalisedBatch(items.value["text"])
    words = normalised.words
    ids_by_ngram = defaultdict(set)
    for item_id, first_word, count in zip(
        items.value["item_id"].to_pylist(), words.bounds, words.counts
    ):
        length = min(int(count), window)
        for start in (
            range(first_word, first_word + count - length + 1) if count else ()
        ):
            ids_by_ngram[normalised.between(start, start + length), length].add(item_id)
    automaton = ahocorasick.Automaton()
    for (pattern, length), item_ids in ids_by_ngram.items():
        automaton.add_word(pattern, (length, frozenset(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _find_matches(automaton: ahocorasick.Automaton, column: pa.Array) -> frames.Columns:
    normalised = _NormalisedBatch(column)
    texts, words = normalised.texts, normalised.words
    item_ids = [[] for _ in range(len(texts))]
    hit_ranges = [np.empty((2, 0), np.int64)]
    for text_index in np.flatnonzero(words.counts) if len(automaton) else ():
        start, end = words.bounds[text_index : text_index + 2]
        if matches := list(automaton.iter(normalised.between(start, end))):
            positions, payloads = zip(*matches)
            lengths, id_sets = zip(*payloads)
            ends = (
                np.searchsorted(normalised.spaces, normalised.spaces[start] + positions)
                - start
            )
            hit_ranges.append(
                start
                + np.stack(
                    arrays.find_true_runs(
                        arrays.coverage_mask(end - start, ends - lengths, ends)
                    )
                )
            )
            item_ids[text_index] = sorted(frozenset().union(*set(id_sets)))

    first, end = np.concatenate(hit_ranges, axis=1)
    bounds = np.searchsorted(first, words.bounds)
    text_indices = arrays.bounds_to_parent_indices(bounds)
    spans = arrays.to_struct_array(
        first_word=first - words.bounds[text_indices],
        end_word=end - words.bounds[text_indices],
        start=texts.characters_before(words.starts[first], text_indices),
        end=texts.characters_before(words.ends[end - 1], text_indices),
    )
    return {
        "n_words": words.counts,
        "hit_spans": arrays.lists(bounds, spans),
        "item_ids": item_ids,
    }
