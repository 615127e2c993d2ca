"""Byte-level BPE encoding and decoding of Arrow batches with the ``tokenizers`` library.

A vocabulary is a JSON-serialised ``tokenizers.Tokenizer``. It is read once on the driver
and broadcast; its size depends on the file, not on the corpus.
"""

import base64
from collections.abc import Mapping
from functools import lru_cache
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from gaugeline.llm import arrays, frames
from gaugeline.llm.texts import Spans, Texts
from gaugeline.llm.vocabularies import token_to_unicode, unspell

_PACKED_ID = np.dtype("<u4")
_SEGMENTS_PER_CALL = 2048
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def vocabulary_from_ranks(path: str | Path) -> str:
    """Convert a ``.tiktoken`` rank file built for the GPT-2 split pattern to a vocabulary with the same ids.

    Rank files do not list merges, so each token's merge is recovered as the last one applied when encoding
    its bytes. As in ``tiktoken``, a pre-token that is already in the vocabulary is never split.
    """
    rows = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
    merge_candidates = (
        _find_merge_pair(token, ranks) for token in sorted(ranks, key=ranks.get)
    )
    merges = [
        (token_to_unicode(parts[0]), token_to_unicode(parts[1]))
        for parts in merge_candidates
        if len(parts) == 2
    ]
    tokenizer = Tokenizer(
        models.BPE(
            {token_to_unicode(token): rank for token, rank in ranks.items()},
            merges,
            ignore_merges=True,
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=True
    )
    return tokenizer.to_str()


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        candidates = [
            (ranks[pair], index)
            for index, pair in enumerate(map(b"".join, pairwise(parts)))
            if pair in ranks
        ]
        if not candidates:
            break
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def encode_texts(
    documents: DataFrame, vocabulary: str, offsets: bool = False, packed: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. Special tokens are not used, and null or empty text yields no tokens.

    The ids are an array or, if ``packed``, little-endian unsigned 32-bit integers in one binary value.
    ``offsets`` adds each token's ``start`` and ``end`` as code point offsets; when a character is
    split across tokens, each of their spans includes it.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(column: pa.Array) -> frames.Columns:
        codec = _get_codec(broadcast_vocab.value)
        texts = Texts.of(column)
        bounds, ids = codec.encode(texts)
        columns = {
            "token_ids": (arrays.blobs if packed else arrays.lists)(bounds, ids),
            "n_tokens": np.diff(bounds),
        }
        return (
            {**columns, "offsets": codec.offsets(texts, bounds, ids)}
            if offsets
            else columns
        )

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    if offsets:
        schema += ", offsets array<struct<start: int, end: int>>"
    return frames.annotate(documents, encode_batch, schema)


def decode_tokens(df: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded_bytes`` and ``decoded_text`` from array or packed ``token_ids``; null decodes as empty.

    Bytes are concatenated before UTF-8 decoding, so a character split across tokens is restored.
    If the ids begin or end mid-character, the bytes are preserved exactly and the text has
    U+FFFD at that position. Null and out-of-vocabulary ids decode to U+FFFD.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(column: pa.Array) -> frames.Columns:
        if pa.types.is_list(column.type):
            bounds = arrays.lengths_to_bounds(
                column.value_lengths().fill_null(0).to_numpy()
            )
            ids = column.flatten().fill_null(-1).to_numpy()
        else:
            bounds, ids = arrays.unpack_blobs(column, _PACKED_ID)
        return {"decoded_bytes": _get_codec(broadcast_vocab.value).decode(bounds, ids)}

    decoded_df = frames.annotate(
        df, decode_batch, "decoded_bytes binary", F.col("token_ids")
    )
    return decoded_df.withColumn("decoded_text", frames.valid_text("decoded_bytes"))


class _Codec:
    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        self._unknown = max(id_to_token) + 1
        tokens = [
            unspell(id_to_token[i]) if i in id_to_token else _REPLACEMENT
            for i in range(self._unknown + 1)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._lengths = np.array([len(token) for token in tokens])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the bounds and ids of each text's tokens. Each distinct segment is tokenised once per batch."""
        segments = _split_segments(texts)
        unique = arrays.distinct(segments.fingerprints())
        chunks = batched(
            segments.contents(unique.first).cast(pa.large_string()).to_pylist(),
            _SEGMENTS_PER_CALL,
        )
        encodings = (
            self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            for chunk in chunks
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), _PACKED_ID
        )

        sizes = (segments.ends - segments.starts)[unique.first]
        token_bounds = np.searchsorted(
            arrays.lengths_to_bounds(self._lengths[ids]),
            arrays.lengths_to_bounds(sizes),
        )
        counts = np.diff(token_bounds)[unique.inverse]
        return (
            arrays.lengths_to_bounds(counts)[segments.bounds],
            ids[arrays.concat_ranges(token_bounds[unique.inverse], counts)],
        )

    def offsets(self, texts: Texts, bounds: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Return the start and end character offsets of each token."""
        text_indices = arrays.bounds_to_parent_indices(bounds)
        byte_offsets = arrays.lengths_to_bounds(self._lengths[ids])
        start = (
            texts.characters_before(byte_offsets[:-1] + text_indices + 1, text_indices)
            - 1
        )
        end = texts.characters_before(byte_offsets[1:] + text_indices, text_indices)
        return arrays.lists(bounds, arrays.to_struct_array(start=start, end=end))

    def decode(self, bounds: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes."""
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        byte_offsets, data = arrays.unpack_blobs(self._tokens.take(ids), np.uint8)
        return arrays.blobs(byte_offsets[bounds], data)


@lru_cache(maxsize=1)
def _get_codec(vocabulary: str) -> _Codec:
    return _Codec(vocabulary)


def _split_segments(texts: Texts) -> Spans:
    """Split texts before each space adjacent to a visible ASCII character, where the pre-tokeniser always splits too."""
    data = texts.data
    is_visible = (data > 0x20) & (data < 0x7F)
    is_segment_start = (data == 0x20) & (
        np.roll(is_visible, 1) | np.roll(is_visible, -1)
    )
    is_text_end = np.zeros(len(data), bool)
    is_segment_start[texts.bounds[:-1]] = is_text_end[texts.bounds[1:] - 1] = True
    split_points = np.flatnonzero(is_segment_start | is_text_end)
    start_indices = np.flatnonzero(~is_text_end[split_points])
    return texts.spans(split_points[start_indices], split_points[start_indices + 1])
