"""Count tokens without materializing them, using a tokenizer compiled into finite-state transducers."""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gaugeline.llm import arrays, frames
from gaugeline.llm.texts import Texts
from gaugeline.llm.transducers import Kind, MergeTransducer, piece_starts
from gaugeline.llm.vocabularies import token_to_unicode, unspell

# Sentinel bytes that never occur in UTF-8: padding and a special-token placeholder. Both end a pre-token.
_GAP, _SPECIAL = b"\xfe", b"\xff"
_UNCLASSIFIED = 255
_SPECIAL_CHAR_CLASSES = {
    " ": Kind.SPACE,
    "'": Kind.QUOTE,
    "stmd": Kind.STMD,
    "rv": Kind.RV,
    "e": Kind.E,
    "l": Kind.L,
}


def count_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``n_tokens``, the number of ids that ``tokenizers`` returns with ``add_special_tokens=False``.

    ``vocabulary`` is the JSON of a byte-level BPE tokenizer with the GPT-2 split pattern; any other type
    raises ``ValueError``. A special token in the text counts as one token. Null or empty text counts as 0.
    """
    _require_plain_byte_bpe(json.loads(vocabulary))
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch(column: pa.Array) -> frames.Columns:
        return {
            "n_tokens": _get_token_counter(broadcast_vocabulary.value).count(column)
        }

    return frames.annotate(documents, count_batch, "n_tokens long")


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_settings = [
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True),
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_settings):
        raise ValueError("only a plain byte-level BPE tokenizer can be compiled")


class TokenCounter:
    """A tokenizer compiled for token counting."""

    def __init__(self, vocabulary: str, **limits: int):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._model = self._tokenizer.model
        tokens = map(unspell, self._tokenizer.get_vocab(with_added_tokens=False))
        self._merges = MergeTransducer(tokens, self._token_lengths, **limits)
        special_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._specials = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or _SPECIAL
        )
        self._classes = np.full(0x110000, _UNCLASSIFIED, np.uint8)
        self._classes[_code_points(_GAP + _SPECIAL)] = Kind.BREAK
        for characters, kind in _SPECIAL_CHAR_CLASSES.items():
            self._classes[_code_points(characters.encode())] = kind

    def count(self, column: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        texts = Texts.of(column, closing=_GAP)
        content = self._specials.sub(
            lambda match: _SPECIAL.ljust(len(match[0]), _GAP), texts.content
        )
        data = np.frombuffer(content, np.uint8)
        starts = np.flatnonzero((data & 0xC0) != 0x80)[
            piece_starts(self._kinds(_code_points(content)))
        ]
        ends = np.append(starts, len(data))[1:]
        counts = (data[starts] == ord(_SPECIAL)).astype(np.int64)
        is_text = data[starts] < ord(_GAP)
        counts[is_text] = self._merges.count(data, starts[is_text], ends[is_text])
        return arrays.totals(counts, np.searchsorted(starts, texts.bounds))

    def _token_lengths(self, content: bytes) -> tuple[int, ...]:
        return tuple(
            [
                len(token.value)
                for token in self._model.tokenize(token_to_unicode(content))
            ]
        )

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._classes.take(code_points) == _UNCLASSIFIED]
        ).tolist():
            self._classes[code_point] = self._classify(chr(code_point))
        return self._classes.take(code_points)

    def _classify(self, character: str) -> Kind:
        """Classify a character by probing the pre-tokenizer, since character classes vary across Unicode versions."""
        for probe, kind in (("a", Kind.LETTER), ("0", Kind.DIGIT), ("!", Kind.OTHER)):
            if (
                len(self._tokenizer.pre_tokenizer.pre_tokenize_str(probe + character))
                == 1
            ):
                return kind
        return Kind.BLANK


def _code_points(content: bytes) -> np.ndarray:
    return np.frombuffer(
        content.decode(errors="surrogateescape").encode("utf-32-le", "surrogatepass"),
        "<u4",
    )


@lru_cache(maxsize=1)
def _get_token_counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)
