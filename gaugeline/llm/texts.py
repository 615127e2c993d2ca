"""Batches of texts stored in one UTF-8 byte buffer, with vectorized word and line splitting."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeline.llm import arrays

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges of ``data``, such as words. Text ``i`` has the spans ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return arrays.bounds_to_parent_indices(self.bounds)

    def contents(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the selected spans."""
        return self.stretches(indices, indices)

    def stretches(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the bytes from the start of each ``first`` span to the end of the corresponding ``last`` span."""
        lengths = self.ends[last] - self.starts[first]
        return arrays.blobs(
            arrays.lengths_to_bounds(lengths),
            self.data[arrays.concat_ranges(self.starts[first], lengths)],
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of ``length`` spans within a single text."""
        return arrays.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - length + 1, 0)
        )

    def fingerprints(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span, in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            position_salt = arrays.mix64(remaining_bytes + (seed << 32))
            return arrays.mix64(
                (chunks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)])
                ^ position_salt
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_spans] - 1) // 8
        offsets = np.repeat(
            self.starts[long_spans], n_extra_chunks
        ) + 8 * arrays.concat_ranges(1, n_extra_chunks)
        extra_hashes = hash_chunks(
            offsets, np.repeat(self.ends[long_spans], n_extra_chunks) - offsets
        )
        hashes[long_spans] += np.add.reduceat(
            extra_hashes, arrays.lengths_to_bounds(n_extra_chunks)[:-1]
        )
        return hashes


def window_fingerprints(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a 64-bit rolling hash of each window over ``hashes``, at a cost independent of the window length."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), _BASE, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(len(hashes), _INVERSE_BASE, np.uint64))
    return arrays.mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


@dataclass(frozen=True)
class Texts:
    """Concatenated texts. Each ends with a terminator byte so that no word or line crosses a text boundary."""

    content: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, closing: bytes = b"\n") -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        binary_type = pa.large_binary()
        filled = column.cast(binary_type).fill_null(b"")
        terminated = pc.binary_join_element_wise(
            filled, pa.scalar(b"", binary_type), pa.scalar(closing, binary_type)
        )
        bounds, data = arrays.unpack_blobs(terminated, np.uint8)
        return cls(data.tobytes(), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        """The content as a uint8 array."""
        return np.frombuffer(self.content, np.uint8)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.content.lower(), self.bounds)

    def among(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.content.translate(bytes(byte in byte_values for byte in range(256))),
            bool,
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Group sorted byte ranges by the text that contains them."""
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def words(self, separators: bytes = WHITE_SPACE) -> Spans:
        """Split the texts into words: maximal runs of non-separator bytes."""
        return self.spans(*arrays.find_true_runs(~self.among(separators)))

    def lines(self, words: Spans) -> Spans:
        """Split the texts on line feeds, keeping only lines that contain at least one of ``words``."""
        starts, ends = arrays.find_true_runs(self.data != ord("\n"))
        has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
            words.starts, starts
        )
        return self.spans(starts[has_words], ends[has_words])

    @cached_property
    def continuations(self) -> np.ndarray:
        """The offsets of UTF-8 continuation bytes."""
        return np.flatnonzero((self.data & 0xC0) == 0x80)

    def characters_before(
        self, byte_offsets: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in the buffer to character offsets within their own texts."""
        char_bounds = self.bounds - np.searchsorted(self.continuations, self.bounds)
        return (
            byte_offsets
            - np.searchsorted(self.continuations, byte_offsets)
            - char_bounds[text_indices]
        )
