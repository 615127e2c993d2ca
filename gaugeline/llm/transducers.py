"""A byte-level BPE tokenizer compiled into two deterministic transducers.

The first reads character classes and marks where the split pattern starts each pre-token (piece). The
second reads the bytes of a pre-token, and each of its transitions stores the number of tokens emitted.

Neither processes long inputs sequentially. The input is split into chunks, each chunk gets a
transition map from entry state to exit state, and a prefix scan over these maps resolves the
actual entry state of every chunk.
"""

from collections.abc import Callable, Iterable
from enum import IntEnum
from functools import cache, lru_cache
from itertools import product
from os.path import commonprefix

import numpy as np

from gaugeline.llm import arrays
from gaugeline.llm.texts import Spans


def entry_states(state_maps: np.ndarray) -> np.ndarray:
    """Return each chunk's entry state, starting from 0, where chunk ``i`` maps state ``s`` to ``state_maps[i, s]``.

    Uses a work-efficient parallel scan: compose adjacent maps, recurse on the half-size problem,
    then derive the entry state of the second chunk in each pair from the first.
    """
    states = np.zeros(len(state_maps), state_maps.dtype)
    if len(state_maps) > 1:
        first = state_maps[:-1:2]
        second = state_maps[1::2]
        states[::2] = entry_states(
            np.vstack(
                [
                    np.take_along_axis(second, first, axis=1),
                    state_maps[2 * len(second) :],
                ]
            )
        )
        states[1::2] = first[np.arange(len(first)), states[:-1:2]]
    return states


# Character classes of the split pattern. The letters of 's 't 'm 'd, 're 've and 'll have their own classes.
Kind = IntEnum(
    "Kind", "BREAK SPACE BLANK DIGIT OTHER QUOTE LETTER STMD RV E L", start=0
)
_State = IntEnum(
    "_State", "FRESH SPACE BLANK DIGITS OTHERS LETTERS QUOTE QUOTE_RV QUOTE_L", start=0
)

# Boundary flags emitted by the splitter: a pre-token starts at the current character, or at the previous one.
_HERE, _BEFORE = 1, 2
_SPLIT_CHUNK = 4


def _run_state(kind: Kind) -> _State:
    """Return the state for a run of characters of the given class."""
    other_states = {
        Kind.OTHER: _State.OTHERS,
        Kind.QUOTE: _State.OTHERS,
        Kind.DIGIT: _State.DIGITS,
        Kind.BREAK: _State.FRESH,
    }
    return {Kind.SPACE: _State.SPACE, Kind.BLANK: _State.BLANK, **other_states}.get(
        kind, _State.LETTERS
    )


def _split_transition(state: _State, kind: Kind) -> tuple[_State, int]:
    run_state = _run_state(kind)
    start_state = _State.QUOTE if kind is Kind.QUOTE else run_state
    match state, kind:
        case _State.SPACE | _State.BLANK, Kind.SPACE | Kind.BLANK:
            return run_state, 0
        case _State.SPACE, _ if kind is not Kind.BREAK:
            return run_state, _BEFORE
        case _State.BLANK, _ if kind is not Kind.BREAK:
            return start_state, _BEFORE | _HERE
        case (
            (_State.QUOTE, Kind.STMD)
            | (_State.QUOTE_RV, Kind.E)
            | (_State.QUOTE_L, Kind.L)
        ):
            return _State.FRESH, 0
        case _State.QUOTE, Kind.RV:
            return _State.QUOTE_RV, 0
        case _State.QUOTE, Kind.L:
            return _State.QUOTE_L, 0
        case _State.QUOTE, _:
            return _split_transition(_State.OTHERS, kind)
        case _State.QUOTE_RV | _State.QUOTE_L, _:
            next_state, flags = _split_transition(_State.LETTERS, kind)
            return next_state, flags | _BEFORE
    return (
        (run_state, 0)
        if state is run_state and kind is not Kind.BREAK
        else (start_state, _HERE)
    )


@cache
def _build_split_tables() -> tuple[np.ndarray, np.ndarray]:
    """Precompute the exit state and per-character boundary flags for every chunk of classes and entry state."""
    transitions = np.array(
        [[_split_transition(state, kind) for state in _State] for kind in Kind],
        np.uint8,
    )
    chunks = np.array(list(product(Kind, repeat=_SPLIT_CHUNK)))
    states, flags = np.arange(len(_State)), []
    for kinds in chunks.T:
        states, emitted = np.moveaxis(transitions[kinds[:, None], states], 2, 0)
        flags.append(emitted)
    return np.ascontiguousarray(states), np.stack(flags, axis=2)


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Return the character offsets where the GPT-2 split pattern starts a pre-token. A ``BREAK`` is its own pre-token."""
    state_maps, flags = _build_split_tables()
    padded = np.pad(kinds, (0, _SPLIT_CHUNK - len(kinds) % _SPLIT_CHUNK))
    chunks = np.ravel_multi_index(
        padded.reshape(-1, _SPLIT_CHUNK).T, [len(Kind)] * _SPLIT_CHUNK
    )
    emitted = flags[chunks, entry_states(state_maps.take(chunks, axis=0))].ravel()
    return np.flatnonzero(
        emitted[: len(kinds)] & _HERE | emitted[1 : len(kinds) + 1] & _BEFORE
    )


class MergeTransducer:
    """Counts the tokens in a pre-token after applying a vocabulary's BPE merges.

    A state holds the bytes read since the last token boundary that further input cannot change. The
    current token must start at an offset where the remaining bytes form a token prefix, and the bytes
    before a token are encoded independently of what follows. A transition therefore emits the common
    prefix of the encodings up to all such offsets. Merges have bounded lookahead, so the state space is
    finite, but it is too large to enumerate. Transitions are compiled lazily, and the transition table
    is reset once it reaches ``max_transitions``.
    """

    def __init__(
        self,
        tokens: Iterable[bytes],
        token_lengths: Callable[[bytes], tuple[int, ...]],
        chunk_bytes: int = 128,
        max_transitions: int = 2_000_000,
    ):
        self._beginnings = {
            token[:length] for token in tokens for length in range(len(token))
        }
        self._token_lengths = lru_cache(maxsize=1 << 16)(token_lengths)
        self._chunk_bytes = chunk_bytes
        self._max_transitions = max_transitions
        self._reset()

    def _reset(self) -> None:
        self._pending, self._numbers = [b""], {b"": 0}
        # Per state: the number of pending bytes, and their token count if the pre-token ends here.
        self._held = np.zeros((1, 2), np.int32)
        # Next state and emitted token count, sorted by ``state << 8 | byte``. The last key is a sentinel.
        self._keys, self._targets = np.array([np.iinfo(np.int64).max]), np.zeros(
            (1, 2), np.int32
        )

    def count(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the number of tokens in each pre-token of ``data``."""
        if len(self._keys) > self._max_transitions:
            self._reset()
        counts = np.empty(len(starts), np.int64)
        is_short = ends - starts <= self._chunk_bytes
        emitted, _, pending_tokens = self._read(data, starts[is_short], ends[is_short])
        counts[is_short] = emitted + pending_tokens
        if not is_short.all():
            counts[~is_short] = self._count_by_scan(
                data, starts[~is_short], ends[~is_short]
            )
        return counts

    def _count_by_scan(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count tokens by prefix scan. Pending bytes directly precede a chunk, so their count identifies its entry state."""
        bounds = arrays.lengths_to_bounds(-((starts - ends) // self._chunk_bytes))
        parent_indices = arrays.bounds_to_parent_indices(bounds)
        chunk_starts = starts[
            parent_indices
        ] + self._chunk_bytes * arrays.concat_ranges(0, np.diff(bounds))
        chunk_ends = np.minimum(chunk_starts + self._chunk_bytes, ends[parent_indices])
        is_last = chunk_ends == ends[parent_indices]
        state_maps, counts, max_pending = [], [], 0
        while len(state_maps) <= max_pending:
            emitted, pending_bytes, pending_tokens = self._read(
                data,
                np.maximum(chunk_starts - len(state_maps), starts[parent_indices]),
                chunk_ends,
            )
            state_maps.append(np.where(is_last, 0, pending_bytes))
            counts.append(emitted + is_last * pending_tokens)
            max_pending = max(max_pending, state_maps[-1].max())
        chunk_states = entry_states(np.column_stack(state_maps))
        return arrays.totals(
            np.column_stack(counts)[np.arange(len(chunk_starts)), chunk_states], bounds
        )

    def _read(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Run spans in lockstep from the empty state. Return counts of emitted tokens, pending bytes and pending tokens."""
        unique_spans = arrays.distinct(
            Spans(data, starts, ends, np.array([0, len(starts)])).fingerprints()
        )
        offsets = starts[unique_spans.first]
        ends = ends[unique_spans.first]
        states, emitted = np.zeros((2, len(offsets)), np.int64)
        active = np.arange(len(offsets))
        while (active := active[offsets[active] < ends[active]]).size:
            states[active], token_counts = self._follow(
                states[active] << 8 | data[offsets[active]]
            ).T
            emitted[active] += token_counts
            offsets[active] += 1
        return np.vstack([emitted, self._held[states].T]).take(
            unique_spans.inverse, axis=1
        )

    def _follow(self, keys: np.ndarray) -> np.ndarray:
        unique_keys = arrays.distinct(keys)
        slots = np.searchsorted(self._keys, unique_keys.values)
        if (missing := self._keys[slots] != unique_keys.values).any():
            compiled = [
                self._compile(key >> 8, key & 0xFF)
                for key in unique_keys.values[missing].tolist()
            ]
            self._keys = np.insert(
                self._keys, slots[missing], unique_keys.values[missing]
            )
            self._targets = np.insert(self._targets, slots[missing], compiled, axis=0)
            pending_counts = [
                (len(pending), len(self._token_lengths(pending)))
                for pending in self._pending[len(self._held) :]
            ]
            self._held = np.vstack(
                [self._held, np.array(pending_counts, np.int32).reshape(-1, 2)]
            )
            slots = np.searchsorted(self._keys, unique_keys.values)
        return self._targets[slots[unique_keys.inverse]]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        buffer = self._pending[state] + bytes([byte])
        candidate_starts = [
            offset
            for offset in range(len(buffer) + 1)
            if buffer[offset:] in self._beginnings
        ]
        emitted_lengths = (
            commonprefix(
                [self._token_lengths(buffer[:offset]) for offset in candidate_starts]
            )
            if candidate_starts[0]
            else ()
        )
        pending = buffer[sum(emitted_lengths) :]
        if pending not in self._numbers:
            self._numbers[pending] = len(self._pending)
            self._pending.append(pending)
        return self._numbers[pending], len(emitted_lengths)
