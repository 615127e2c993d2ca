"""Check that batched splitting and hashing match processing each text individually."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm.texts import Texts, window_fingerprints
from tests.llm.corpus import words_of

BATCHES = st.lists(
    st.none() | st.lists(st.sampled_from([*"ab \n\t\x00é😀", "a" * 8])).map("".join),
    max_size=6,
)


@settings(deadline=None, derandomize=True, database=None)
@given(BATCHES, st.integers(1, 3))
def test_window_fingerprints_match_iff_words_match(batch, window_size):
    words = Texts.of(pa.array(["skipped", *batch], pa.string())[1:]).words()
    fingerprints = window_fingerprints(
        words.fingerprints(), words.window_starts(window_size), window_size
    ).tolist()
    windows = [
        tuple(tokens[i : i + window_size])
        for tokens in map(words_of, batch)
        for i in range(len(tokens) - window_size + 1)
    ]
    assert (
        len(set(zip(fingerprints, windows, strict=True)))
        == len(set(fingerprints))
        == len(set(windows))
    )


@settings(deadline=None, derandomize=True, database=None)
@given(BATCHES)
def test_non_blank_lines_have_correct_code_point_offsets(batch):
    texts = Texts.of(pa.array(batch, pa.string()))
    lines = texts.lines(texts.words())
    starts, ends = (
        texts.characters_before(offsets, lines.owners)
        for offsets in (lines.starts, lines.ends)
    )
    actual = [
        batch[text_index][start:end]
        for text_index, start, end in zip(lines.owners, starts, ends)
    ]
    assert actual == [
        line for text in batch for line in (text or "").split("\n") if words_of(line)
    ]
