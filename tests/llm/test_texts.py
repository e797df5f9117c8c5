"""Tests for tokenising, hashing and rebatching texts within a task."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from streetledger.llm import batches
from streetledger.llm.texts import WordSequences

PARTS = [
    b"a",
    b"A",
    b"\0",
    b" ",
    b"\n",
    b"\x0b",
    b"\x1c",
    b"\xc3\xa9",
    b"abcdefgh",
    b"x" * 23,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(PARTS), max_size=12).map(b"".join), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans())
def test_hashes_match_iff_words_are_equal(texts, lower):
    words = WordSequences(texts, lower)
    tokenised = [(text.lower() if lower else text).split() for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in tokenised]
    pairs = set(zip(sum(tokenised, []), words.symbols.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(words.symbols.tolist()))


def test_slices_by_byte_size_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 4)
    texts = pa.array(["ab", None, "cd", "a long one", "e"])
    assert list(batches.iter_text_slices(texts)) == [
        [b"ab", b"", b"cd"],
        [b"a long one"],
        [b"e"],
    ]
    assert not list(batches.iter_text_slices(texts[:0]))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9), max_size=30).map(sorted),
    st.integers(1, 7),
    st.integers(0, 9),
)
def test_rebatching_does_not_split_groups(keys, batch_rows, limit):
    table = pa.table(
        [keys, ["x"] * len(keys)], schema=pa.schema({"key": "int64", "text": "string"})
    )
    rebatched = batches.rebatch_by_group(table.to_batches(batch_rows), ["key"], limit)
    key_batches = [batch["key"].to_pylist() for batch in rebatched]
    assert sum(key_batches, []) == keys
    assert sum(len(set(batch)) for batch in key_batches) == len(set(keys))
    assert all(len(batch) <= limit or len(set(batch)) == 1 for batch in key_batches)
