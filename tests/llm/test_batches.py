"""Test Arrow batch tokenization and chunking against plain Python results."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm.batches import (
    TokenizedTexts,
    chunks,
    tokenize_alphanumeric,
    tokenize_whitespace,
)


def to_word_lists(tokenized: TokenizedTexts) -> list[list[str]]:
    spans = zip(tokenized.offsets, tokenized.offsets[1:])
    return [
        tokenized.distinct[tokenized.codes[start:end]].tolist() for start, end in spans
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\t\n\x0b\x1c\u00a0"), max_size=6))
def test_tokenize_whitespace_splits_on_ascii_whitespace(texts):
    sliced = pa.array(["not part of it", *texts], pa.string())[1:]
    assert to_word_lists(tokenize_whitespace(sliced)) == [
        [x.decode() for x in t.encode().split()] for t in texts
    ]


def test_tokenize_alphanumeric_casefolds_and_strips_punctuation():
    texts = pa.array(["STRASSE, Straße!! x-ray ...", "", "日本 ﬁn"])
    expected = [["strasse", "strasse", "x", "ray"], [], ["日", "本", "fin"]]
    assert to_word_lists(tokenize_alphanumeric(texts)) == expected


def test_chunks_keep_texts_whole_and_in_order():
    result = chunks(pa.array(["aaa", None, "b" * 20, "c", "d"]), chunk_bytes=10)
    assert [chunk.to_pylist() for chunk in result] == [
        ["aaa", "", "b" * 20],
        ["c", "d"],
    ]
