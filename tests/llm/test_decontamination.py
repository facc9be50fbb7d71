"""Test pigeonhole matching against a full dynamic programming edit distance reference."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm.decontamination import (
    PieceIndex,
    drop_contaminated,
    find_benchmark_items,
)
from pricetrail.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_frame,
    prose,
    with_conflicting_columns,
)
from tests.support.results import rows

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_LISTS = st.lists(
    st.lists(st.sampled_from("abc"), max_size=25), min_size=1, max_size=4
)


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_word != item_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(deadline=None, database=None, max_examples=300)
@given(WORD_LISTS, WORD_LISTS, st.sampled_from([0, 0.125, 0.25, 0.5]))
def test_piece_index_matches_reference_edit_distance(items, texts, max_edit_rate):
    block = pa.table(
        {"digest": range(len(items)), "text": [" ".join(x) for x in items]}
    )
    result = (
        PieceIndex(block, max_edit_rate, 1)
        .matches(pa.array([" ".join(x) for x in texts]))
        .to_pylist()
    )
    for text, matches in zip(texts, result, strict=True):
        distances = {
            n: reference_edit_distance(item, text)
            for n, item in enumerate(items)
            if item
        }
        expected = {
            n: x for n, x in distances.items() if x <= max_edit_rate * len(items[n])
        }
        assert {match["digest"]: match["distance"] for match in matches} == expected


@pytest.mark.parametrize(
    "block_bytes", [10**6, 300], ids=["one block", "several blocks"]
)
def test_finds_edited_items_among_edge_case_rows(spark, block_bytes):
    item = prose(20, 1).split()
    other_item = prose(100, 2)
    edited_item = [
        *item[:3],
        "new",
        *item[3:8],
        *item[9:14],
        "other",
        "other",
        *item[16:],
    ]
    texts = [
        f"{prose(100_000, 3)} {',\n'.join(item).upper()}!",
        " ".join(edited_item),
        " ".join(edited_item[1:]),
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents(spark, [*enumerate(texts), (None, other_item)])
    items = [
        *[(1, " ".join(item))] * 2,
        (None, other_item),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    benchmark = with_conflicting_columns(make_frame(spark, ITEMS_SCHEMA, items))

    matches = find_benchmark_items(docs, benchmark, block_bytes=block_bytes)
    assert rows(matches) == [(None, None, 0, 100), (0, 1, 0, 20), (1, 1, 4, 20)]
    assert rows(drop_contaminated(docs, matches)) == rows(docs.where("doc_id > 1"))


def test_empty_input_returns_no_matches(spark):
    docs = make_documents(spark, [(1, prose(9, 1))])
    items = make_frame(spark, ITEMS_SCHEMA, [(1, prose(9, 1))])
    assert find_benchmark_items(docs, items.limit(0)).isEmpty()
    assert find_benchmark_items(docs.limit(0), items).isEmpty()


def test_flags_exactly_the_contaminated_documents_in_sample_corpus(spark, corpus):
    items = pq.read_table(corpus / "benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(corpus / "documents.parquet").to_pylist()
    expected = [
        (doc["doc_id"], any(item.lower() in doc["text"].lower() for item in items))
        for doc in docs
    ]
    assert rows(
        benchmark_leaks(spark, str(corpus)), "doc_id", "contaminated"
    ) == sorted(expected)
