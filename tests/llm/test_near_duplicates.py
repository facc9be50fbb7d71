"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricetrail.llm.components import connected_components
from pricetrail.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from pricetrail.llm.queries import near_duplicates
from pricetrail.llm.shingles import spanning_links
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, make_frame, prose
from tests.support.results import rows


def reference_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        return node if parents[node] == node else find_root(parents[node])

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def brute_force_near_duplicates(docs, width, threshold):
    shingles = {}
    for doc_id, text in docs:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}

    def meets_jaccard_threshold(left, right):
        overlap = len(left & right)
        return overlap and overlap >= Fraction(str(threshold)) * (
            len(left) + len(right) - overlap
        )

    edges = (
        pair
        for pair in combinations(shingles, 2)
        if meets_jaccard_threshold(*map(shingles.get, pair))
    )
    groups = reference_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), group, doc_id == group)
        for doc_id, group in groups.items()
    )


def mutate_text(text, num_edits, seed):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_groups_match_brute_force_for_edge_cases_chains_and_threshold_boundary(spark):
    words = prose(400, 1).split()
    long_text = prose(60_000, 2)
    chain = [" ".join(words[start : start + 100]) for start in range(120, 0, -6)]
    at_threshold = [" ".join(f"a{n}" for n in range(size)) for size in (22, 19)]
    below_threshold = [" ".join(f"b{n}" for n in range(size)) for size in (2002, 1701)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two words",
        "STRASSE É",
        "strasse é",
        *chain,
        *at_threshold,
        *below_threshold,
    ]
    docs = list(
        enumerate(
            [
                *texts,
                long_text,
                mutate_text(long_text, 1000, 1),
                mutate_text(long_text, 3000, 2),
            ],
            start=-3,
        )
    )
    result = near_duplicate_groups(
        make_documents(spark, docs), SimilarityConfig(3, 0.85)
    )
    assert rows(result) == brute_force_near_duplicates(docs, 3, 0.85)


def test_oversized_nodes_are_split_and_tiled_without_losing_matches(spark):
    base, passage = prose(120, 1), prose(150, 2)
    single_edit = [mutate_text(base, 1, n) for n in range(60)]
    multi_edit = [mutate_text(base, 2 + n % 3, 100 + n) for n in range(60)]
    shared_prefix = [f"{passage} {prose(40, n // 2)} {n}" for n in range(80)]
    texts = [*single_edit, *multi_edit, *shared_prefix, *[base] * 100]
    docs = list(enumerate(random.Random(0).sample(texts, len(texts))))
    small_node_config = SimilarityConfig(3, 0.85, node_size=12, levels=2)
    result = near_duplicate_groups(make_documents(spark, docs), small_node_config)
    assert rows(result) == brute_force_near_duplicates(docs, 3, 0.85)


def test_cluster_just_below_threshold_does_not_emit_a_row_per_pair(spark, monkeypatch):
    base = prose(130, 1)
    dataframe_cls = type(spark.range(0))
    row_counts = []
    near_misses = [mutate_text(base, 2, n) for n in range(400)]
    docs = list(enumerate([*near_misses, mutate_text(near_misses[0], 1, 400)]))
    map_in_arrow = dataframe_cls.mapInArrow

    def map_and_count_rows(*args):
        candidates = map_in_arrow(*args)
        row_counts.append(candidates.count())
        return candidates

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_and_count_rows)
    result = near_duplicate_groups(
        make_documents(spark, docs), SimilarityConfig(3, 0.85, levels=1)
    )
    assert rows(result) == brute_force_near_duplicates(docs, 3, 0.85)
    assert sum(row_counts) < 42 * len(docs)


def test_spanning_links_returns_spanning_forest_of_similar_texts():
    base, long_text = prose(120, 1), prose(3000, 2)
    texts = [mutate_text(base, 1 + n % 4, n) for n in range(80)] + [
        x or "" for x in EDGE_CASE_TEXTS * 2
    ]
    texts += [mutate_text(long_text, 30 + n, n) for n in range(50)]
    texts += [" ".join(f"a{n}" for n in range(size)) for size in (22, 19, 16)]
    docs = list(enumerate(texts))
    tile = pa.table({"component": range(len(texts)), "text": texts})
    edges = list(zip(*spanning_links(tile, 3, Fraction(85, 100)).to_pydict().values()))
    expected = {
        doc_id: group
        for doc_id, _, group, _ in brute_force_near_duplicates(docs, 3, 0.85)
    }
    assert reference_connected_components(expected, edges) == expected
    assert len(edges) == len(expected) - len(set(expected.values()))


def test_deduplication_keeps_one_row_per_group_and_preserves_null_keys(spark):
    text = prose(100, 1)
    input_rows = [
        (5, text),
        (5, text),
        (7, mutate_text(text, 1, 1)),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs = make_documents(spark, input_rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and rows(deduplicated, "doc_id") == [
        (None,),
        (5,),
        (8,),
        (9,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_groups_match_brute_force_on_sample_corpus(spark, corpus):
    sample = pq.read_table(corpus / "documents.parquet").to_pydict()
    expected = brute_force_near_duplicates(
        zip(sample["doc_id"], sample["text"]), 3, 0.85
    )
    assert rows(near_duplicates(spark, str(corpus))) == expected


def test_higher_recall_requires_more_trees():
    assert (
        SimilarityConfig(threshold=1).trees
        == 1
        < SimilarityConfig(recall=0.9).trees
        < SimilarityConfig().trees
    )
    with pytest.raises(ValueError):
        SimilarityConfig(recall=1)


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(200, 260))]
    result = connected_components(
        make_frame(spark, "a bigint, b bigint", [*edges, (7, 7), (7, None)])
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert rows(result) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )
