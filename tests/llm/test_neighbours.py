"""Test graph-based nearest neighbour search for high recall and exact scores against brute force."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from pricetrail.llm.neighbours import NeighbourGraph
from pricetrail.llm.queries import nearest_neighbours
from tests.llm.support import make_frame, with_conflicting_columns
from tests.support.results import rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def pairwise_cosines(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))


def assert_matches_brute_force(result, vectors, k):
    cosines, result = pairwise_cosines(vectors), rows(
        result, "query_id", "vec_id", "score"
    )
    expected = {
        (x, y) for x in range(0, len(vectors), 50) for y in np.argsort(-cosines[x])[:k]
    }
    assert len(result) == len(expected)
    assert len(expected & {row[:2] for row in result}) >= 0.9 * len(expected)
    assert all(
        score == pytest.approx(cosines[x, y], abs=1e-14) for x, y, score in result
    )


def test_nn_descent_and_search_have_high_recall(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16))
    vectors[::3] = vectors[0] + 0.05 * rng.normal(size=(1000, 16))
    df = make_frame(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    graph = NeighbourGraph.build(df, degree=12)
    assert_matches_brute_force(graph.search(df.where("vec_id % 50 = 0"), 5), vectors, 5)

    nodes_with_ids = graph.nodes.join(graph.members, ["shard", "digest"])
    nodes = rows(nodes_with_ids, "shard", "slot", "id", "links")
    shard_nodes = [node for node in nodes if node[0] == nodes[0][0]]
    nearest_slots = pairwise_cosines(vectors[[node[2] for node in shard_nodes]]).argmax(
        axis=1
    )
    assert len(nodes) == len(vectors)
    assert (
        np.mean([slot in node[3] for slot, node in zip(nearest_slots, shard_nodes)])
        > 0.9
    )


def test_search_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    duplicates = [(n, [1.0, 0.0]) for n in range(20, 300)]
    edge_cases = [
        (21, [1.0, 0.0]),
        (19, [1e300, 0.0]),
        (10, [0.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_3d = [(7, [1.0, 0.0, 0.0]), (8, [-2.0, 0.0, 0.0])]
    vectors = [*enumerate(invalid), *duplicates, *edge_cases, *vectors_3d]
    df = with_conflicting_columns(make_frame(spark, VECTORS_SCHEMA, vectors))
    result = NeighbourGraph.build(df).search(df.where("vec_id < 8 OR vec_id = 20"), 3)
    assert rows(result) == [
        (7, 1, 8, -1.0),
        (20, 1, 19, 1.0),
        (20, 2, 21, 1.0),
        (20, 3, 22, 1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    df = make_frame(spark, VECTORS_SCHEMA, [])
    assert NeighbourGraph.build(df).search(df, 5).collect() == []


def test_search_has_high_recall_on_sample_corpus(spark, corpus):
    sample = pq.read_table(corpus / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(sample["embedding"].to_pylist())
    assert_matches_brute_force(nearest_neighbours(spark, str(corpus)), vectors, 5)
