"""Tests for the generic operators, validated against brute-force results."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from pricetrail.operators import folding, lookup
from pricetrail.operators.clustering import k_means
from pricetrail.operators.combine import empty_frame, combine_single_rows
from pricetrail.operators.compare import Comparison
from pricetrail.operators.lookup import Lookup
from pricetrail.operators.offsets import with_month_lag
from pricetrail.operators.ranking import exact_medians, with_row_number
from tests.support.results import rows, table


@pytest.fixture
def many_ranges(spark):
    """Return a session that shuffles even small datasets into multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize(
    "max_group_rows", [10_000, 40, 4], ids=["unsalted", "one pass", "several"]
)
def test_reduce_by_key_merges_each_distinct_item_once(
    spark, monkeypatch, max_group_rows
):
    monkeypatch.setattr(folding, "MAX_GROUP_ROWS", max_group_rows)
    monkeypatch.setattr(folding, "SALTED_GROUP_ROWS", 8)
    items = [("hot" if i % 3 else None if i % 2 else f"k{i}", i, 1) for i in range(200)]
    df = table(
        spark,
        "key string, item_id int, n bigint",
        *items,
        *items[:50],
        *items[1:2] * 99,
    )
    reduced_df = folding.reduce_by_key(
        df, "n", lambda a, b: f"{a} + {b}", partition_by=["key"]
    )
    assert dict(rows(reduced_df)) == Counter(key for key, _, _ in items)


def test_reduce_by_key_splits_hot_key_across_groups(spark, monkeypatch):
    monkeypatch.setattr(folding, "MAX_GROUP_ROWS", 100)
    monkeypatch.setattr(folding, "SALTED_GROUP_ROWS", 50)
    items = spark.range(4000).selectExpr("'hot' AS key", "id AS item_id", "0 AS depth")
    reduced_df = folding.reduce_by_key(
        items, "depth", lambda a, b: f"greatest({a}, {b}) + 1", ["key"]
    )
    assert reduced_df.first().depth < 200


def test_row_numbers_continue_across_partitions_and_restart_per_group(many_ranges):
    rng = random.Random(1)
    values = [(rng.choice("aaaab𠮷"), rng.randrange(20), i) for i in range(300)]
    df = table(many_ranges, "kind string, score int, id int", *values)
    numbered_df = with_row_number(df, ["kind", "score", "id"])
    assert rows(numbered_df) == [
        (*row, i) for i, row in enumerate(sorted(values), start=1)
    ]

    group_counts, expected = Counter(), []
    for row in sorted(values):
        group_counts[row[0]] += 1
        expected.append((*row, group_counts[row[0]]))
    assert rows(with_row_number(df, ["score", "id"], within=["kind"])) == expected


def test_medians_are_exact_and_ignore_nulls_per_column(many_ranges):
    rng = random.Random(2)
    values = [(rng.random(), float(i % 4) if i else None, None) for i in range(101)]
    df = table(many_ranges, "odd double, even double, empty double", *values)
    odd, even, _ = zip(*values)
    expected = (statistics.median(odd), statistics.median(even[1:]), None)
    assert rows(exact_medians(df, df.columns)) == [expected]


def test_month_lag_uses_calendar_offset_not_row_offset(spark):
    prices = [("a", date(2024, month, 1), float(month)) for month in (1, 2, 4)]
    df = table(spark, "key string, month date, price double", *prices)
    result_df = with_month_lag(df, ["key"], 1, before="price")
    assert rows(result_df, "price", "before") == [(1, None), (2, 1), (4, None)]


def test_combine_single_rows_fills_empty_input_with_nulls(spark):
    assert rows(
        combine_single_rows(table(spark, "a int", (1,)), empty_frame(spark, "b date"))
    ) == [(1, None)]


@pytest.mark.parametrize("narrow", [False, True])
def test_comparison_flags_exactly_the_mismatched_keys(spark, narrow):
    pairs = {
        ("equal", 1): [(1.0, None, "x"), (1.0, None, "x")],
        ("equal", 2): [(None, None, None), (None, None, None)],
        ("close", 1): [(1e6, 0.0, "x"), (1e6 + 1e-4, 9e-10, "x")],
        ("mixed", 1): [(1.0, 1.0, "x"), (1.0, 1.0, "x")],
        ("mixed", 2): [(1.0, 1.0, "x"), (1.0 + 2e-9, 1.0, "x")],
        ("nulls", 1): [(1.0, None, "x"), (None, 1.0, "x")],
        ("text", 1): [(1.0, 1.0, "x"), (1.0, 1.0, "X")],
        ("surplus", 1): [(None, None, None), None],
        ("missing", 1): [None, (1.0, 1.0, "x")],
    }
    schema = "block string, nth int, a double, b double, c string"
    actual, expected = (
        table(
            spark,
            schema,
            *((*key, *pair[side]) for key, pair in pairs.items() if pair[side]),
        )
        for side in (0, 1)
    )
    comparison = Comparison(actual, expected, ["block", "nth"])
    if narrow:
        comparison = comparison.narrowed(["block"])
        assert comparison.settled_rows == 2
    compared_rows = rows(comparison.side_by_side(), "block", "nth", "differs")
    assert len(compared_rows) + comparison.settled_rows == len(pairs)
    mismatched_keys = [(block, nth) for block, nth, differs in compared_rows if differs]
    assert mismatched_keys == [
        ("missing", 1),
        ("mixed", 2),
        ("nulls", 1),
        ("surplus", 1),
        ("text", 1),
    ]


@pytest.mark.parametrize(
    "limit, join", [(10**6, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_limit(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", limit)
    text_lookup = Lookup.of(
        spark.range(10).selectExpr("id", "repeat('é', 100) AS text")
    )
    assert text_lookup.byte_count >= 2000
    spark.range(10**9).join(text_lookup.for_join(), "id").explain()
    assert join in capsys.readouterr().out


def test_lookup_time_span_covers_exactly_its_rows(spark):
    timestamps = [(datetime(2026, 1, day, 9, 0, 0, 250),) for day in (1, 2, 3, 4)]
    df = table(spark, "at timestamp_ntz", *timestamps)
    subset_lookup = Lookup.of(df.where("day(at) IN (2, 3)"), timed_by="at")
    assert rows(df.where(subset_lookup.time_span)) == timestamps[1:3]
    empty_lookup = Lookup.of(df.where("day(at) = 9"), timed_by="at")
    assert empty_lookup.is_empty and df.where(empty_lookup.time_span).isEmpty()


@pytest.mark.parametrize("distinct, k", [(60, 4), (3, 5), (6, 1)])
def test_k_means_converges_with_no_empty_clusters(spark, distinct, k):
    vectors = np.random.default_rng(5).normal(size=(distinct, 3)).tolist()
    df = table(
        spark,
        "shape array<double>",
        *((vector,) for vector in vectors + vectors[:1] * 30),
    )
    assignments = k_means(df, "shape", k).collect()
    points = np.array([x.shape for x in assignments])
    labels = np.array([x.cluster for x in assignments])
    assert set(labels) == set(range(min(k, distinct)))

    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert [x.distance for x in assignments] == pytest.approx(assigned_distances)
    assert [x.members for x in assignments] == np.bincount(labels)[labels].tolist()
    assert (assigned_distances <= distances.min(axis=1) + 1e-3).all()
