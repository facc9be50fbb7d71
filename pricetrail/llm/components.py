"""Connected components of an edge list, computed by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.frames import (
    materialize_compacted,
    coalesce_for_row_count,
    prepare_for_skew_join,
)


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``id`` to its ``component``, the smallest reachable id. Component roots are omitted.

    ``df`` holds undirected edges as two id columns. Self-loops and edges with a null are ignored.
    In each iteration, every vertex hooks onto its smallest neighbor and jumps to that neighbor's
    parent, while the remaining edges are rewired to their endpoints' parents. Adjacency lists are
    never collected, and the edge count never grows.
    """
    edges_df = _normalize_edges(df.toDF("one", "other")).distinct()
    edges_df, num_edges = materialize_compacted(edges_df, "count(*)")
    num_changed = num_edges
    while num_changed:
        parents_df = edges_df.groupBy("high").agg(F.min("low").alias("parent"))
        parents_df = prepare_for_skew_join(
            coalesce_for_row_count(parents_df, num_edges)
        )
        low_parents_df = parents_df.selectExpr("high AS low", "parent AS above")
        rewired_df = (
            edges_df.join(parents_df, "high")
            .join(low_parents_df, "low", "left")
            .selectExpr(
                "if(low = parent, high, parent) AS one",
                "coalesce(above, low) AS other",
                "low != parent OR above IS NOT NULL AS moved",
            )
        )
        deduplicated_df = (
            _normalize_edges(rewired_df, "moved")
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        edges_df, num_changed = materialize_compacted(
            coalesce_for_row_count(deduplicated_df, num_edges), "count_if(moved)"
        )
    return edges_df.selectExpr("high AS id", "low AS component")


def _normalize_edges(edges_df: DataFrame, *extra_cols: str) -> DataFrame:
    return edges_df.where("one != other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low", *extra_cols
    )
