"""Approximate nearest neighbours by cosine similarity, using greedy search on an NN-descent graph.

Every node starts with random links. Each iteration uses a Spark join to gather the neighbours of
each node, since a neighbour's neighbour is likely to be a neighbour too, and every node keeps its
closest candidates. Vectors are hash-partitioned into shards that fit in one task, and links never
cross shards, so a search traverses each shard in memory and then merges the per-shard results.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from pricetrail.llm.graph_tasks import (
    SEARCH_RESULT_SCHEMA,
    LINKS_SCHEMA,
    compact_codes,
    merge_nearest_links,
    local_join,
    search_shard,
)
from pricetrail.sources.scratch import (
    checkpoint_with_metrics,
    releasing_shuffles,
    stored,
)

_NODE_KEY = ["shard", "slot"]
_VECTOR_KEY = ["shard", "digest"]
_MIN_SHARDS = 4
_NODES_PER_GROUP = 64
_QUERIES_PER_BLOCK = 20_000

# NN-descent stops once an iteration reduces the mean link distance by less than this fraction.
_MIN_IMPROVEMENT = 0.01


@dataclass(frozen=True)
class NeighbourGraph:
    """A sharded approximate nearest neighbour index.

    Attributes:
        nodes: Each distinct ``vector`` with its ``shard``, ``slot``, ``digest`` and ``links``.
        members: The ``id`` of every indexed row, with its vector's ``shard`` and ``digest``.
        shards: The number of shards for each vector length.
    """

    nodes: DataFrame
    members: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key_col: str = "vec_id",
        vector_col: str = "embedding",
        degree: int = 20,
        shard_components: int = 8_000_000,
    ) -> NeighbourGraph:
        """Index every row that has an integer key and a valid vector.

        Vectors that are null, empty or zero, or have a null or non-finite component, are skipped.
        Duplicate vectors share a node. ``degree`` is the number of links per node, and
        ``shard_components`` is the approximate total number of vector components per shard.
        """
        valid_df = _filter_valid_vectors(df, key_col, vector_col)
        total_size = valid_df.agg(F.sum(size("vector") + degree)).first()[0] or 0
        num_shards = max(_MIN_SHARDS, math.ceil(total_size / shard_components))
        sharded_df = valid_df.withColumns(
            {
                "shard": _shard_id(F.hash("vector"), num_shards),
                "digest": xxhash64("vector"),
            }
        )
        distinct_df = sharded_df.groupBy(*_VECTOR_KEY, "vector").agg(
            F.min("id").alias("id")
        )
        shard_window = Window.partitionBy("shard")
        numbered_df = distinct_df.withColumns(
            {
                "slot": row_number().over(shard_window.orderBy("id", "digest")) - 1,
                "slots": F.count("*").over(shard_window),
                "code": arrow_udf(compact_codes, "binary")("vector"),
            }
        )
        with releasing_shuffles(df.sparkSession):
            nodes = stored(numbered_df)
            linked_df = nodes.join(_descend(nodes, degree), _NODE_KEY, "left")
            links = coalesce("links", array()).alias("links")
            nodes = stored(linked_df.select(*_NODE_KEY, "digest", "vector", links))
            return cls(
                nodes,
                stored(sharded_df.select(*_VECTOR_KEY, "id").distinct()),
                num_shards,
            )

    def search(
        self,
        queries: DataFrame,
        count: int,
        key_col: str = "vec_id",
        vector_col: str = "embedding",
        recall: float = 0.97,
    ) -> DataFrame:
        """Return up to ``count`` approximate nearest neighbours per query, excluding self-matches.

        Only vectors of equal length are compared. Queries with a null key or an invalid vector
        return no rows, and queries with the same key share one result list. Each task widens its
        search until a sample of its queries reaches the target ``recall``, measured against a
        brute-force search of the shard.

        Returns:
            ``query_id``, a 1-based ``rank`` with ties broken by the smaller key, the neighbour's
            ``key_col``, and ``score``, the cosine similarity of the original vectors in double
            precision.
        """
        valid_df = (
            _filter_valid_vectors(queries, key_col, vector_col)
            .distinct()
            .withColumnRenamed("id", "query_id")
        )
        valid_df, num_queries = checkpoint_with_metrics(valid_df, "count(*)")
        num_blocks = math.ceil(max(num_queries, 1) / _QUERIES_PER_BLOCK)
        shard_queries = valid_df.withColumn(
            "nth", _explode_range(self.shards)
        ).withColumns(
            {
                "shard": _shard_id(col("nth"), self.shards),
                "block": pmod(F.hash("query_id"), lit(num_blocks)),
            }
        )

        def search_block(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
            return search_shard(nodes, query_block, count + 1, recall)

        shard_nodes = self.nodes.withColumn("block", _explode_range(num_blocks))
        num_partitions = self.shards * num_blocks * 4
        sides = (
            df.repartition(num_partitions, "shard", "block")
            for df in (shard_nodes, shard_queries)
        )
        shard_nodes, shard_queries = (side.groupBy("shard", "block") for side in sides)
        matches = shard_nodes.cogroup(shard_queries).applyInArrow(
            search_block, SEARCH_RESULT_SCHEMA
        )

        # Among rows with the same vector, only those with the smallest keys can reach the results.
        top_members = _top_n_per_group(
            self.members, count + 1, Window.partitionBy(*_VECTOR_KEY).orderBy("id")
        )
        candidates = matches.join(top_members, _VECTOR_KEY).where("id != query_id")
        scored_df = candidates.groupBy("query_id", "id").agg(
            F.max("score").alias("score")
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
        ranked_df = _top_n_per_group(scored_df, count, rank_window)
        return ranked_df.select("query_id", "rank", col("id").alias(key_col), "score")


def _descend(nodes: DataFrame, degree: int) -> DataFrame:
    """Run NN-descent from a random graph until convergence and return each node's ``links``."""
    random_links = f"transform(sequence(1, {degree}), nth -> int(pmod(xxhash64(digest, nth), slots)))"
    graph = nodes.selectExpr(
        *_NODE_KEY, f"{random_links} AS links", "array(float(-2)) AS cosines"
    )
    best_links = graph.withColumns(
        {name: F.slice(name, 1, 0) for name in ("links", "cosines")}
    )

    def generate_candidates(table: pa.Table) -> pa.Table:
        return local_join(table, 3 * degree)

    def select_nearest(candidates: pa.Table) -> pa.Table:
        return merge_nearest_links(candidates, degree)

    distance = math.inf
    while True:
        neighbours = _build_neighbourhoods(graph, nodes, degree)
        candidates = _group_by_slot_range(neighbours, "hub").applyInArrow(
            generate_candidates, LINKS_SCHEMA
        )
        updated_graph = _group_by_slot_range(
            candidates.union(best_links), "slot"
        ).applyInArrow(select_nearest, LINKS_SCHEMA)
        mean_distance_expr = "1 - try_divide(sum(aggregate(cosines, 0D, (a, b) -> a + b)), sum(size(cosines)))"
        prev_distance, (graph, distance) = distance, checkpoint_with_metrics(
            updated_graph, mean_distance_expr
        )
        if (
            distance is None
            or distance < 1e-6
            or distance > (1 - _MIN_IMPROVEMENT) * prev_distance
        ):
            return graph
        best_links = graph


def _build_neighbourhoods(graph: DataFrame, nodes: DataFrame, degree: int) -> DataFrame:
    """Emit each node's code once per ``hub``: itself and each forward or reverse neighbour."""
    reverse_links = graph.selectExpr(
        "shard", "explode(links) AS slot", "slot AS source"
    )
    sources = reverse_links.groupBy(*_NODE_KEY).agg(
        collect_list("source").alias("sources")
    )
    joined_df = graph.join(sources, _NODE_KEY, "left").join(
        nodes.select(*_NODE_KEY, "code"), _NODE_KEY
    )
    return joined_df.selectExpr(
        *_NODE_KEY,
        "code",
        f"coalesce(get(cosines, {degree - 1}), float(-2)) AS worst",
        "explode(array_distinct(concat(array(slot), links, coalesce(sources, array())))) AS hub",
    )


def _group_by_slot_range(df: DataFrame, slot_col: str) -> GroupedData:
    """Group rows by shard and slot range, so that each NumPy call processes a batch of nodes."""
    return df.withColumn("run", expr(f"{slot_col} div {_NODES_PER_GROUP}")).groupBy(
        "shard", "run"
    )


def _filter_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        col(key_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
    )
    # Spark sorts NaN above infinity, so one upper bound excludes both.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = forall("vector", lambda component: component.isNotNull())
    return vectors.dropna().where((max_abs > 0) & (max_abs < math.inf) & has_no_nulls)


def _shard_id(shard_key: Column, num_shards: int) -> Column:
    """Compute a shard ID such that vectors of different lengths never share a shard."""
    return size("vector").cast("bigint") * num_shards + pmod(shard_key, lit(num_shards))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _top_n_per_group(df: DataFrame, count: int, order: WindowSpec) -> DataFrame:
    return df.withColumn("rank", row_number().over(order)).where(col("rank") <= count)
