"""Group near-duplicate documents with a chosen-path similarity join on MinHash tokens.

Each tree routes a document along several paths. A node's hash selects a few MinHash tokens, whose
values determine the child node, so similar documents tend to share a path while others diverge
early. Small nodes are compared exhaustively, large ones are split again, and enough trees are built
to reach the target recall. Every link is verified against the full shingle sets.

Large groups of duplicates never diverge, so they are handled first. Identical sets are deduplicated
to one representative. Each document is then linked to a single partner within a block of its node,
which merges a dense group at linear cost. After that, only pairs from different components are
compared.

A dense cluster of texts just below the threshold (a "crowd") neither splits nor merges, and sketches
cannot distinguish its pairs from true matches. Its blocks are compared on their full shingle sets
inside the tasks, which emit only the links that connect two components. Its candidate pairs are
therefore never materialised as rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pricetrail.llm.batches import text_udf
from pricetrail.llm.components import connected_components
from pricetrail.llm.frames import materialize_compacted, coalesce_for_row_count
from pricetrail.llm.shingles import (
    LINK_SCHEMA,
    MINHASH_SIGNATURE_SIZE,
    CANDIDATE_PAIR_SCHEMA,
    SKETCH_TYPE,
    are_similar,
    propose_links,
    sketches,
    spanning_links,
)
from pricetrail.operators.lookup import Lookup
from pricetrail.sources.scratch import releasing_shuffles, stored

_BRANCHING_FACTOR = 2
_PARTNER_GROWTH_FACTOR = 16
_MAX_DENSE_GROUP_PARTS = 16

# A dense block holds about this many full nodes' worth of texts, or fewer if the texts are long.
_NODES_PER_DENSE_BLOCK = 8
_DENSE_BLOCK_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: The number of words per shingle; see :func:`shingles.shingle_sets`.
        threshold: The minimum Jaccard similarity for two documents to be linked.
        recall: The minimum probability of finding a link that is exactly at the threshold and in
            the deepest nodes. Recall is much higher for other links.
        node_size: The maximum number of documents in a block, or in a node that needs no split.
        levels: The maximum tree depth. A node that is still too large at that depth is compared
            exhaustively, block against block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    node_size: int = 128
    levels: int = 4

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in [0.5, 1] and recall in (0, 1)")

    @property
    def tokens_per_level(self) -> int:
        """The token count at which a pair at the threshold collides in about one child per node."""
        return max(1, round(math.log(1 / _BRANCHING_FACTOR, min(self.threshold, 0.96))))

    @property
    def trees(self) -> int:
        """The minimum number of trees for the target recall. All share one MinHash signature."""
        num_tokens = MINHASH_SIGNATURE_SIZE
        jaccard = self.threshold
        cases = []
        for matches in range(1, num_tokens + 1):
            prob = (
                math.comb(num_tokens, matches)
                * jaccard**matches
                * (1 - jaccard) ** (num_tokens - matches)
            )
            collision_prob, miss_prob = (
                matches / num_tokens
            ) ** self.tokens_per_level, 0.0
            for _ in range(self.levels):
                miss_prob = (1 - collision_prob * (1 - miss_prob)) ** _BRANCHING_FACTOR
            cases.append((prob, miss_prob))
        num_trees = 1
        while (
            sum(prob * miss_prob**num_trees for prob, miss_prob in cases)
            > 1 - self.recall
        ):
            num_trees += 1
        return num_trees


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest key in the connected component, and the row with that key is
    kept. Texts that are null or have no words are never linked. Neither are rows with a null key,
    which are kept and have no component. Rows with a duplicate key each get a result, and their
    near-duplicate links are combined. Other columns are ignored.
    """
    texts = docs.select(col(key).cast("bigint").alias("id"), col(text).alias("text"))
    sketch_udf = text_udf(
        lambda: partial(sketches, width=config.shingle_words), SKETCH_TYPE
    )
    with releasing_shuffles(docs.sparkSession):
        sketched = stored(
            texts.select("id", sketch_udf("text").alias("of")).select("id", "of.*")
        )
        linkable = sketched.where("id IS NOT NULL AND size > 0")
        canonical_ids = linkable.groupBy("digest").agg(F.min("id").alias("id"))
        canonical_ids, count = materialize_compacted(canonical_ids, "count(*)")
        sets = stored(
            linkable.join(canonical_ids, ["digest", "id"]).dropDuplicates(
                ["digest", "id"]
            )
        )
        components = _PathSimilarityJoin(texts, sets, count, config).components()

    rows = sketched.selectExpr("id AS key", "size", "digest").join(
        canonical_ids, "digest", "left"
    )
    component = when(col("key").isNotNull(), coalesce("component", "id", "key"))
    return rows.join(components, "id", "left").select(
        col("key").alias(key),
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(col("key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the full rows that :func:`near_duplicate_groups` keeps, one per non-null key."""
    groups = near_duplicate_groups(docs, config, key, text).dropna(subset=[key])
    key_stats = groups.groupBy(key).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = Lookup.of(key_stats.where("NOT kept OR rows > 1"))
    unaffected_docs = docs.join(affected_keys.for_join(), key, "left_anti").select(
        *docs.columns
    )
    duplicate_keys = Lookup.of(affected_keys.rows.where("kept"))
    if duplicate_keys.is_empty:
        return unaffected_docs
    deduplicated_docs = docs.join(
        duplicate_keys.for_join(), key, "left_semi"
    ).dropDuplicates([key])
    return unaffected_docs.unionByName(deduplicated_docs)


class _PathSimilarityJoin:
    """A similarity self-join over ``count`` distinct shingle sets.

    ``sets`` holds each set's ``id`` and sketch, and ``texts`` holds the source texts.
    """

    def __init__(
        self, texts: DataFrame, sets: DataFrame, count: int, config: SimilarityConfig
    ):
        self._texts = texts
        self._sets = sets
        self._similarity = config
        self._paths = count * config.trees * _BRANCHING_FACTOR
        self._threshold = Fraction(config.threshold).limit_denominator()
        self._crowd_block = config.node_size * _NODES_PER_DENSE_BLOCK
        self._components = sets.selectExpr("id", "id AS component").limit(0)
        self._pools = sets.selectExpr("id", "array(id) AS pools").limit(0)

    def components(self) -> DataFrame:
        """Run the join and return the :func:`connected_components` of the verified links."""
        roots = explode(sequence(lit(1), lit(self._similarity.trees))).alias("node")
        nodes = self._sets.select("id", "tokens", roots).select(self._children(), "id")
        sizes = nodes.groupBy("node").agg(
            F.count("*").alias("size"), F.min("id").alias("anchor")
        )
        nodes = _materialize_ids(
            nodes.join(self._summed(sizes.where("size > 1")), "node")
        )

        is_large = col("size") > self._similarity.node_size
        pools = self._pooled(nodes.where(is_large))
        pools_with_size = pools.join(
            self._summed(pools.groupBy("node").count()), "node"
        )
        block = pmod(
            F.hash("id", "node"), ceil(col("count") / self._similarity.node_size)
        )
        small_nodes = nodes.where(~is_large).selectExpr("node", "id", "0L AS tile")
        initial_tiles = _deduplicate_tiles(
            small_nodes.union(pools_with_size.select("node", "id", block))
        )
        candidates = self._proposals(initial_tiles, partners=1)
        pairs = self._summed(
            candidates.groupBy("id").agg(F.min("other").alias("other"))
        )
        self._link(pairs)

        # Small nodes were just compared exhaustively, so drop their members that had no candidate.
        members = nodes.join(pairs, "id", "left")
        leaves, dense_nodes = self._ends(
            members.where(is_large | col("other").isNotNull())
        )
        if dense_nodes:
            self._link_crowds(
                self._pooled_by_group(reduce(DataFrame.union, dense_nodes))
            )
        if leaves:
            tiles = reduce(DataFrame.union, leaves).withColumn("tile", lit(0))
            self._link_all(_deduplicate_tiles(tiles))
        return self._components

    def _link_all(self, tiles: DataFrame) -> None:
        """Link pairs in rounds, raising the per-member limit until no tile has candidates left."""
        tiles = self._summed(tiles)
        partners = 1
        has_more = True
        while has_more:
            partners *= _PARTNER_GROWTH_FACTOR
            pairs, has_more = materialize_compacted(
                self._proposals(tiles, partners), "bool_or(has_more)"
            )
            self._link(pairs)
            tiles = tiles.join(pairs.where("has_more"), "tile", "left_semi")

    def _link_crowds(self, pools: DataFrame) -> None:
        """Merge components with similar members in the same pool, and record pool membership."""
        width = self._similarity.shingle_words
        threshold = self._threshold

        def find_links(tile: pa.Table) -> pa.Table:
            return spanning_links(tile, width, threshold)

        self._pools = self._summed(
            pools.groupBy("id").agg(collect_set("node").alias("pools"))
        )
        texts = self._texts_of(Lookup.of(self._pools.select("id")))
        tiles = self._tiles(self._census(self._with_component(pools)).join(texts, "id"))
        self._merge(
            tiles.groupBy("node", "low", "high").applyInArrow(find_links, LINK_SCHEMA)
        )

    def _children(self) -> Column:
        """Explode each member into one row per child ``node``, hashed from its ``tokens``."""

        def build_child_expr(branch: int) -> str:
            token_exprs = (
                f"tokens[int(xxhash64(node, {branch}, {i}) & {MINHASH_SIGNATURE_SIZE - 1})]"
                for i in range(self._similarity.tokens_per_level)
            )
            return f"xxhash64(node, {branch}, {', '.join(token_exprs)})"

        return explode(
            array(*map(expr, map(build_child_expr, range(_BRANCHING_FACTOR))))
        ).alias("node")

    def _ends(self, nodes: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
        """Return the members of the terminal nodes, separated into small leaves and dense nodes.

        A node is split until few of its members are outside its largest component; see
        :meth:`_census`. If that component is large, up to a dense block of them is allowed, since
        each of its members is then compared with them only once.
        """
        leaves = []
        dense_nodes = []
        max_size = self._similarity.node_size
        nodes = self._with_component(nodes.select("node", "id"))
        for levels_left in reversed(range(self._similarity.levels)):
            node_type_expr = f"""CASE
                WHEN insiders > {max_size} AND outsiders <= {self._crowd_block} THEN 'crowded'
                WHEN outsiders <= {max_size} THEN 'leaf'
                WHEN {levels_left} > 0 THEN 'branch'
                ELSE 'crowded'
            END"""
            members, node_types = materialize_compacted(
                self._census(nodes), f"collect_set({node_type_expr})"
            )
            for name, results in (("leaf", leaves), ("crowded", dense_nodes)):
                results += (
                    [members.where(f"{node_type_expr} = '{name}'")]
                    if name in node_types
                    else []
                )
            if "branch" not in node_types:
                break
            branching = members.where(f"{node_type_expr} = 'branch'").groupBy(
                "id", "component"
            )
            parents = branching.agg(collect_list("node").alias("nodes")).join(
                self._sets, "id"
            )
            parents = parents.select(
                "id", "component", "tokens", explode("nodes").alias("node")
            )
            nodes = parents.select(self._children(), "id", "component")
        return leaves, dense_nodes

    def _pooled_by_group(self, dense_nodes: DataFrame) -> DataFrame:
        """Merge nodes that hold a large share of the same component into one pool.

        A component spread thinly across nodes stays in separate pools.
        """
        sizes = self._summed(
            self._components.groupBy(col("component").alias("main")).count()
        )
        anchor = expr(f"if(insiders * {_MAX_DENSE_GROUP_PARTS} >= count, main, anchor)")
        return self._pooled(
            dense_nodes.join(sizes, "main", "left").withColumn("anchor", anchor)
        )

    def _pooled(self, members: DataFrame) -> DataFrame:
        """Merge nodes with the same ``anchor``, since a dense cluster has a node in every tree."""
        return self._summed(
            members.selectExpr("xxhash64(anchor) AS node", "id").distinct()
        )

    def _census(self, nodes: DataFrame) -> DataFrame:
        """Return the members of nodes that span several components, with per-node statistics.

        ``insiders`` and ``outsiders`` count the members inside and outside the largest component.
        """
        members = _materialize_ids(nodes.select("node", "id", "component"))
        component_sizes = members.groupBy("node", "component").agg(
            F.count("*").alias("count"), F.min("id").alias("anchor")
        )
        largest = F.max(struct("count", "component", "anchor"))
        node_stats = (
            coalesce_for_row_count(component_sizes, self._paths)
            .groupBy("node")
            .agg(
                largest["component"].alias("main"),
                largest["anchor"].alias("anchor"),
                F.max("count").alias("insiders"),
                (F.sum("count") - F.max("count")).alias("outsiders"),
            )
        )
        return members.join(self._summed(node_stats.where("outsiders > 0")), "node")

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Pair each block outside a node's largest component with every other block in the node.

        Each resulting tile is keyed by its ``low`` and ``high`` block indices.
        """
        in_main = col("component") == col("main")
        id_hash = xxhash64("id")
        weight = greatest(
            octet_length("text"), lit(_DENSE_BLOCK_BYTES // self._crowd_block)
        )
        block_counts = members.groupBy("node").agg(
            ceil(F.sum(when(~in_main, weight)) / _DENSE_BLOCK_BYTES).alias("outer"),
            ceil(F.sum(when(in_main, weight)) / _DENSE_BLOCK_BYTES).alias("inner"),
        )
        outer, inner = col("outer"), col("inner")
        block = when(in_main, outer + pmod(id_hash, inner)).otherwise(
            pmod(id_hash, outer)
        )
        other_blocks = sequence(
            lit(0), when(in_main, outer).otherwise(outer + inner) - 1
        )
        paired = members.join(_materialize_ids(block_counts), "node").select(
            "node",
            "component",
            "text",
            block.alias("own"),
            explode(other_blocks).alias("other"),
        )
        return paired.where("own != other").selectExpr(
            "node",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
            "component",
            "text",
        )

    def _proposals(self, tiles: DataFrame, partners: int) -> DataFrame:
        """Generate candidate pairs within each tile from :func:`_deduplicate_tiles`."""
        pools = coalesce("pools", array()).alias("pools")
        members = (
            self._with_component(tiles)
            .join(self._pools, "id", "left")
            .join(self._sets, "id")
        )
        members_by_tile = members.groupBy("tile").agg(
            collect_list(struct("id", "component", pools, "size", "parity")).alias(
                "members"
            )
        )
        compare = partial(propose_links, threshold=self._threshold, partners=partners)
        return coalesce_for_row_count(members_by_tile, self._paths).mapInArrow(
            compare, CANDIDATE_PAIR_SCHEMA
        )

    def _link(self, pairs: DataFrame) -> None:
        """Verify candidate pairs on their full shingle sets and merge the components they link."""
        width = self._similarity.shingle_words
        threshold = self._threshold

        @arrow_udf("boolean")
        def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
            return are_similar(left, right, width, threshold)

        ordered = pairs.selectExpr(
            "greatest(id, other) AS id", "least(id, other) AS other"
        )
        pairs = self._summed(ordered.distinct())
        ids = pairs.selectExpr("explode(array(id, other)) AS id").distinct()
        id_lookup = Lookup.of(coalesce_for_row_count(ids, self._paths))
        if id_lookup.is_empty:
            return
        texts = self._texts_of(id_lookup)
        text_pairs = pairs.join(texts, "id").join(
            texts.toDF("other", "other_text"), "other"
        )
        self._merge(
            text_pairs.where(is_similar("text", "other_text")).select("id", "other")
        )

    def _texts_of(self, ids: Lookup) -> DataFrame:
        texts = self._texts.dropna().join(ids.for_join(), "id", "left_semi").distinct()
        return stored(
            coalesce_for_row_count(texts, self._paths) if ids.is_broadcast else texts
        )

    def _merge(self, links: DataFrame) -> None:
        self._components = connected_components(links.union(self._components))

    def _with_component(self, members: DataFrame) -> DataFrame:
        joined = members.join(self._components, "id", "left")
        return joined.withColumn("component", coalesce("component", "id"))

    def _summed(self, aggregate: DataFrame) -> DataFrame:
        return _materialize_ids(coalesce_for_row_count(aggregate, self._paths))


def _materialize_ids(ids: DataFrame) -> DataFrame:
    """Materialise a table of ids. Joining it triggers a new shuffle, so skewed keys can be split."""
    return materialize_compacted(ids)[0]


def _deduplicate_tiles(members: DataFrame) -> DataFrame:
    """Deduplicate tiles with identical members across nodes, returning (``tile``, ``id``) rows."""
    id_lists = members.groupBy("node", "tile").agg(
        sort_array(collect_set("id")).alias("ids")
    )
    distinct_tiles = id_lists.select("ids").where("size(ids) > 1").distinct()
    return distinct_tiles.selectExpr("xxhash64(ids) AS tile", "explode(ids) AS id")
