"""Build conversations from reply trees: enumerate root-to-leaf paths, rank them, format the best.

Paths are found by pointer doubling with self-joins, so a thread of a thousand messages needs ten
iterations. The joins carry only ids; texts are joined back for the selected paths at the end. Rows
are collected per path, never per tree. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    inline,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from pricetrail.llm.chat_template import ChatTemplate
from pricetrail.llm.frames import text_or_empty
from pricetrail.sources.scratch import checkpointed, checkpoint_with_metrics, stored

_MESSAGE_KEY = ["tree_id", "message_id"]
_BRANCH_KEY = ["tree_id", "leaf_id"]


def format_best_branches(
    messages: DataFrame,
    branches: int = 1,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Return one formatted conversation for each of the top ``branches`` paths in every tree.

    Args:
        messages: ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
            Other columns are ignored, as are rows with a null tree or message id. Rows are
            deduplicated on both ids, keeping the highest score, then the greatest role and text.
            A null role or text is treated as empty, and a null score as 0. A message whose parent
            is null or missing is a root. Messages in or below a cycle have no root and are dropped.

    Returns:
        ``tree_id``, ``leaf_id``, ``branch_score`` (the mean along the path), ``branch_rank``
        (1-based, ties broken by the smaller leaf id), ``formatted``, and ``loss_spans``: the
        [start, end) code point offsets in ``formatted`` of each text from the ``trained_roles``.
    """
    payload = struct(
        coalesce(col("score").cast("double"), lit(0.0)).alias("score"),
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
        "parent_id",
    )
    deduplicated = (
        messages.dropna(subset=_MESSAGE_KEY)
        .groupBy(*_MESSAGE_KEY)
        .agg(F.max(payload).alias("row"))
    )
    nodes = stored(deduplicated.select(*_MESSAGE_KEY, "row.*"))
    paths = checkpointed(root_to_leaf_paths(nodes))

    by_branch = paths.join(nodes, _MESSAGE_KEY).groupBy(*_BRANCH_KEY)
    # Decimal sums are order-independent, so branches with equal scores tie exactly.
    mean_score = (
        avg(col("score").try_cast("decimal(28,12)"))
        .cast("double")
        .alias("branch_score")
    )
    rank_window = Window.partitionBy("tree_id").orderBy(desc("branch_score"), "leaf_id")
    ranked = by_branch.agg(mean_score).withColumn(
        "branch_rank", row_number().over(rank_window)
    )
    top_paths = paths.join(ranked.where(col("branch_rank") <= branches), _BRANCH_KEY)
    return _format_branches(
        top_paths.join(nodes, _MESSAGE_KEY), template, trained_roles
    )


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` to :func:`format_best_branches` input.

    Each row's parent is the previous row. Rows are ordered by turn (nulls last), role and text.
    Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` are dropped.
    """
    valid_turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    return valid_turns.withColumn(
        "message_id", row_number().over(turn_window)
    ).selectExpr(
        "conv_id AS tree_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def root_to_leaf_paths(nodes: DataFrame) -> DataFrame:
    """Return all root-to-leaf paths, with one row per ``tree_id``, ``leaf_id`` and ``message_id``.

    ``height`` is the distance from the leaf. ``nodes`` must have one row per message.
    """
    jump_tables, rootless = _build_jump_tables(nodes)
    parents = nodes.selectExpr("tree_id", "parent_id AS message_id")
    leaves = nodes.join(parents.union(rootless).distinct(), _MESSAGE_KEY, "left_anti")
    paths = leaves.selectExpr(
        "tree_id", "message_id AS leaf_id", "message_id", "0L AS height"
    )
    # Each height is a unique sum of distinct powers of two, so each ancestor is reached only once.
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        current = struct("message_id", "height")
        ancestor_height = (col("height") + 2**level).alias("height")
        ancestor = struct(col("above").alias("message_id"), ancestor_height)
        expanded = paths.join(jump_table, _MESSAGE_KEY, "left").select(
            *_BRANCH_KEY, inline(array(current, ancestor))
        )
        paths = expanded.where("message_id IS NOT NULL")
    return paths


def _build_jump_tables(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return ancestor lookup tables for distances 1, 2, 4, ..., and the messages with no root."""
    edges = nodes.selectExpr(*_MESSAGE_KEY, "parent_id AS above").where(
        "above IS NOT NULL"
    )
    node_ids = nodes.selectExpr("tree_id", "message_id AS above")
    jump_table, count = checkpoint_with_metrics(
        edges.join(node_ids, ["tree_id", "above"], "left_semi"), "count(*)"
    )
    jump_tables, previous_count = [], None
    # Each doubling drops the messages nearest a root. If none are dropped, the rest lead to cycles.
    while count not in (0, previous_count):
        jump_tables.append(jump_table)
        next_hop = jump_table.selectExpr(
            "tree_id", "message_id AS above", "above AS further"
        )
        doubled = jump_table.join(next_hop, ["tree_id", "above"]).selectExpr(
            *_MESSAGE_KEY, "further AS above"
        )
        previous_count, (jump_table, count) = count, checkpoint_with_metrics(
            doubled, "count(*)"
        )
    return jump_tables, jump_table.select(*_MESSAGE_KEY)


def _format_branches(
    turns: DataFrame, template: ChatTemplate, trained_roles: Sequence[str]
) -> DataFrame:
    branch_cols = [*_BRANCH_KEY, "branch_score", "branch_rank"]
    segments = turns.select(
        *branch_cols,
        (-col("height")).alias("turn"),
        template.header(col("role")).alias("header"),
        template.escape(col("text")).alias("body"),
        col("role").isin(*trained_roles).alias("trained"),
    )
    rendered = concat("header", "body", lit(template.closing))
    running_window = Window.partitionBy(*_BRANCH_KEY).orderBy("turn")
    segments = segments.withColumn(
        "end", F.sum(length(rendered)).over(running_window) - len(template.closing)
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    sorted_turns = sort_array(collect_list(struct("turn", rendered.alias("written"))))
    return segments.groupBy(*branch_cols).agg(
        array_join(sorted_turns["written"], "").alias("formatted"),
        sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
    )
