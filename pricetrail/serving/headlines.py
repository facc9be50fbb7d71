"""Single-row summaries of headline metrics and of mart freshness and coverage."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from pricetrail.concurrency import run_concurrently
from pricetrail.operators.combine import combine_single_rows
from pricetrail.serving.charts import episode, episode_low
from pricetrail.serving.rankings import store_grew_more_sql, up_down_summary
from pricetrail.serving.split import (
    latest_national,
    latest_split,
    median_parts,
    typical_split,
)


@dataclass(frozen=True)
class Crisis:
    """The month range and featured staple of the price crisis that opens the report."""

    first_month: date = date(2023, 1, 1)
    last_month: date = date(2023, 6, 1)
    hook_staple: str = "Round bavulewe"


def short_version(
    shares: DataFrame,
    verdicts: DataFrame,
    growth: DataFrame,
    crisis: Crisis,
    *,
    latest: DataFrame | None = None,
    medians: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return the twelve headline metrics in one row, reusing the logic of the detailed reports.

    To avoid recomputation, callers can pass the ``latest`` rows of ``shares``, and ``medians``
    with :func:`median_parts` under ``parts`` and :func:`up_down_summary` under ``moves``.
    """
    featured_shares = shares.where(col("staple") == crisis.hook_staple)
    crisis_low = episode_low(
        episode(featured_shares, crisis.first_month, crisis.last_month)
    )
    latest = latest_national(shares if latest is None else latest)
    splits = latest_split(latest)
    medians = medians or run_concurrently(
        shares.sparkSession,
        {
            "parts": lambda: median_parts(verdicts),
            "moves": lambda: up_down_summary(verdicts),
        },
    )
    return combine_single_rows(
        crisis_low.selectExpr(
            *(
                f"low_{name} AS hook_{name}"
                for name in ("month", "farm", "store", "farmer")
            )
        ),
        typical_split(latest).selectExpr("farmer_whole AS farmer"),
        medians["parts"].select("traders_then", "traders_now"),
        medians["moves"].select("drop_save"),
        splits.selectExpr("count_if(farmer < 50) AS under_half", "count(*) AS shared"),
        growth.selectExpr(
            f"count_if({store_grew_more_sql('store_change', 'farm_change')}) AS outran",
            "count(*) AS foods",
        ),
    )


def mart_summary(shares: DataFrame, growth: DataFrame) -> DataFrame:
    """Return the share mart's latest month and release time, and the number of foods covered."""
    released_at = greatest(
        "farmgate_released_at", "retail_released_at", "wholesale_released_at"
    )
    return combine_single_rows(
        shares.agg(
            F.max("month").alias("latest_month"),
            F.max(released_at).alias("latest_release"),
        ),
        growth.selectExpr("count(*) AS foods"),
    )
