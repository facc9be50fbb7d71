"""Split store prices into farmer, trader and store percentages, and track their changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from pricetrail.functions.amounts import (
    clip,
    comparison_label,
    largest_remainder,
    round_to_int,
    round_to_percent,
)
from pricetrail.functions.places import IS_NATIONAL
from pricetrail.models.chains import SERIES_KEY
from pricetrail.operators.offsets import with_month_lag
from pricetrail.operators.ranking import exact_medians, with_row_number

PARTS = ["farmer", "traders", "stores"]


def latest_national(shares: DataFrame) -> DataFrame:
    """Return each staple's latest national row from the share mart."""
    return shares.where(f"{IS_NATIONAL} AND is_latest")


def latest_split(shares: DataFrame) -> DataFrame:
    """Return the latest percentage split for each series.

    Traders and stores divide the remainder after the farmer share, and neither can be negative.
    """
    return shares.where("is_latest").selectExpr(
        "geo_code",
        "staple",
        "month",
        "farmer_share",
        "farmer_share * 100 AS farmer",
        f"{clip('100 - farmer', '0')} AS rest",
        f"{clip('trader_cut / retail_price * 100', '0', 'rest')} AS traders",
        "rest - traders AS stores",
    )


def price_split(shares: DataFrame) -> DataFrame:
    """Rank the latest splits within each location by ascending farmer share."""
    ranked = with_row_number(
        latest_split(shares), ["farmer_share", "staple"], within=["geo_code"]
    )
    return ranked.drop("farmer_share")


def typical_split(shares: DataFrame) -> DataFrame:
    """Return each location's mean split across foods that have all three parts.

    Means are used because, unlike medians, they preserve the total.
    """
    means = (
        latest_split(shares)
        .where("traders IS NOT NULL")
        .groupBy("geo_code")
        .agg(count("*").alias("foods"), *(avg(part).alias(part) for part in PARTS))
    )
    rounded_parts = largest_remainder(
        PARTS, "rint(farmer + traders + stores)", decimals=9
    )
    return means.selectExpr(
        "*", *(f"{expr} AS {part}_whole" for part, expr in zip(PARTS, rounded_parts))
    )


def median_parts(verdicts: DataFrame) -> DataFrame:
    """Return the median trader and store percentages for the base year and the current period."""
    part_cols = [
        f"{party}_part_{period}"
        for party in ("trader", "store")
        for period in ("then", "now")
    ]
    direction = comparison_label(
        "traders_now", "traders_then", above="up", equal="same", below="down"
    )
    return exact_medians(verdicts, part_cols).selectExpr(
        "*",
        f"{round_to_int('trader_part_then')} AS traders_then",
        f"{round_to_int('trader_part_now')} AS traders_now",
        f"{direction} AS direction",
    )


def filter_recent_months(shares: DataFrame, latest_shares: DataFrame) -> DataFrame:
    """Keep the months that :func:`newest_move` needs for any location.

    The share mart is written in month order, so the filter skips the files of earlier months.
    """
    monthly = latest_shares.where("months_in_period = 1")
    latest_months = monthly.groupBy("geo_code").agg(F.max("month").alias("month"))
    (start_month,) = latest_months.selectExpr(
        "string(add_months(min(month), -1))"
    ).first()
    return shares.where(col("month") >= lit(start_month).cast("date"))


def newest_move(shares: DataFrame) -> DataFrame:
    """Return the largest change in rounded farmer percentage in each location's latest month."""
    monthly = shares.where("months_in_period = 1").selectExpr(
        *SERIES_KEY,
        "month",
        "is_latest",
        f"{round_to_percent('farmer_share')} AS share_now",
    )
    changes = with_month_lag(monthly, SERIES_KEY, 1, share_before="share_now").where(
        "is_latest"
    )
    # The minimum struct is the largest change in the latest month. Using min() allows partial
    # aggregation and avoids fully sorting each location's rows.
    ranking_struct = """struct(
        -unix_date(month), -abs(coalesce(share_now - share_before, 0)),
        staple, month, share_now, share_before
    )"""
    largest_changes = changes.groupBy("geo_code").agg(
        F.expr(f"min({ranking_struct}) AS move")
    )
    return largest_changes.where("move.share_now <> move.share_before").selectExpr(
        "geo_code",
        "move.staple",
        "move.month",
        "add_months(move.month, -1) AS previous_month",
        "move.share_now",
        "move.share_before",
    )
