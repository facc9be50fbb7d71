"""Classification of staples by whether their farm-to-retail price gap outpaced inflation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from pricetrail.functions.amounts import relative_change
from pricetrail.models.spans import Spans
from pricetrail.settings import PriceIndex, Settings


def then_now_averages(national_shares: DataFrame, spans: Spans) -> DataFrame:
    """Compute mean prices, price gap and margins per span, for staples with rows in both spans.

    The ``middle_*`` columns describe the farm-to-retail gap. The ``*_part_*`` columns are margins
    as a percentage of retail price, computed as a ratio of sums over rows with a wholesale price.
    """
    span = f"CASE WHEN {spans.covers('then')} THEN 'then' WHEN {spans.covers('now')} THEN 'now' END"
    tagged = national_shares.selectExpr(
        "*",
        f"{span} AS span",
        "if(wholesale_price IS NULL, NULL, retail_price) AS split_price",
    )

    def build_aggs(span: str) -> list[str]:
        filter_sql = f"FILTER (WHERE span = '{span}')"
        return [
            f"count(*) {filter_sql} AS {span}_months",
            f"avg(farmgate_equivalent) {filter_sql} AS farm_{span}",
            f"avg(retail_price) {filter_sql} AS store_{span}",
            f"avg(price_gap) {filter_sql} AS middle_{span}",
            f"100 * sum(trader_cut) {filter_sql} / sum(split_price) {filter_sql} AS trader_part_{span}",
            f"100 * sum(store_cut) {filter_sql} / sum(split_price) {filter_sql} AS store_part_{span}",
        ]

    agg_exprs = [
        expr(sql) for pair in zip(build_aggs("then"), build_aggs("now")) for sql in pair
    ]
    averages = tagged.where("span IS NOT NULL").groupBy("staple").agg(*agg_exprs)
    return averages.where("then_months > 0 AND now_months > 0").selectExpr(
        "staple",
        *(f"{bound} AS {name}" for name, bound in spans.bounds.items()),
        "* EXCEPT (staple)",
        f"{relative_change('farm_now', 'farm_then')} AS farm_change",
        f"{relative_change('store_now', 'store_then')} AS store_change",
        f"{relative_change('middle_now', 'middle_then')} AS middle_change",
    )


def food_verdicts(
    averages: DataFrame,
    cpi_changes: DataFrame,
    national_pass_through: DataFrame,
    staples: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the verdict mart: suspicious if gap growth exceeds inflation + ``verdict_margin``."""
    is_suspicious = f"middle_change > inflation.cpi_change + {settings.verdict_margin}D"
    return (
        averages.join(staples.select("staple", "category", "unit"), "staple")
        .join(national_pass_through, "staple", "left")
        .withColumn(
            "inflation", _inflation_summary(cpi_changes, settings.index).scalar()
        )
        .selectExpr(
            "staple",
            "category",
            "unit",
            *averages.columns[1:],
            "inflation.*",
            "coalesce(up_months, 0) AS up_months",
            "up_pass_through",
            "coalesce(down_months, 0) AS down_months",
            "down_pass_through",
            f"if({is_suspicious}, 'suspicious', 'cleared') AS verdict",
        )
    )


def _inflation_summary(cpi_changes: DataFrame, index: PriceIndex) -> DataFrame:
    """Summarize headline inflation and inflation in the costs that traders cite, as one struct."""

    def get_metric(group: str, metric: str = "cpi_change") -> Column:
        return F.max(when(col("commodity") == group, col(metric)))

    return cpi_changes.agg(
        struct(
            get_metric(index.all_goods, "cpi_then").alias("cpi_then"),
            get_metric(index.all_goods, "cpi_now").alias("cpi_now"),
            get_metric(index.all_goods).alias("cpi_change"),
            get_metric(index.diesel).alias("diesel_change"),
            get_metric(index.transport).alias("transport_change"),
            get_metric(index.fuel).alias("fuel_change"),
        )
    )
