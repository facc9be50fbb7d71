"""Price weekly baskets and split their cost among farmer, traders and stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, struct, try_add, try_sum

from pricetrail.functions.amounts import is_finite, largest_remainder, round_to_int
from pricetrail.functions.periods import MONTHS_IN_YEAR, period_label
from pricetrail.operators.combine import union_all
from pricetrail.operators.lookup import Lookup
from pricetrail.operators.ranking import with_row_number
from pricetrail.serving.split import PARTS, latest_national

WEEKS_IN_YEAR = 52

# Round amounts to this precision before splitting so floating-point error cannot alter the result.
_AMOUNT_DECIMALS = 6

_UNIT_PRICES = {
    "farmer": "farmgate_equivalent",
    "traders": "trader_cut",
    "stores": "store_cut",
}
_PERIOD_KEY = ["month", "months_in_period"]


def basket_choices(
    basket_lines: DataFrame, shares: DataFrame, staples: DataFrame
) -> DataFrame:
    """List selectable items: the example basket, then all other staples with a wholesale price."""
    example_lines = basket_lines.where("is_example").distinct()
    other_staples = (
        staples.join(_latest_with_wholesale(shares), "staple", "semi")
        .join(example_lines, "staple", "anti")
        .selectExpr(
            "staple",
            "staple || if(unit = 'pc', ', 1 piece', ', 1 kg') AS item",
            "1D AS quantity",
            "false AS is_example",
        )
    )
    sort_order = [desc("is_example"), "basket_id", "line_no", "staple"]
    choices = with_row_number(union_all([example_lines, other_staples]), sort_order)
    return choices.select("position", "staple", "item", "quantity", "is_example")


def price_basket_lines(basket_lines: DataFrame, shares: DataFrame) -> DataFrame:
    """Price each line at the latest national prices, in integer parts that sum to ``pay``."""
    valid_lines = basket_lines.where(f"quantity > 0 AND {is_finite('quantity')}")
    valid_lines = valid_lines.drop("is_example").distinct()

    def amount_sql(unit_price: str) -> str:
        return f"round(quantity * {unit_price}, {_AMOUNT_DECIMALS})"

    # The join key is skewed: a few staples appear in most baskets. Depending on their size, the
    # prices are either broadcast or reshuffled, which lets Spark split the skewed partitions.
    prices = _latest_with_wholesale(shares).select(
        "staple", *_PERIOD_KEY, "retail_price", *_UNIT_PRICES.values()
    )
    amounts = valid_lines.join(Lookup.of(prices).for_join(), "staple").selectExpr(
        *valid_lines.drop("staple", "quantity").columns,
        *_PERIOD_KEY,
        f"{round_to_int(amount_sql('retail_price'))} AS pay",
        *(
            f"{amount_sql(unit_price)} AS {part}"
            for part, unit_price in _UNIT_PRICES.items()
        ),
    )
    rounded_parts = largest_remainder(PARTS, "pay", _AMOUNT_DECIMALS)
    return amounts.withColumns(
        {part: F.expr(expr) for part, expr in zip(PARTS, rounded_parts)}
    )


def basket_receipts(basket_lines: DataFrame, shares: DataFrame) -> DataFrame:
    """Return the priced lines and a total row for each basket."""
    line_cols = ["basket_id", "line_no", "item", *_PERIOD_KEY]
    sums = [try_sum(name).alias(name) for name in ("pay", *PARTS)]
    return (
        price_basket_lines(basket_lines, shares)
        .groupingSets([line_cols, ["basket_id"]], *line_cols)
        .agg((grouping("line_no") == 1).alias("is_total"), *sums)
        .selectExpr(
            "basket_id",
            "is_total",
            "if(is_total, 0, line_no) AS line_no",
            "if(is_total, 'Total', item) AS item",
            *_PERIOD_KEY,
            "pay",
            *PARTS,
        )
    )


def basket_summary(basket_lines: DataFrame, shares: DataFrame) -> DataFrame:
    """Summarize each basket's cost, trader and store margin, and most common price period."""
    return _summed(price_basket_lines(basket_lines.drop("item"), shares))


def basket_other_periods(basket_lines: DataFrame, shares: DataFrame) -> DataFrame:
    """Return lines priced outside their basket's most common period, with footnote labels."""
    priced_lines = price_basket_lines(basket_lines, shares)
    mixed_baskets = _summed(priced_lines).where("other_lines > 0")
    modal_periods = Lookup.of(
        mixed_baskets.select("basket_id", "usual_month", "usual_months_in_period")
    )
    period_differs = (
        "month <> usual_month OR months_in_period <> usual_months_in_period"
    )
    other_lines = priced_lines.join(modal_periods.for_join(), "basket_id").where(
        period_differs
    )
    return other_lines.selectExpr(
        "basket_id",
        "line_no",
        "lower(substring_index(item, ',', 1)) AS food",
        *_PERIOD_KEY,
        f"{period_label(*_PERIOD_KEY)} AS period_label",
        f"{period_label('usual_month', 'usual_months_in_period')} AS usual_label",
    )


def _summed(priced_lines: DataFrame) -> DataFrame:
    period_totals = priced_lines.groupBy("basket_id", *_PERIOD_KEY).agg(
        count("*").alias("lines"),
        try_sum("pay").alias("pay"),
        try_sum(try_add("traders", "stores")).alias("after_farm"),
    )
    modal_period = F.max(
        struct("lines", "month", -col("months_in_period"), "months_in_period")
    )
    basket_totals = period_totals.groupBy("basket_id").agg(
        F.sum("lines").alias("line_count"),
        try_sum("pay").alias("pay"),
        try_sum("after_farm").alias("after_farm"),
        modal_period.alias("usual"),
    )
    return basket_totals.selectExpr(
        "basket_id",
        "line_count",
        "pay",
        "after_farm",
        f"double(after_farm) * {WEEKS_IN_YEAR} / {MONTHS_IN_YEAR} AS after_farm_monthly",
        "usual.month AS usual_month",
        "usual.months_in_period AS usual_months_in_period",
        "line_count - usual.lines AS other_lines",
    )


def _latest_with_wholesale(shares: DataFrame) -> DataFrame:
    return latest_national(shares).where("wholesale_price IS NOT NULL")
