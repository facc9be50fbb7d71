"""Price quality checks: uniqueness, valid ranges, completeness and freshness."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pricetrail.functions.amounts import exceeds_with_tolerance
from pricetrail.functions.cells import may_contain_nonpositive
from pricetrail.functions.periods import month_number, month_number_to_date
from pricetrail.functions.places import IS_NATIONAL
from pricetrail.models.chains import SERIES_KEY
from pricetrail.models.exclusions import is_excluded, with_exclusions
from pricetrail.models.staples import PRICE_KEY, store_prices
from pricetrail.operators.combine import union_all
from pricetrail.operators.coverage import missing_members
from pricetrail.operators.lookup import Lookup
from pricetrail.operators.offsets import month_ordered_window
from pricetrail.settings import FARMGATE, RETAIL, WHOLESALE
from pricetrail.staging.lines import LINE_KEY, filter_latest_snapshot, priced_rows
from pricetrail.staging.series import (
    explode_ambiguous_months,
    explode_prices,
    line_series,
    merge_series,
)

# A sudden price rise or fall by more than this factor usually means a misplaced decimal point.
JUMP_FACTOR = 2


def find_duplicate_keys(
    retail_lines: DataFrame, chains: DataFrame, share_exclusions: DataFrame
) -> DataFrame:
    """Return the places and months with multiple prices for one product.

    For retail, a product is any commodity; for farmgate and wholesale, it is a staple.
    Excluded farmgate prices are never used, so they are not reported.
    """
    keys = ["commodity", "geo_code"]
    candidates = _duplicate_candidates(retail_lines.where("geo_code IS NOT NULL"), keys)
    retail = merge_series(line_series(candidates, *keys), partition_by=keys)
    upstream = chains.unpivot(SERIES_KEY, [FARMGATE, WHOLESALE], "kind", "series")
    products = union_all(
        [
            retail.selectExpr(
                f"'{RETAIL}' AS kind", "commodity AS product", "geo_code", "series"
            ),
            with_exclusions(upstream, share_exclusions).withColumnRenamed(
                "staple", "product"
            ),
        ]
    )
    is_included = f"kind <> '{FARMGATE}' OR NOT {is_excluded()}"
    duplicates = explode_ambiguous_months(products, "series").where(is_included)
    return duplicates.select("kind", "month", "geo_code", "product", "row_count")


def _duplicate_candidates(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Return the lines of the few series that have multiple lines or an irregular header."""
    line_id = "struct(table_id, line_no)"
    is_suspect = (
        f"min({line_id}) <> max({line_id}) OR count(odd_month_nos) > 0 AS is_suspect"
    )
    suspect_keys = (
        lines.groupBy(keys).agg(expr(is_suspect)).where("is_suspect").select(keys)
    )
    return lines.join(Lookup.of(suspect_keys).for_join(), keys, "semi")


def find_nonpositive_prices(retail_lines: DataFrame) -> DataFrame:
    """Return retail prices of zero or less. At other steps, a zero only means no sales."""
    candidates = retail_lines.where(may_contain_nonpositive("cells"))
    prices = priced_rows(candidates, "geo_code", "commodity", "released_at").where(
        "price <= 0"
    )
    return prices.select("month", "geo_code", "commodity", "price", "released_at")


def find_basket_gaps(
    retail_lines: DataFrame, national_chains: DataFrame, staples: DataFrame
) -> DataFrame:
    """Return the staples missing from each month that has national retail prices."""
    months = priced_rows(retail_lines.where(IS_NATIONAL)).select("month")
    gaps = missing_members(
        staples.select("staple"), months, store_prices(national_chains)
    )
    return gaps.select("month", "staple")


def find_out_of_range_shares(shares: DataFrame) -> DataFrame:
    """Return rows whose farmer share is outside (0, 1], allowing for rounding error."""
    is_nonpositive = (
        f"farmer_share < 1e-9 AND NOT {exceeds_with_tolerance('farmer_share', '0')}"
    )
    invalid = shares.where(
        f"({is_nonpositive}) OR {exceeds_with_tolerance('farmer_share', '1')}"
    )
    return invalid.select(
        *PRICE_KEY, "farmgate_equivalent", "retail_price", "farmer_share"
    )


def find_price_jumps(retail_lines: DataFrame, factor: float = JUMP_FACTOR) -> DataFrame:
    """Return national retail prices that moved beyond ``factor`` from the last unambiguous one."""
    national = retail_lines.where("geo_level = 'national'")
    partial_series = line_series(
        national, "commodity", line_key=[*LINE_KEY, "geo_code"]
    )
    series = merge_series(partial_series, partition_by=["commodity"])
    lagged = explode_prices(series, "series").selectExpr(
        "commodity",
        "month",
        "price",
        f"lag(month) {month_ordered_window('commodity')} AS previous_month",
        f"lag(price) {month_ordered_window('commodity')} AS previous_price",
    )
    return lagged.where(
        f"price > previous_price * {factor}D OR price < previous_price / {factor}D"
    )


def measure_staleness(lines: DataFrame, as_of: date, max_lag_months: int) -> DataFrame:
    """Return one row showing how many months the latest retail price lags behind ``as_of``."""
    latest = filter_latest_snapshot(lines, RETAIL).agg(
        F.max("last_month_no").alias("month_no")
    )
    return latest.selectExpr(
        f"DATE '{as_of}' AS as_of",
        f"{month_number_to_date()} AS latest_month",
        f"{month_number('as_of')} - month_no AS months_behind",
        f"(months_behind > {max_lag_months}) IS TRUE AS is_stale",
    )
