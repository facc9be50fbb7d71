"""Entry points that build models and marts from a folder of input tables.

The six mart functions write to the lake at ``into`` (a scratch folder by default) and return the
mart read back from it. They skip the data quality checks that ``plans.publish`` runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.models import inflation, retail, staples
from pricetrail.plans.build import Build
from pricetrail.settings import WHOLESALE, Settings
from pricetrail.sources.marts import MartStore
from pricetrail.sources.scratch import create_scratch_folder


def retail_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return every commodity's latest retail prices, with official location and commodity group."""
    build = Build.over(spark, folder)
    return retail.retail_prices(build.retail_lines, build.tables["source_tables"])


def staple_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compare staple retail prices with the prior month, prior year and national price."""
    return Build.over(spark, folder).staple_prices


def staple_farm_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return staple farmgate prices in retail units, with exclusions applied."""
    return Build.over(spark, folder).farm_prices


def staple_wholesale_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return staple wholesale prices by location and month."""
    return staples.wholesale_prices(Build.over(spark, folder).chains(WHOLESALE))


def then_now_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean national prices, gap and margins by staple for the base and trailing years."""
    return Build.over(spark, folder).then_now_averages


def cpi_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each CPI group's inflation from the base year to the last 12 months with prices."""
    return Build.over(spark, folder).cpi_changes


def real_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly farmgate and retail prices deflated to the base year."""
    return Build.over(spark, folder).real_prices


def pass_through(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> DataFrame:
    """Return retail pass-through of large real farmgate rises and falls, by location and staple."""
    build = Build.over(spark, folder, settings)
    return inflation.pass_through(build.real_prices, build.settings.move_threshold)


def seasonal_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return national retail prices as ratios to their annual mean."""
    return Build.over(spark, folder).seasonal_index


def farmer_share_monthly(
    spark: SparkSession, folder: str, into: str | None = None
) -> DataFrame:
    """Materialize the mart that splits each retail price among farmer, traders and retailers."""
    return _write_and_reload(
        "farmer_share_monthly", Build.over(spark, folder).farmer_share_monthly, into
    )


def change_only_monthly(
    spark: SparkSession, folder: str, into: str | None = None
) -> DataFrame:
    """Materialize the mart of national prices for foods whose farm and retail products differ."""
    return _write_and_reload(
        "change_only_monthly", Build.over(spark, folder).change_only_monthly, into
    )


def food_verdicts(
    spark: SparkSession,
    folder: str,
    into: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Materialize the mart that flags staples whose farm-to-retail gap outpaced inflation."""
    return _write_and_reload(
        "food_verdicts", Build.over(spark, folder, settings).food_verdicts, into
    )


def price_changes_yearly(
    spark: SparkSession, folder: str, into: str | None = None
) -> DataFrame:
    """Materialize the mart of year-over-year national farmgate and retail price changes."""
    return _write_and_reload(
        "price_changes_yearly", Build.over(spark, folder).price_changes_yearly, into
    )


def growth_since_2018(
    spark: SparkSession, folder: str, into: str | None = None
) -> DataFrame:
    """Materialize the mart of farmgate, retail and CPI growth since the base year."""
    return _write_and_reload(
        "growth_since_2018", Build.over(spark, folder).growth_since_2018, into
    )


def seasonal_baseline(
    spark: SparkSession, folder: str, into: str | None = None
) -> DataFrame:
    """Materialize the mart of typical retail price ranges by staple and calendar month."""
    return _write_and_reload(
        "seasonal_baseline", Build.over(spark, folder).seasonal_baseline, into
    )


def _write_and_reload(name: str, rows: DataFrame, into: str | None) -> DataFrame:
    spark = rows.sparkSession
    store = MartStore(spark, into or create_scratch_folder(spark, "lake"))
    store.publish({name: rows})
    return store.read(name)
