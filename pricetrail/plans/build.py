"""The model DAG: dependencies between models, and which ones are materialized for reuse."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from pricetrail.concurrency import computed_once, run_concurrently
from pricetrail.functions.places import IS_NATIONAL
from pricetrail.models import (
    chains,
    growth,
    inflation,
    retail,
    seasons,
    shares,
    staples,
    verdicts,
)
from pricetrail.models.spans import Spans
from pricetrail.serving import rankings, split
from pricetrail.settings import CPI, FARMGATE, RETAIL, STEPS, WHOLESALE, Settings
from pricetrail.sources.marts import MARTS, MartStore
from pricetrail.sources.scratch import checkpointed, checkpoint_with_metrics, stored
from pricetrail.sources.storage import new_version
from pricetrail.sources.tables import Tables
from pricetrail.staging.facts import with_line_stats
from pricetrail.staging.feed import Feed
from pricetrail.staging.lines import IS_MODELLED
from pricetrail.staging.panels import cpi_panel


class Build:
    """All models over one set of inputs, each defined lazily on first access.

    A model reads only the steps and places that it needs. For runs that need many models, use
    :class:`FullBuild`.

    Args:
        tables: The lookup tables and, unless ``feed`` is given, the downloads.
        settings: Base year, margins and thresholds.
        feed: The snapshots to build from, such as those in a lake's raw zone.
    """

    def __init__(
        self, tables: Tables, settings: Settings | None = None, feed: Feed | None = None
    ):
        self.tables = tables
        self.settings = settings or Settings()
        self._snapshots = feed

    @classmethod
    def over(
        cls, spark: SparkSession, folder: str, settings: Settings | None = None
    ) -> Self:
        """Create a build from the tables in a folder."""
        return cls(Tables(spark, folder), settings)

    def with_exclusions(self, share_exclusions: DataFrame) -> Build:
        """Return a variant with a different exclusion list that reuses this build's chains."""
        return _ExclusionVariantBuild(self, share_exclusions)

    def without_exclusions(self) -> Build:
        """Return a variant of this build with an empty exclusion list."""
        return self.with_exclusions(self.tables["share_exclusions"].limit(0))

    def marts(self, names: Iterable[str] = MARTS) -> dict[str, DataFrame]:
        """Return the requested marts keyed by name, or all six by default."""
        return self.prepare(*names)

    def prepare(self, *names: str) -> dict[str, Any]:
        """Build the given models concurrently and return them keyed by name."""
        getters = {name: partial(getattr, self, name) for name in names}
        return run_concurrently(self.tables.spark, getters)

    # Staged data

    @computed_once
    def feed(self) -> Feed:
        """The snapshots that models and checks read."""
        return (self._snapshots or Feed.of_downloads(self.tables)).where(IS_MODELLED)

    @computed_once
    def lines(self) -> DataFrame:
        """The staged lines, with the per-line statistics used by quality checks."""
        return with_line_stats(self.feed.staged_lines)

    @computed_once
    def retail_lines(self) -> DataFrame:
        return retail.retail_lines_with_places(self.lines, self.tables["geolocations"])

    @computed_once
    def cpi(self) -> DataFrame:
        return checkpointed(cpi_panel(self.feed.latest_of_rare_kind(CPI)))

    # Price chains

    @computed_once
    def places(self) -> DataFrame:
        return chains.place_codes(
            self.tables["geolocations"], self.tables["geo_labels"]
        )

    @computed_once
    def products(self) -> DataFrame:
        return chains.staple_products(
            self.tables["staples"], self.tables["commodity_maps"]
        )

    def chains(self, *steps: str, places: DataFrame | None = None) -> DataFrame:
        """Return price chains covering at least the given steps and rows of :attr:`places`."""
        places = self.places if places is None else places
        return chains.staple_chains(
            self.feed.staged_lines, places, self.products, steps
        )

    @computed_once
    def farmed_chains(self) -> DataFrame:
        """Chains for the places that can have a farmgate price, which excludes the provinces."""
        farm_places = self.places.join(
            self.tables["geo_labels"].select("geo_code"), "geo_code", "semi"
        )
        return self.chains(RETAIL, FARMGATE, WHOLESALE, places=farm_places)

    @computed_once
    def national_chains(self) -> DataFrame:
        return self.chains(*STEPS, places=self.places.where(IS_NATIONAL)).where(
            IS_NATIONAL
        )

    @computed_once
    def national_store_chains(self) -> DataFrame:
        return self.chains(RETAIL, places=self.places.where(IS_NATIONAL)).where(
            IS_NATIONAL
        )

    # Prices by staple, place and month

    @computed_once
    def staple_prices(self) -> DataFrame:
        tables = self.tables
        return staples.staple_prices(
            self.chains(RETAIL), tables["geolocations"], tables["staples"]
        )

    @computed_once
    def farm_prices(self) -> DataFrame:
        maps = self.tables["commodity_maps"]
        exclusions = self.tables["share_exclusions"]
        return staples.farm_prices(self.chains(FARMGATE), maps, exclusions)

    @computed_once
    def shares(self) -> DataFrame:
        return shares.farmer_shares(self.farmed_chains, self.tables["share_exclusions"])

    @computed_once
    def real_prices(self) -> DataFrame:
        inputs = self.prepare("shares", "cpi")
        return inflation.real_prices(**inputs, group=self.settings.index.all_goods)

    # National metrics

    @computed_once
    def national_shares(self) -> DataFrame:
        return shares.farmer_shares(
            self.national_chains, self.tables["share_exclusions"]
        )

    @computed_once
    def _measured_shares(self) -> tuple[DataFrame, date | None]:
        return checkpoint_with_metrics(self.national_shares, "max(month)")

    @property
    def stored_shares(self) -> DataFrame:
        """Checkpointed national shares, for models that read them repeatedly or need the spans."""
        return self._measured_shares[0]

    @property
    def spans(self) -> Spans:
        """Periods ending at the latest national share of any staple, so staples are comparable."""
        return Spans(self.settings.base_year, self._measured_shares[1])

    @computed_once
    def cpi_changes(self) -> DataFrame:
        return inflation.cpi_changes(**self.prepare("cpi", "spans"))

    @computed_once
    def then_now_averages(self) -> DataFrame:
        return verdicts.then_now_averages(self.stored_shares, self.spans)

    @computed_once
    def pooled_series(self) -> DataFrame:
        return growth.pooled_series(self.stored_shares, self.change_only_monthly)

    @computed_once
    def seasonal_index(self) -> DataFrame:
        return seasons.seasonal_index(self.national_store_chains)

    # Marts

    @computed_once
    def farmer_share_monthly(self) -> DataFrame:
        lookups = ("geolocations", "staples", "commodity_maps", "share_exclusions")
        tables = {name: self.tables[name] for name in lookups}
        return shares.farmer_share_monthly(self.farmed_chains, **tables)

    @computed_once
    def change_only_monthly(self) -> DataFrame:
        return staples.change_only_monthly(
            self.national_chains, self.tables["commodity_maps"]
        )

    @computed_once
    def food_verdicts(self) -> DataFrame:
        self.prepare("then_now_averages", "cpi_changes")
        real_df = inflation.real_prices(
            self.stored_shares, self.cpi, self.settings.index.all_goods
        )
        return verdicts.food_verdicts(
            self.then_now_averages,
            self.cpi_changes,
            inflation.pass_through(real_df, self.settings.move_threshold),
            self.tables["staples"],
            self.settings,
        )

    @computed_once
    def price_changes_yearly(self) -> DataFrame:
        return growth.price_changes_yearly(self.pooled_series)

    @computed_once
    def growth_since_2018(self) -> DataFrame:
        self.prepare("pooled_series", "cpi_changes")
        return growth.growth_since_base_year(
            self.pooled_series,
            self.cpi_changes,
            self.spans,
            self.settings.index.all_goods,
        )

    @computed_once
    def seasonal_baseline(self) -> DataFrame:
        return seasons.seasonal_baseline(
            self.national_store_chains,
            self.tables["staples"],
            self.settings.min_season_years,
        )


class _ExclusionVariantBuild(Build):
    """A build that reuses a base build's staged data and chains with a different exclusion list."""

    def __init__(self, base: Build, share_exclusions: DataFrame):
        super().__init__(
            base.tables.replace(share_exclusions=share_exclusions), base.settings
        )
        self._base = base

    feed = property(lambda build: build._base.feed)
    cpi = property(lambda build: build._base.cpi)

    def chains(self, *steps: str, places: DataFrame | None = None) -> DataFrame:
        return self._base.chains(*steps, places=places)


def _materialized_property(name: str) -> property:
    return computed_once(
        lambda build: build.keep(name, getattr(super(FullBuild, build), name))
    )


class FullBuild(Build):
    """A build for runs that need every mart and every check.

    The raw lines are scanned once and stored partitioned by kind and snapshot rank, since most
    consumers need only some partitions. The chains for all steps and places are derived from that
    table, and each mart is materialized once.
    """

    @computed_once
    def lines(self) -> DataFrame:
        return stored(super().lines, partition_by=["kind", "snapshot_rank"])

    @computed_once
    def cpi(self) -> DataFrame:
        return checkpointed(cpi_panel(self.lines))

    @computed_once
    def _all_chains(self) -> DataFrame:
        return checkpointed(
            chains.staple_chains(self.lines, self.places, self.products, STEPS)
        )

    def chains(self, *steps: str, places: DataFrame | None = None) -> DataFrame:
        return self._all_chains

    @computed_once
    def national_chains(self) -> DataFrame:
        """National chains, checkpointed so their many consumers avoid scanning every place."""
        return checkpointed(super().national_chains)

    national_store_chains = national_chains

    def keep(self, name: str, mart: DataFrame) -> DataFrame:
        """Materialize a mart for reuse by downstream consumers."""
        return checkpointed(mart)

    farmer_share_monthly = shares = _materialized_property("farmer_share_monthly")
    change_only_monthly = _materialized_property("change_only_monthly")
    food_verdicts = _materialized_property("food_verdicts")
    price_changes_yearly = _materialized_property("price_changes_yearly")
    growth_since_2018 = _materialized_property("growth_since_2018")
    seasonal_baseline = _materialized_property("seasonal_baseline")


class DraftBuild(FullBuild):
    """A build that writes draft marts to a lake, so checks read exactly what will be published."""

    def __init__(
        self,
        tables: Tables,
        lake: str,
        settings: Settings | None = None,
        feed: Feed | None = None,
    ):
        super().__init__(tables, settings, feed)
        self.lake = lake
        self.version = new_version()
        self._store = MartStore(tables.spark, lake)

    def keep(self, name: str, mart: DataFrame) -> DataFrame:
        return self._store.draft(name, mart, self.version)

    def row_counts(self) -> dict[str, int]:
        """Return the row count of each of the six marts, as recorded at write time."""
        return {name: self._store.drafted_rows[name] for name in self.marts()}

    def release(self, names: Iterable[str] = MARTS) -> None:
        """Publish these marts to the lake's readers, whether or not they were validated."""
        self._store.release(self.marts(names), self.version)


def _published_mart_property(name: str) -> property:
    return computed_once(lambda build: build.store.read(name, build.versions))


class PublishedBuild(Build):
    """A build that reads a lake's published marts, all from the same edition."""

    def __init__(self, tables: Tables, lake: str, settings: Settings | None = None):
        super().__init__(tables, settings)
        self.store = MartStore(tables.spark, lake)
        self.versions = self.store.versions()

    farmer_share_monthly = shares = _published_mart_property("farmer_share_monthly")
    food_verdicts = then_now_averages = _published_mart_property("food_verdicts")
    change_only_monthly = _published_mart_property("change_only_monthly")
    price_changes_yearly = _published_mart_property("price_changes_yearly")
    growth_since_2018 = _published_mart_property("growth_since_2018")
    seasonal_baseline = _published_mart_property("seasonal_baseline")

    @property
    def national_shares(self) -> DataFrame:
        return self.shares.where(IS_NATIONAL)

    stored_shares = national_shares

    # Intermediate results shared by several serving datasets

    @computed_once
    def latest_shares(self) -> DataFrame:
        """The latest row per series, which is all that most datasets need from the share mart."""
        return checkpointed(self.shares.where("is_latest"))

    @computed_once
    def median_parts(self) -> DataFrame:
        return checkpointed(split.median_parts(self.food_verdicts))

    @computed_once
    def up_down_summary(self) -> DataFrame:
        return checkpointed(rankings.up_down_summary(self.food_verdicts))
