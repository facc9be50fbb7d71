"""The suite of data quality checks that runs before a build is published."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from pricetrail.concurrency import run_concurrently
from pricetrail.operators.combine import summary_frame
from pricetrail.plans.build import Build
from pricetrail.quality import lookups, marts, prices, recompute, snapshots, spot_checks
from pricetrail.quality.rules import find_violations
from pricetrail.settings import FARMGATE, WHOLESALE

logger = logging.getLogger(__name__)

# Errors block publishing. Warnings are non-blocking and meant for manual review.
ERROR = "error"
WARN = "warn"


@dataclass(frozen=True)
class Check:
    """A data quality check: its severity and a function that returns a build's violating rows."""

    severity: str
    violating_rows: Callable[[Build], DataFrame]


CHECKS: dict[str, Check] = {}


def register_check(severity: str) -> Callable:
    """Register the decorated function in ``CHECKS`` under its own name."""

    def register(
        check_fn: Callable[[Build], DataFrame],
    ) -> Callable[[Build], DataFrame]:
        CHECKS[check_fn.__name__] = Check(severity, check_fn)
        return check_fn

    return register


@register_check(ERROR)
def check_recompute(build: Build) -> DataFrame:
    return recompute.find_mismatches(build)


@register_check(ERROR)
def check_mart_rules(build: Build) -> DataFrame:
    return find_violations(marts.mart_rules(build))


@register_check(ERROR)
def check_lookup_tables(build: Build) -> DataFrame:
    return find_violations(lookups.lookup_rules(build.lines, build.tables))


@register_check(ERROR)
def snapshot_rejects(build: Build) -> DataFrame:
    return snapshots.find_rejects(build.lines)


@register_check(ERROR)
def check_tables_present(build: Build) -> DataFrame:
    return snapshots.find_table_problems(build.lines, build.tables["source_tables"])


@register_check(ERROR)
def check_places_present(build: Build) -> DataFrame:
    tables = build.tables
    return snapshots.find_missing_places(
        build.lines, tables["source_tables"], tables["geolocations"]
    )


@register_check(ERROR)
def check_labels_mapped(build: Build) -> DataFrame:
    return snapshots.find_label_problems(build.lines, build.places)


@register_check(ERROR)
def check_commodities_staged(build: Build) -> DataFrame:
    return snapshots.find_missing_commodities(
        build.lines, build.tables["commodity_maps"]
    )


@register_check(ERROR)
def check_filled_cells(build: Build) -> DataFrame:
    return snapshots.find_underfilled_tables(build.lines)


@register_check(ERROR)
def check_cpi_groups(build: Build) -> DataFrame:
    return snapshots.find_cpi_problems(build.cpi, build.settings.index)


@register_check(ERROR)
def check_unique_keys(build: Build) -> DataFrame:
    upstream = build.chains(FARMGATE, WHOLESALE)
    return prices.find_duplicate_keys(
        build.retail_lines, upstream, build.tables["share_exclusions"]
    )


@register_check(ERROR)
def check_positive_prices(build: Build) -> DataFrame:
    return prices.find_nonpositive_prices(build.retail_lines)


@register_check(ERROR)
def check_basket_complete(build: Build) -> DataFrame:
    staples = build.tables["staples"]
    return prices.find_basket_gaps(
        build.retail_lines, build.national_store_chains, staples
    )


@register_check(ERROR)
def check_spot_prices(build: Build) -> DataFrame:
    results = spot_checks.evaluate_spot_checks(
        build.lines, build.places, build.tables["spot_checks"]
    )
    return results.where("NOT passed")


@register_check(WARN)
def warn_share_range(build: Build) -> DataFrame:
    return prices.find_out_of_range_shares(build.shares)


@register_check(WARN)
def warn_price_jumps(build: Build) -> DataFrame:
    return prices.find_price_jumps(build.retail_lines)


@register_check(WARN)
def warn_stale_month(build: Build) -> DataFrame:
    settings = build.settings
    staleness = prices.measure_staleness(
        build.lines, settings.as_of, settings.stale_after_months
    )
    return staleness.where("is_stale")


@dataclass(frozen=True)
class Outcome:
    """The result of one check. The violating rows are stored as Parquet under ``path``."""

    name: str
    severity: str
    violations: int
    path: str

    @property
    def status(self) -> str:
        if not self.violations:
            return "pass"
        return "fail" if self.severity == ERROR else "warn"


@dataclass(frozen=True)
class Report:
    """The results of the checks that were run, keyed by check name."""

    outcomes: dict[str, Outcome]

    def violations(self, severity: str) -> int:
        """Return the total number of violations across checks of the given severity."""
        return sum(
            x.violations for x in self.outcomes.values() if x.severity == severity
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return summary_frame(
            spark,
            [
                (x.name, x.severity, x.violations, x.status)
                for x in self.outcomes.values()
            ],
            "check_name string, severity string, violations bigint, status string",
        )


def run_checks(
    build: Build, output_folder: str, names: Iterable[str] = CHECKS
) -> Report:
    """Run the checks concurrently, writing each one's violating rows to ``output_folder/NAME``."""

    def run_check(name: str) -> Outcome:
        return record_violations(
            name,
            CHECKS[name].severity,
            CHECKS[name].violating_rows(build),
            output_folder,
        )

    return Report(
        run_concurrently(
            build.tables.spark, {name: partial(run_check, name) for name in names}
        )
    )


def record_violations(
    name: str, severity: str, violating_rows: DataFrame, output_folder: str
) -> Outcome:
    """Count a check's violating rows and write them to ``output_folder/NAME``."""
    observation = Observation()
    path = f"{output_folder}/{name}"
    violating_rows.observe(observation, count("*").alias("rows")).write.parquet(path)
    result = Outcome(name, severity, observation.get["rows"], path)
    if result.violations:
        logger.warning(
            "%s: %s, %d rows in %s", name, result.status, result.violations, path
        )
    return result
