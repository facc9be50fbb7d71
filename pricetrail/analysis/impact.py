"""Measure how the marts would change if suspect farm prices were added to the exclusion list."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from pricetrail.analysis import audits
from pricetrail.concurrency import run_concurrently
from pricetrail.models.growth import FOOD_KEY
from pricetrail.models.staples import PRICE_KEY
from pricetrail.operators.combine import union_all
from pricetrail.operators.compare import Comparison
from pricetrail.plans.build import FullBuild
from pricetrail.settings import NATIONAL_CODE
from pricetrail.sources.scratch import checkpointed

# The marts that depend on the exclusion list, and their keys.
_AFFECTED_MARTS = {
    "farmer_share_monthly": PRICE_KEY,
    "food_verdicts": ["staple"],
    "price_changes_yearly": FOOD_KEY,
    "growth_since_2018": FOOD_KEY,
}


def proposed_exclusions(build: FullBuild) -> DataFrame:
    """Return the existing exclusions plus one entry, with a reason, for each audit finding."""
    existing_exclusions = build.tables["share_exclusions"]
    unit_mismatches = audits.unit_mismatch_candidates(
        build.without_exclusions().shares, existing_exclusions
    )
    series_exclusions = unit_mismatches.where("NOT already_excluded").selectExpr(
        "geo_code",
        "staple",
        "format_string('Perhaps in another unit: median share %.2f', median_share) AS reason",
    )
    month_exclusions = audits.unsupported_national_prices(build.farm_prices).selectExpr(
        f"'{NATIONAL_CODE}' AS geo_code",
        "staple",
        "month AS price_month",
        """format_string(
            'The regions, from %.2f to %.2f, do not support %.2f',
            region_low, region_high, national_price
        ) AS reason""",
    )
    return checkpointed(
        union_all([existing_exclusions, series_exclusions, month_exclusions])
    )


def compare_marts(before: FullBuild, after: FullBuild, output_dir: str) -> DataFrame:
    """Count total, removed, added and changed rows for each ``mart`` and ``staple`` that differs.

    Write the differing rows to ``output_dir/MART`` as Parquet, with ``before``/``after`` values.
    """

    def diff_mart(name: str) -> DataFrame:
        comparison = Comparison(
            getattr(before, name), getattr(after, name), _AFFECTED_MARTS[name]
        )
        pairs_df = comparison.narrowed(["staple"]).side_by_side()
        pairs_df = checkpointed(
            pairs_df.withColumnsRenamed({"actual": "before", "expected": "after"})
        )
        pairs_df.where("differs").drop("differs").write.parquet(f"{output_dir}/{name}")
        return pairs_df.groupBy(lit(name).alias("mart"), "staple").agg(
            count("before").alias("rows_before"),
            count("after").alias("rows_after"),
            expr("count_if(after IS NULL) AS removed"),
            expr("count_if(before IS NULL) AS added"),
            expr(
                "count_if(differs AND before IS NOT NULL AND after IS NOT NULL) AS changed"
            ),
        )

    counts_by_mart = run_concurrently(
        before.tables.spark,
        {mart: partial(diff_mart, mart) for mart in _AFFECTED_MARTS},
    )
    return union_all(counts_by_mart.values()).where("removed + added + changed > 0")
