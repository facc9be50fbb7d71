"""Profile distributions in a single pass with bounded memory, using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_percentile, array, count, expr, inline

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def profile(df: DataFrame) -> DataFrame:
    """Profile each double column: exact counts and moments, estimated cardinality and quartiles."""

    def build_stats_expr(name: str) -> str:
        column = f"`{name}`"
        value_hash = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count(*) - count({column}) AS null_count,
            min({column}) AS min_value,
            max({column}) AS max_value,
            avg({column}) AS mean,
            stddev_samp({column}) AS stddev,
            hll_sketch_estimate(hll_sketch_agg({value_hash})) AS approx_distinct,
            approx_percentile({column}, array(0.25, 0.5, 0.75), {QUANTILE_ACCURACY}) AS quartiles
        )"""

    stats_exprs = [
        expr(build_stats_expr(name)) for name, dtype in df.dtypes if dtype == "double"
    ]
    stats_df = df.agg(array(*stats_exprs).alias("columns")).select(inline("columns"))
    return stats_df.selectExpr(
        "* EXCEPT (quartiles)",
        "quartiles[0] AS q25",
        "quartiles[1] AS q50",
        "quartiles[2] AS q75",
    )


def price_spread(price_changes: DataFrame) -> DataFrame:
    """Estimate p05, p50 and p95 of year-over-year retail price changes, by month and geo level."""
    percentiles = approx_percentile("change_year", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        price_changes.where("change_year IS NOT NULL AND geo_level IS NOT NULL")
        .groupBy("month", "geo_level")
        .agg(count("*").alias("series"), percentiles.alias("spread"))
        .selectExpr(
            "* EXCEPT (spread)",
            "spread[0] AS p05",
            "spread[1] AS p50",
            "spread[2] AS p95",
        )
    )
