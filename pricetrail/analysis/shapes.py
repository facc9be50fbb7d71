"""Cluster staples with similar seasonal price patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, size, sort_array, struct

from pricetrail.functions.periods import MONTHS_IN_YEAR
from pricetrail.operators.clustering import k_means

GROUPS = 5


def season_shapes(baseline: DataFrame) -> DataFrame:
    """Return each staple's median ratios in calendar order, dropping staples that lack a month."""
    monthly_ratios = sort_array(collect_list(struct("calendar_month", "ratio_median")))
    shapes = baseline.groupBy("staple").agg(
        monthly_ratios["ratio_median"].alias("shape")
    )
    return shapes.where(size("shape") == MONTHS_IN_YEAR)


def season_shape_clusters(baseline: DataFrame, num_clusters: int = GROUPS) -> DataFrame:
    """Return each staple's cluster, the cluster size, and the staple's distance to the centroid."""
    return k_means(season_shapes(baseline), "shape", num_clusters).drop("shape")
