"""Model asymmetric farm-to-retail price pass-through, in the same month and at a one-month lag."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, count, expr

from pricetrail.operators.offsets import month_ordered_window
from pricetrail.session import pickle_module_by_value

pickle_module_by_value(__name__)

MIN_OBSERVATIONS = 24

_FIT_FIELDS = ("intercept", "up_now", "down_now", "up_lag", "down_lag", "rmse")

# Singular values this small relative to the largest are rounding noise and count as zero.
_RANK_TOLERANCE = 1e-10


def pass_through_lag_model(
    real_prices: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Fit an OLS regression of monthly retail price changes on farm changes, per place and staple.

    The regressors are an intercept and the farm price increases and decreases in the current and
    previous month. The fit is null if they are collinear, e.g. when the farm price never fell.
    """
    window = month_ordered_window("staple", "geo_code")
    observations = real_prices.selectExpr(
        "*",
        f"lag(real_store) {window} AS store_before",
        f"lag(real_farm) {window} AS farm_before",
        f"lag(real_farm, 2) {window} AS farm_earlier",
        f"lag(month, 2) {window} = add_months(month, -2) AS is_unbroken",
    ).where("is_unbroken")
    deltas = "array(real_store - store_before, real_farm - farm_before, farm_before - farm_earlier)"

    # A series has at most one observation per month, so it fits in a single array.
    series_df = observations.groupBy("geo_code", "staple").agg(
        count("*").alias("observations"),
        expr(f"flatten(collect_list({deltas})) AS moves"),
    )
    fit = arrow_udf(_fit_batch, "array<double>")("moves")
    return (
        series_df.where(col("observations") >= min_observations)
        .withColumn("fit", fit)
        .withColumns(
            {name: col("fit")[index] for index, name in enumerate(_FIT_FIELDS)}
        )
        .drop("moves", "fit")
    )


def _fit_batch(series: pa.Array) -> pa.Array:
    """Return coefficients and RMSE for each series of (retail, farm, lagged farm) price changes.

    All series are solved in one batch. Shorter ones are zero-padded, which does not affect the fit.
    """
    counts = series.value_lengths().to_numpy() // 3
    is_observed = np.arange(max(counts.max(), len(_FIT_FIELDS))) < counts[:, None]
    deltas = np.zeros((*is_observed.shape, 3))
    deltas[is_observed] = series.flatten().to_numpy().reshape(-1, 3)
    deltas[~np.isfinite(deltas).all(axis=(1, 2))] = 0
    target, current, lagged = np.moveaxis(deltas, 2, 0)
    regressors = [
        current.clip(min=0),
        current.clip(max=0),
        lagged.clip(min=0),
        lagged.clip(max=0),
    ]
    design_matrix = np.stack([is_observed, *regressors], axis=2)

    u, singular_values, vh = np.linalg.svd(design_matrix, full_matrices=False)
    is_rank_deficient = (
        singular_values[:, -1] <= _RANK_TOLERANCE * singular_values[:, 0]
    )
    singular_values[is_rank_deficient] = np.inf
    coefficients = np.vecmat(np.vecmat(target, u) / singular_values, vh)
    rmse = np.sqrt(
        ((target - np.matvec(design_matrix, coefficients)) ** 2).sum(axis=1) / counts
    )
    fits = np.column_stack([coefficients, rmse]).ravel()
    offsets = pa.array(np.arange(len(counts) + 1) * len(_FIT_FIELDS), pa.int32())
    return pa.ListArray.from_arrays(offsets, fits, mask=pa.array(is_rank_deficient))
