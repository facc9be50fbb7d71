"""Impute missing retail prices within each place's series."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricetrail.session import pickle_module_by_value
from pricetrail.settings import RETAIL

pickle_module_by_value(__name__)

_SCHEMA = (
    "staple string, geo_code string, month date, estimate double, places_priced bigint"
)


def fill_price_gaps(chains: DataFrame) -> DataFrame:
    """Impute missing prices from the same staple's prices in other places.

    Log prices are fitted by least squares with place and month fixed effects. A gap is imputed
    only if it lies between the place's first and last observations, and its place and month are
    connected by observations that share a place or month; otherwise the fit is uninformative.

    A staple has at most places x months prices, so each model is solved exactly in a single task.
    """
    series = chains.select("staple", "geo_code", f"{RETAIL}.start", f"{RETAIL}.prices")
    return (
        series.where("start IS NOT NULL")
        .groupBy("staple")
        .applyInArrow(_fill_staple_gaps, _SCHEMA)
    )


def _fill_staple_gaps(series: pa.Table) -> pa.Table:
    months, prices = _build_price_matrix(series)
    observed = 1.0 - np.isnan(prices)
    log_prices = np.log(np.where(observed, prices, 1.0))

    reachable = _build_reachability_matrix(observed)
    place_effects, month_effects = _fit_fixed_effects(observed, log_prices, reachable)
    running_counts = observed.cumsum(axis=1)
    is_interior = (running_counts > 0) & (running_counts < running_counts[:, -1:])
    place_idx, month_idx = np.nonzero(
        (observed == 0) & is_interior & (reachable @ observed > 0)
    )
    return pa.table(
        {
            "staple": series["staple"].take(place_idx),
            "geo_code": series["geo_code"].take(place_idx),
            "month": pa.array(months[month_idx], pa.date32()),
            "estimate": np.exp(place_effects[place_idx] + month_effects[month_idx]),
            "places_priced": observed.sum(axis=0).astype(np.int64)[month_idx],
        }
    )


def _build_price_matrix(series: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed months and a place-by-month price matrix, with NaN for missing prices."""
    starts = series["start"].to_numpy()
    rows = series["prices"].to_numpy()
    offsets = starts - starts.min()
    matrix = np.full((len(rows), max(offsets + [len(row) for row in rows])), np.nan)
    for place_idx, (offset, row) in enumerate(zip(offsets, rows)):
        matrix[place_idx, offset : offset + len(row)] = row
    (observed_cols,) = np.nonzero(~np.isnan(matrix).all(axis=0))
    return (starts.min() + observed_cols).astype("datetime64[M]").astype(
        "datetime64[D]"
    ), matrix[:, observed_cols]


def _build_reachability_matrix(observed: np.ndarray) -> np.ndarray:
    """Return a 0/1 matrix of the place pairs that are transitively connected by shared months."""
    reachable = np.sign(observed @ observed.T + np.identity(len(observed)))
    while not np.array_equal(expanded := np.sign(reachable @ reachable), reachable):
        reachable = expanded
    return reachable


def _fit_fixed_effects(
    observed: np.ndarray, log_prices: np.ndarray, reachable: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit place and month fixed effects by least squares.

    A month's effect is the mean residual after removing place effects, which reduces the normal
    equations to one per place. Effects are identified only up to a constant per connected
    component; adding ``reachable`` selects the solution that sums to zero in each component.
    """
    month_counts = observed.sum(axis=0)
    weights = observed / month_counts
    normal_matrix = np.diag(observed.sum(axis=1)) - weights @ observed.T + reachable
    place_effects = np.linalg.solve(
        normal_matrix, log_prices.sum(axis=1) - weights @ log_prices.sum(axis=0)
    )
    return (
        place_effects,
        (log_prices.sum(axis=0) - place_effects @ observed) / month_counts,
    )
