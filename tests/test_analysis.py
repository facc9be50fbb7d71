"""Check model fits and sketches, which SQL cannot express, against brute force on edge-case data."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from pricetrail.analysis.gaps import fill_price_gaps
from pricetrail.analysis.lag_model import pass_through_lag_model
from pricetrail.analysis.queries import exclusion_impact
from pricetrail.sources.lookups import read_lookup
from tests.support.results import (
    ReferenceResults,
    assert_same_rows,
    rows,
    running,
    table,
)

QUERIES_WITHOUT_REFERENCE = [
    "season_shape_clusters",
    "fill_price_gaps",
    "pass_through_lag_model",
    "profile_shares",
    "price_spread_approx",
]
COEFFICIENTS = ["intercept", "up_now", "down_now", "up_lag", "down_lag"]
MART_KEYS = {
    "farmer_share_monthly": ["staple", "geo_code", "month"],
    "food_verdicts": ["staple"],
    "price_changes_yearly": ["staple", "change_only"],
    "growth_since_2018": ["staple", "change_only"],
}


@pytest.fixture(scope="module")
def found(spark, odd_tables):
    with running(spark, odd_tables, QUERIES_WITHOUT_REFERENCE) as futures:
        yield lambda name: futures[name].result().to_pandas()


@pytest.fixture(scope="module")
def defined(odd_tables):
    reference = ReferenceResults(odd_tables)
    return lambda name: reference[name].to_pandas()


def assert_quantile(values: pd.Series, quantile: float, estimate: float) -> None:
    assert (values < estimate).mean() <= quantile + 0.01
    assert (values <= estimate).mean() >= quantile - 0.01


def test_empty_input_returns_no_fits_and_empty_profile(spark, empty_tables):
    with running(spark, empty_tables, QUERIES_WITHOUT_REFERENCE) as futures:
        profile = futures.pop("profile_shares").result()
        assert profile["approx_distinct"].to_pylist() == [0] * 8
        assert profile["q50"].null_count == 8
        assert [future.result().num_rows for future in futures.values()] == [0] * 4


def test_profile_exact_and_approximate_stats_match_pandas(found, defined):
    shares = defined("farmer_share_monthly")
    profile = found("profile_shares")
    assert set(profile.column_name) == set(shares.select_dtypes("float").columns)
    for row in profile.itertuples():
        values = shares[row.column_name].dropna()
        assert (row.row_count, row.null_count) == (
            len(shares),
            len(shares) - len(values),
        )
        exact_stats = (values.min(), values.max(), values.mean(), values.std())
        assert (row.min_value, row.max_value, row.mean, row.stddev) == approx(
            exact_stats
        )
        assert row.approx_distinct == approx(values.nunique(), rel=0.15)
        for quantile, estimate in {0.25: row.q25, 0.5: row.q50, 0.75: row.q75}.items():
            assert_quantile(values, quantile, estimate)


def test_price_spread_is_accurate_within_one_percentile(found, defined):
    changes = defined("staple_prices").dropna(subset=["change_year", "geo_level"])
    groups = changes.groupby(["month", "geo_level"]).change_year
    spread = found("price_spread_approx")
    assert len(spread) == groups.ngroups > 0
    for row in spread.itertuples():
        values = groups.get_group((row.month, row.geo_level))
        assert row.series == len(values)
        for quantile, estimate in {0.05: row.p05, 0.5: row.p50, 0.95: row.p95}.items():
            assert_quantile(values, quantile, estimate)


def test_seasonal_shapes_are_assigned_to_nearest_centroid(found, defined):
    baseline = defined("seasonal_baseline")
    shapes = baseline.pivot(
        index="staple", columns="calendar_month", values="ratio_median"
    )
    clusters = found("season_shape_clusters").set_index("staple").loc[shapes.index]
    centroids = shapes.groupby(clusters.cluster).mean()
    assert list(centroids.index) == list(range(5))
    for staple, row in clusters.iterrows():
        distances = np.linalg.norm(centroids - shapes.loc[staple], axis=1)
        assert row.distance == approx(distances[int(row.cluster)])
        assert row.distance <= distances.min() + 1e-3


def test_lag_model_matches_least_squares_fit(found, defined):
    expected = {}
    for key, series in defined("real_prices").groupby(["geo_code", "staple"]):
        monthly = (
            series.set_index(pd.DatetimeIndex(series.month)).sort_index().asfreq("MS")
        )
        farm_diff = monthly.real_farm.diff()
        diffs = pd.concat(
            [monthly.real_store.diff(), farm_diff, farm_diff.shift()], axis=1
        ).dropna()
        target, current, lagged = diffs.to_numpy().T
        features = [
            clip(diff, 0)
            for diff in (current, lagged)
            for clip in (np.maximum, np.minimum)
        ]
        design_matrix = np.column_stack([np.ones(len(diffs)), *features])
        if len(diffs) >= 24:
            coefs = np.linalg.pinv(design_matrix) @ target
            expected[key] = [
                len(diffs),
                *coefs,
                np.sqrt(np.mean((target - design_matrix @ coefs) ** 2)),
            ]

    fits = found("pass_through_lag_model").set_index(["geo_code", "staple"])
    assert list(fits.columns) == ["observations", *COEFFICIENTS, "rmse"]
    assert expected and set(fits.index) == set(expected)
    for key, values in expected.items():
        assert list(fits.loc[key]) == approx(values, rel=1e-6, abs=1e-6)


def test_lag_model_recovers_known_coefficients_and_returns_null_if_rank_deficient(
    spark,
):
    diffs = np.random.default_rng(4).normal(size=40)
    rises = diffs.clip(min=0)
    falls = diffs.clip(max=0)
    target = (
        0.5
        + 0.9 * rises
        + 0.2 * falls
        + 0.1 * np.roll(rises, 1)
        + 0.3 * np.roll(falls, 1)
    )
    months = pd.date_range("2020-01-01", periods=len(diffs), freq="MS").date
    prices = [
        ("x", staple, *observation)
        for staple, farm_diff in {"both ways": diffs, "never fell": rises}.items()
        for observation in zip(
            months, farm_diff.cumsum().tolist(), target.cumsum().tolist()
        )
    ]
    schema = "geo_code string, staple string, month date, real_farm double, real_store double"
    full_rank, rank_deficient = rows(
        pass_through_lag_model(table(spark, schema, *prices))
    )
    assert full_rank[2:] == approx((38, 0.5, 0.9, 0.2, 0.1, 0.3, 0), abs=1e-9)
    assert rank_deficient[2:] == (38, *[None] * 6)


def test_gap_estimates_match_dummy_variable_regression(found, defined):
    expected = {}
    for staple, prices in defined("staple_prices").groupby("staple"):
        dummies = pd.concat(
            [pd.get_dummies(prices.geo_code), pd.get_dummies(prices.month)], axis=1
        )
        coefs = np.linalg.lstsq(
            dummies.to_numpy(float), np.log(prices.price), rcond=None
        )[0]
        effects = dict(zip(dummies.columns, coefs))
        month_counts = prices.month.value_counts()
        for geo_code, observed_months in prices.groupby("geo_code").month:
            for month in set(month_counts.index) - set(observed_months):
                if observed_months.min() < month < observed_months.max():
                    estimate = np.exp(effects[geo_code] + effects[month])
                    expected[staple, geo_code, month] = (
                        approx(estimate),
                        month_counts[month],
                    )

    imputed = found("fill_price_gaps").itertuples(index=False)
    assert expected and {row[:3]: row[3:] for row in imputed} == expected


def test_gaps_are_imputed_only_from_connected_locations(spark):
    chains_df = table(
        spark,
        "staple string, geo_code string, retail struct<start: int, prices: array<double>>",
        ("linked", "a", {"start": 0, "prices": [10.0, None, 10.0]}),
        ("linked", "b", {"start": 2, "prices": [20.0, 40.0]}),
        ("linked", "c", {"start": 1, "prices": [3.0, None, 1.0]}),
        ("linked", "unpriced", {"start": 0, "prices": [None, None]}),
        ("apart", "a", {"start": 0, "prices": [10.0, None, 10.0]}),
        ("apart", "b", {"start": 1, "prices": [20.0]}),
        ("unpriced", "a", {"start": 0, "prices": [None]}),
        ("unsold", "a", None),
    )
    imputed = rows(
        fill_price_gaps(chains_df), "staple", "geo_code", "estimate", "places_priced"
    )
    assert imputed == [("linked", "a", approx(60), 1), ("linked", "c", approx(0.5), 2)]


def approx_row(row):
    return {
        name: (
            approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
            if isinstance(value, float)
            else value
        )
        for name, value in row.items()
    }


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables", "empty_tables"])
def test_exclusion_impact_matches_full_rebuild_diff(spark, request, tmp_path, tables):
    folder = request.getfixturevalue(tables)
    impact_df = exclusion_impact(spark, folder, str(tmp_path))
    before = ReferenceResults(folder)
    after = ReferenceResults(folder)
    proposed = read_lookup(spark, str(tmp_path), "share_exclusions").toArrow()
    assert_same_rows(proposed.drop_columns("reason"), before["proposed_exclusions"])
    after.database.register("proposed", proposed)
    after.database.execute("CREATE OR REPLACE TABLE share_exclusions AS FROM proposed")

    counts = defaultdict(lambda: np.zeros(5, int))
    for mart, key_cols in MART_KEYS.items():
        old, new = (
            {
                tuple(row[name] for name in key_cols): row
                for row in reference[mart].to_pylist()
            }
            for reference in (before, after)
        )
        for key in old.keys() | new.keys():
            changed = key in old and key in new and old[key] != approx_row(new[key])
            counts[mart, key[0]] += [
                key in old,
                key in new,
                key not in new,
                key not in old,
                changed,
            ]
    expected = sorted(
        (*group, *x.tolist()) for group, x in counts.items() if x[2:].any()
    )
    assert rows(impact_df) == expected
    diff_dfs = (
        spark.read.parquet(f"{tmp_path}/differences/{mart}") for mart in MART_KEYS
    )
    assert sum(df.count() for df in diff_dfs) == sum(sum(row[4:]) for row in expected)
