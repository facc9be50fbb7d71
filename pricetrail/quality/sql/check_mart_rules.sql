-- The invariants of the marts, each with its rows tested and broken.
SELECT
    'middle_then_positive' AS rule,
    count(*) AS rows_checked,
    count(*) FILTER (middle_then <= 0) AS violations
FROM food_verdicts
UNION ALL
SELECT 'cpi_change_present', count(*), count(*) - count(cpi_change) FROM food_verdicts
UNION ALL
SELECT 'yearly_staple_unique', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(*) OVER (PARTITION BY staple) AS copies FROM price_changes_yearly)
UNION ALL
SELECT 'growth_staple_unique', count(*), count(*) FILTER (copies > 1)
FROM (SELECT count(*) OVER (PARTITION BY staple) AS copies FROM growth_since_2018)
UNION ALL
SELECT 'cuts_add_up', count(*), count(*) FILTER (abs(trader_cut + store_cut - price_gap) > 1e-9)
FROM farmer_share_monthly
WHERE wholesale_price IS NOT NULL
UNION ALL
SELECT 'band_sane', count(*), count(*) FILTER (
    ratio_low > ratio_median OR ratio_median > ratio_high OR years_used < 5
    OR calendar_month NOT BETWEEN 1 AND 12 OR copies > 1
)
FROM (SELECT *, count(*) OVER (PARTITION BY staple, calendar_month) AS copies FROM seasonal_baseline)
UNION ALL
SELECT 'ratios_average_one', count(*), count(*) FILTER (ratios <> 12 OR abs(mean - 1) > 1e-9)
FROM (SELECT count(ratio) AS ratios, avg(ratio) AS mean FROM seasonal_index GROUP BY staple, year)
