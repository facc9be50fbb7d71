-- The latest month or quarter of all foods against a year earlier.
WITH newest AS (
    SELECT * FROM pooled_series QUALIFY month = max(month) OVER (PARTITION BY months_in_period)
)
SELECT
    n.staple, n.change_only, n.month, y.month AS month_year_ago,
    y.farm AS farm_year_ago, n.farm AS farm_now, y.store AS store_year_ago, n.store AS store_now,
    n.farm / y.farm - 1 AS farm_change,
    n.store / y.store - 1 AS store_change,
    n.months_in_period, n.farm_measure, n.farm_name, n.store_name
FROM newest n
JOIN pooled_series y
    ON y.staple = n.staple AND y.change_only = n.change_only AND y.month = n.month - INTERVAL 1 YEAR
