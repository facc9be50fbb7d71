-- How far the newest priced month lies behind the report day.
SELECT
    DATE '2026-05-15' AS as_of,
    max(month) AS latest_month,
    date_diff('month', latest_month, as_of)::INT AS months_behind,
    coalesce(months_behind > 3, false) AS is_stale
FROM retail_prices
