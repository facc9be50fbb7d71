-- The newest month and release in the share mart, and the number of foods.
SELECT
    max(month) AS latest_month,
    greatest(max(farmgate_released_at), max(retail_released_at), max(wholesale_released_at))
        AS latest_release,
    (SELECT count(*) FROM growth_since_2018) AS foods
FROM farmer_share_monthly
