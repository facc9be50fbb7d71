-- National store prices above twice, or below half of, the last unambiguous one.
WITH sole AS (
    SELECT commodity, month, price
    FROM retail_prices
    WHERE geo_level = 'national'
    QUALIFY count(*) OVER (PARTITION BY commodity, month) = 1
)
SELECT n.*, p.month AS previous_month, p.price AS previous_price
FROM sole n
ASOF JOIN sole p ON p.commodity = n.commodity AND p.month < n.month
WHERE n.price > 2 * p.price OR n.price < p.price / 2
