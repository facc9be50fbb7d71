-- Nationally priced months in which a staple has no national price.
SELECT
    unnest((SELECT list(DISTINCT month) FROM retail_prices WHERE geo_code = '000000000')) AS month,
    staple
FROM staples
EXCEPT
SELECT month, staple FROM staple_prices WHERE geo_code = '000000000'
