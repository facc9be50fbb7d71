-- Places and months with several prices for one product.
SELECT 'retail' AS kind, month, geo_code, commodity AS product, count(*) AS row_count
FROM retail_prices
WHERE geo_code IS NOT NULL
GROUP BY month, geo_code, commodity
HAVING count(*) > 1
UNION
SELECT 'farmgate', month, geo_code, staple, matches
FROM matched_farm_prices
WHERE matches > 1 AND NOT excluded
UNION
SELECT 'wholesale', month, geo_code, staple, matches FROM matched_wholesale_prices WHERE matches > 1
