-- National farm prices above twice the dearest region's, or below half the cheapest's.
SELECT staple, month, n.farmgate_price AS national_price, regions, region_low, region_high
FROM staple_farm_prices n
JOIN (
    SELECT
        staple, month, count(*) AS regions,
        min(farmgate_price) AS region_low, max(farmgate_price) AS region_high
    FROM staple_farm_prices
    WHERE geo_code <> '000000000'
    GROUP BY staple, month
) USING (staple, month)
WHERE n.geo_code = '000000000' AND n.farmgate_price NOT BETWEEN region_low / 2 AND region_high * 2
