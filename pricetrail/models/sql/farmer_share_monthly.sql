-- Each store price split among farmer, traders and stores.
SELECT
    month, geo_code, geolocation, geo_level, staple, category, unit, months_in_period,
    farmgate_commodity, farmgate_price, farmgate_equivalent, retail_price, farmer_share,
    retail_price - farmgate_equivalent AS price_gap,
    wholesale_price,
    wholesale_price - farmgate_equivalent AS trader_cut,
    retail_price - wholesale_price AS store_cut,
    farmgate_released_at, retail_released_at, wholesale_released_at,
    month = max(month) OVER (PARTITION BY geo_code, staple) AS is_latest
FROM covered_farm_prices
JOIN geolocations USING (geo_code)
JOIN staples USING (staple)
WHERE NOT excluded
