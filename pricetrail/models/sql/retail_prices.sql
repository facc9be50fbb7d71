-- The latest store prices, with official places and commodity groups.
SELECT
    p.month, g.geo_code, g.geolocation, p.geo_level, t.commodity_group, p.commodity, p.price,
    p.released_at
FROM stage_retail_prices p
LEFT JOIN geolocations g ON lower(g.geolocation) = lower(p.geolocation)
LEFT JOIN source_tables t ON t.table_id = p.table_id
WHERE p.snapshot_rank = 1 AND p.price IS NOT NULL
