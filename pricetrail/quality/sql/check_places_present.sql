-- The official places that a listed retail table's latest snapshot lacks.
WITH expected AS (
    SELECT table_id, unnest((SELECT list(geo_code) FROM geolocations)) AS geo_code
    FROM source_tables
    WHERE kind = 'retail'
)
SELECT e.table_id, g.geo_code, g.geolocation
FROM expected e
JOIN geolocations g USING (geo_code)
ANTI JOIN (SELECT * FROM stage_retail_prices WHERE snapshot_rank = 1) p
    ON p.table_id = e.table_id AND lower(p.geolocation) = lower(g.geolocation)
