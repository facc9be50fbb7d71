-- Place labels that are unknown or oddly indented, with their number of staged rows.
WITH offending AS (
    SELECT table_id, geolocation, 'unknown_place' AS problem
    FROM stage_retail_prices
    WHERE snapshot_rank = 1 AND price IS NOT NULL
        AND lower(geolocation) NOT IN (SELECT lower(geolocation) FROM geolocations)
    UNION ALL
    SELECT table_id, geolocation, 'bad_indent' FROM stage_retail_prices WHERE geo_level IS NULL
    UNION ALL
    SELECT table_id, geolocation, 'unmapped_label'
    FROM (SELECT * FROM stage_farmgate_prices UNION ALL BY NAME SELECT * FROM stage_wholesale_prices)
    ANTI JOIN geo_labels USING (geo_label)
    WHERE snapshot_rank = 1
)
SELECT *, count(*) AS staged_rows FROM offending GROUP BY ALL
