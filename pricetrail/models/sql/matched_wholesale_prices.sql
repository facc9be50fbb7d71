-- Every latest wholesale price above zero that belongs to a staple and a place, and how many compete.
SELECT
    p.month, l.geo_code, m.staple,
    p.price AS wholesale_price,
    p.released_at AS wholesale_released_at,
    count(*) OVER (PARTITION BY p.month, l.geo_code, m.staple) AS matches
FROM stage_wholesale_prices p
JOIN geo_labels l USING (geo_label)
JOIN commodity_maps m USING (table_id, commodity)
WHERE p.snapshot_rank = 1 AND p.price > 0 AND l.geo_code IS NOT NULL AND m.kind = 'wholesale'
