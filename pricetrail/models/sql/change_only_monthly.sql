-- National farm and store prices of foods whose two products differ.
WITH farm AS (
    SELECT p.month, m.staple, p.price, m.farm_measure, m.farm_name, m.store_name
    FROM stage_farmgate_prices p
    JOIN commodity_maps m USING (table_id, commodity)
    WHERE m.kind = 'change_only' AND p.snapshot_rank = 1 AND p.geo_level = 'national' AND p.price > 0
    QUALIFY count(*) OVER (PARTITION BY m.staple, p.month) = 1
)
SELECT month, staple, f.price AS farm, s.price AS store, farm_measure, farm_name, store_name
FROM farm f
JOIN staple_prices s USING (month, staple)
WHERE s.geo_code = '000000000'
