-- Every latest farm price above zero that belongs to a staple and a place, and how many compete.
SELECT
    p.month, l.geo_code, m.staple, p.months_in_period,
    p.commodity AS farmgate_commodity,
    p.price AS farmgate_price,
    p.price / m.retail_yield AS farmgate_equivalent,
    p.released_at AS farmgate_released_at,
    count(*) OVER (PARTITION BY p.month, l.geo_code, m.staple) AS matches,
    EXISTS (
        SELECT 1
        FROM share_exclusions x
        WHERE x.geo_code = l.geo_code AND x.staple = m.staple
            AND coalesce(x.price_month, p.month) = p.month
    ) AS excluded
FROM stage_farmgate_prices p
JOIN geo_labels l USING (geo_label)
JOIN commodity_maps m USING (table_id, commodity)
WHERE p.snapshot_rank = 1 AND p.price > 0 AND l.geo_code IS NOT NULL
    AND m.kind = 'farmgate' AND isfinite(m.retail_yield) AND m.retail_yield > 0
