-- The rules of the hand-kept tables, each with its rows tested and broken.
WITH farmed AS (SELECT staple FROM commodity_maps WHERE kind = 'farmgate')
SELECT
    'staple_unit' AS rule,
    count(unit) AS rows_checked,
    count(unit) FILTER (unit NOT IN ('kg', 'pc')) AS violations
FROM staples
UNION ALL
SELECT 'staple_commodity_unique', count(commodity), count(commodity) FILTER (
    EXISTS (SELECT 1 FROM staples o WHERE o.commodity = s.commodity AND o.staple <> s.staple)
) FROM staples s
UNION ALL
SELECT 'staple_commodity_priced', count(commodity), count(commodity) FILTER (
    NOT EXISTS (SELECT 1 FROM retail_prices p WHERE p.commodity = s.commodity)
) FROM staples s
UNION ALL
SELECT 'map_staple', count(*), count(*) FILTER (
    if(kind = 'wholesale', staple NOT IN (FROM farmed), staple NOT IN (SELECT staple FROM staples))
) FROM commodity_maps
UNION ALL
SELECT 'map_table', count(table_id), count(table_id) FILTER (
    NOT EXISTS (
        SELECT 1
        FROM source_tables t
        WHERE t.table_id = m.table_id AND t.kind = if(m.kind = 'wholesale', m.kind, 'farmgate')
    )
) FROM commodity_maps m
UNION ALL
SELECT 'label_code', count(geo_code), count(geo_code) FILTER (
    geo_code NOT IN (SELECT geo_code FROM geolocations)
) FROM geo_labels
UNION ALL
SELECT 'exclusion_code', count(geo_code), count(geo_code) FILTER (
    NOT EXISTS (SELECT 1 FROM geo_labels l WHERE l.geo_code = x.geo_code)
) FROM share_exclusions x
UNION ALL
SELECT 'exclusion_staple', count(staple), count(staple) FILTER (staple NOT IN (FROM farmed))
FROM share_exclusions
