-- The readable national and regional cells of each farmgate table's latest two snapshots.
SELECT
    table_id, released_at, snapshot_rank, geolocation, geo_label,
    if(dots = 0, 'national', 'region') AS geo_level,
    if(quarterly, ltrim(commodity, '.'), commodity) AS commodity,
    month, if(quarterly, 3, 1) AS months_in_period, value AS price
FROM dated_cells
WHERE kind = 'farmgate' AND snapshot_rank <= 2 AND (is_mark OR value IS NOT NULL)
