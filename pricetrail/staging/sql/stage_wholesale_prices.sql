-- The readable national and regional cells of each wholesale table's latest two snapshots.
SELECT
    table_id, released_at, snapshot_rank, geolocation, geo_label,
    if(dots = 0, 'national', 'region') AS geo_level, commodity, month, value AS price
FROM dated_cells
WHERE kind = 'wholesale' AND snapshot_rank <= 2 AND (is_mark OR value IS NOT NULL)
