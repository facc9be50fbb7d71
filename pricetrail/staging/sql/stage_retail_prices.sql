-- The readable monthly cells of each retail table's latest two snapshots.
SELECT
    table_id, released_at, snapshot_rank, geolocation,
    CASE dots WHEN 0 THEN 'national' WHEN 2 THEN 'region' WHEN 4 THEN 'province' END AS geo_level,
    commodity, month, value AS price
FROM dated_cells
WHERE kind = 'retail' AND snapshot_rank <= 2 AND (is_mark OR value IS NOT NULL)
