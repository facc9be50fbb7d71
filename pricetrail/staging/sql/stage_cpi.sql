-- The monthly values of each price index table's latest snapshot.
SELECT table_id, released_at, place AS geolocation, commodity, month, value AS cpi
FROM dated_cells
WHERE kind = 'cpi' AND snapshot_rank = 1 AND value IS NOT NULL
