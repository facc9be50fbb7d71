-- The unambiguous prices of every retail snapshot.
SELECT
    table_id, lower(geolocation) AS place, commodity, month, released_at, snapshot_rank,
    max(value) AS price
FROM dated_cells
WHERE kind = 'retail' AND value IS NOT NULL
GROUP BY table_id, lower(geolocation), commodity, month, released_at, snapshot_rank
HAVING count(*) = 1
