-- The distinct listed releases, by folder and day.
SELECT
    folder, released_at::DATE AS release_day, count(*) AS releases,
    min(released_at) AS first_released_at, max(released_at) AS last_released_at
FROM (SELECT DISTINCT folder, table_id, released_at FROM wanted_listings)
GROUP BY folder, release_day
