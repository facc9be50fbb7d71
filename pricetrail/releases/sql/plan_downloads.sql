-- Each listed release, and whether it has landed.
SELECT
    table_id, released_at,
    min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at,
    count(DISTINCT listed_at) AS polls,
    if(count(snapshot_rank) > 0, 'keep', 'download') AS action
FROM wanted_listings
LEFT JOIN snapshot_catalog USING (table_id, released_at)
GROUP BY table_id, released_at
