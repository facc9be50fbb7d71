-- Each sighting of a wanted table with a readable release time.
WITH sightings AS (
    SELECT
        folder, regexp_replace(entry_id, '\.px$', '') AS table_id,
        try_strptime(updated, '%Y-%m-%dT%H:%M:%S') AS released_at, listed_at
    FROM listings
    WHERE entry_type = 't' AND entry_id IS NOT NULL
        AND strftime(released_at, '%Y-%m-%dT%H:%M:%S') = updated
)
SELECT *
FROM sightings s
WHERE folder = 'retail'
    OR EXISTS (SELECT 1 FROM source_tables t WHERE t.table_id = s.table_id AND t.kind = s.folder)
