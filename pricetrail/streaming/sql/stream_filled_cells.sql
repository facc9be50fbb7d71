-- Each retail snapshot's number of prices against that of the release before.
SELECT
    table_id, released_at, filled,
    lag(filled) OVER (PARTITION BY table_id ORDER BY released_at) AS previous_filled,
    coalesce(10 * filled < 9 * previous_filled, false) AS dropped
FROM (
    SELECT table_id, released_at, count(value) AS filled
    FROM snapshot_catalog c
    LEFT JOIN dated_cells USING (table_id, released_at)
    WHERE c.kind = 'retail'
    GROUP BY table_id, released_at
)
