-- Every snapshot with its numbers of lines and columns.
SELECT
    table_id, released_at, kind, snapshot_rank = 1 AS is_latest,
    coalesce(delivered, 0) AS delivered_rows,
    coalesce(kept, 0) AS line_count,
    coalesce(sound, 0) AS sound_lines,
    len(string_split(header_line, ','))::INT AS column_count
FROM snapshot_catalog
LEFT JOIN (
    SELECT table_id, released_at, count(*) AS delivered FROM snapshot_lines GROUP BY ALL
) USING (table_id, released_at)
LEFT JOIN (
    SELECT table_id, released_at, count(*) AS kept, count(*) FILTER (is_sound) AS sound
    FROM catalogued_lines
    GROUP BY ALL
) USING (table_id, released_at)
