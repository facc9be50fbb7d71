-- The text of each snapshot's file, with characters beyond Latin-1 replaced.
SELECT
    table_id, released_at, fetched_at, count(line_no) AS line_count,
    regexp_replace(
        header_line || e'\r\n' || coalesce(string_agg(line_text || e'\r\n', '' ORDER BY line_no), ''),
        '[^\x00-\xFF]', '?', 'g'
    ) AS content
FROM snapshot_catalog
LEFT JOIN (SELECT DISTINCT * FROM snapshot_lines) USING (table_id, released_at)
GROUP BY table_id, released_at, fetched_at, header_line
