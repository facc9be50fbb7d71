-- Each distinct line of each snapshot.
SELECT DISTINCT table_id, released_at, line_no, kind, line_text
FROM snapshot_lines
JOIN snapshot_catalog USING (table_id, released_at)
