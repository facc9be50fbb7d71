-- Unsound lines and unreadable cells of the snapshots that are staged.
SELECT table_id, released_at, line_no, 0 AS column_no, 'bad_line' AS problem, line_text AS raw_text
FROM catalogued_lines
WHERE snapshot_rank <= if(kind = 'cpi', 1, 2) AND NOT is_sound
UNION ALL
SELECT table_id, released_at, line_no, column_no, 'bad_cell', cell
FROM dated_cells
WHERE snapshot_rank <= if(kind = 'cpi', 1, 2) AND value IS NULL AND NOT is_mark
