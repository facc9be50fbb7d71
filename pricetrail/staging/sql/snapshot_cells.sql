-- Every cell of every sound line.
SELECT
    table_id, released_at, line_no, (nth + 2)::INT AS column_no, kind, snapshot_rank,
    place, commodity, period, cell,
    CASE WHEN regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') THEN cell::DOUBLE END AS value
FROM (
    SELECT
        * EXCLUDE (cells, periods, line_text),
        generate_subscripts(cells, 1) AS nth, unnest(periods) AS period, unnest(cells) AS cell
    FROM catalogued_lines
    WHERE is_sound
)
