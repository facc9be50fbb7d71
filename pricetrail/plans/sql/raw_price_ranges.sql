-- Each landed period's number of values, their range, and the line with the highest.
SELECT
    table_id, released_at, period, count(*) AS value_count,
    min(cell::DOUBLE) AS min_value, max(cell::DOUBLE) AS max_value,
    first(place ORDER BY cell::DOUBLE DESC, place, commodity) AS top_place,
    first(commodity ORDER BY cell::DOUBLE DESC, place, commodity) AS top_commodity
FROM (
    SELECT * EXCLUDE (periods, cells), unnest(periods) AS period, unnest(cells) AS cell
    FROM landed_lines
)
WHERE regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')
GROUP BY table_id, released_at, period
