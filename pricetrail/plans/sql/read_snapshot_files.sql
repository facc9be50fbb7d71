-- Every series in the landed files, with the number, sum and extent of its values.
WITH cells AS (
    SELECT
        table_id, released_at, place, commodity,
        generate_subscripts(cells, 1) AS nth, unnest(periods) AS period, unnest(cells) AS cell
    FROM landed_lines
),
numbers AS (
    SELECT
        table_id, released_at, place, commodity, count(*) AS found, sum(cell::DOUBLE) AS value_sum,
        arg_min(period, nth) AS first_period, arg_max(period, nth) AS last_period
    FROM cells
    WHERE regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')
    GROUP BY ALL
),
series AS (
    SELECT
        table_id, released_at, place, commodity,
        count(*) AS line_count, sum(len(periods))::BIGINT AS cell_count
    FROM landed_lines
    GROUP BY ALL
)
SELECT series.*, coalesce(found, 0) AS value_count, value_sum, first_period, last_period
FROM series
LEFT JOIN numbers USING (table_id, released_at, place, commodity)
