-- The cells, of any rank, whose place and period count for their kind of table.
WITH labelled AS (
    SELECT
        x.*,
        x.kind = 'farmgate'
            AND string_split(replace(c.header_line, '"', ''), ',')[2] = 'Species' AS quarterly,
        ltrim(x.place, '.') AS geolocation,
        length(x.place) - length(geolocation) AS dots,
        x.cell IN ('.', '..') OR (x.cell = '...' AND x.kind <> 'retail') AS is_mark
    FROM snapshot_cells x
    JOIN snapshot_catalog c USING (table_id, released_at)
    WHERE regexp_matches(x.period, '^[0-9]{4} ')
),
period_names AS (
    SELECT 'month' AS style, strftime(make_date(2000, n, 1), '%B') AS name, n FROM range(1, 13) t(n)
    UNION ALL
    SELECT 'short', strftime(make_date(2000, n, 1), '%b'), n FROM range(1, 13) t(n)
    UNION ALL
    SELECT 'quarter', 'Quarter ' || q, 3 * q - 2 FROM range(1, 5) t(q)
)
SELECT
    l.*,
    lower(trim(regexp_replace(l.geolocation, '\s+[0-9]+/$', ''), ' ')) AS geo_label,
    make_date(left(l.period, 4)::INT, p.n, 1) AS month
FROM labelled l
JOIN period_names p
    ON p.name = l.period[6:]
    AND p.style = CASE WHEN quarterly THEN 'quarter' WHEN kind = 'cpi' THEN 'short' ELSE 'month' END
WHERE l.kind IN ('retail', 'cpi') OR l.dots <= 2
