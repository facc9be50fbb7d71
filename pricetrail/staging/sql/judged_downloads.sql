-- Every download, with its table's kind and whether its header is that table's own.
SELECT
    d.*,
    CASE WHEN t.kind IN ('farmgate', 'wholesale', 'cpi') THEN t.kind ELSE 'retail' END AS kind,
    coalesce(
        starts_with(d.header_line, coalesce(t.header_start, '"Geolocation","Commodity",')), false
    ) AS accepted
FROM downloads d
LEFT JOIN source_tables t USING (table_id)
