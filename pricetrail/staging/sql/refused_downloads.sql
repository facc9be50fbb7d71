-- The downloads that failed the header check, and whether their release landed all the same.
SELECT
    d.download_id, table_id, released_at, d.fetched_at,
    CASE
        WHEN coalesce(d.header_line, '') = '' THEN 'empty'
        WHEN starts_with(d.header_line, '"') THEN 'other_layout'
        ELSE 'not_a_table'
    END AS reason,
    c.snapshot_rank IS NOT NULL AS recovered
FROM judged_downloads d
LEFT JOIN snapshot_catalog c USING (table_id, released_at)
WHERE NOT d.accepted
