-- The earliest accepted download of each release, ranked from its table's latest release.
SELECT
    table_id, released_at, kind,
    (dense_rank() OVER (PARTITION BY table_id ORDER BY released_at DESC))::INT AS snapshot_rank,
    fetched_at, header_line
FROM judged_downloads
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY table_id, released_at ORDER BY fetched_at, download_id) = 1
