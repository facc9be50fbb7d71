-- The cells behind each row of the share mart.
WITH latest AS (SELECT * FROM dated_cells WHERE snapshot_rank = 1 AND value > 0),
matched AS (
    SELECT s.staple, g.geo_code, c.*
    FROM latest c
    JOIN staples s USING (commodity)
    JOIN geolocations g ON lower(g.geolocation) = lower(c.geolocation)
    WHERE c.kind = 'retail'
    UNION ALL
    SELECT m.staple, l.geo_code, c.*
    FROM latest c
    JOIN geo_labels l USING (geo_label)
    JOIN commodity_maps m
        ON m.kind = c.kind AND m.table_id = c.table_id
        AND m.commodity = if(c.quarterly, ltrim(c.commodity, '.'), c.commodity)
    WHERE c.kind IN ('farmgate', 'wholesale')
)
SELECT
    s.month, s.geo_code, s.staple, c.kind, c.month AS cell_month, c.table_id, c.released_at,
    c.line_no, c.column_no, c.place, c.commodity, c.period, c.cell, c.value
FROM farmer_share_monthly s
JOIN matched c
    ON c.staple = s.staple AND c.geo_code = s.geo_code
    AND c.month >= s.month AND c.month < s.month + to_months(s.months_in_period)
WHERE c.kind <> 'wholesale' OR s.wholesale_price IS NOT NULL
