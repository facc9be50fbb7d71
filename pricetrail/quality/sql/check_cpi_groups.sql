-- Index groups that are unexpected, misplaced, repeated or missing.
WITH expected(commodity) AS (
    VALUES ('0 - ALL GOODS'), ('4 - HOME ENERGY'), ('7 - TRAVEL, FREIGHT'), ('7.2 - Diesel oil')
)
SELECT
    commodity, geolocation,
    CASE
        WHEN commodity NOT IN (SELECT commodity FROM expected) THEN 'unexpected_group'
        WHEN geolocation <> 'TAVELORA' THEN 'wrong_place'
        WHEN row_count <> month_count THEN 'repeated_month'
    END AS problem,
    row_count, month_count
FROM (
    SELECT commodity, geolocation, count(*) AS row_count, count(DISTINCT month) AS month_count
    FROM stage_cpi
    GROUP BY commodity, geolocation
)
WHERE problem IS NOT NULL
UNION ALL
SELECT commodity, 'TAVELORA', 'missing', 0, 0 FROM expected ANTI JOIN stage_cpi USING (commodity)
