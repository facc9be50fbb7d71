-- Listed tables without latest rows, and retail tables that are not listed or have no group.
SELECT table_id, 'missing' AS problem
FROM source_tables
WHERE table_id NOT IN (
    SELECT table_id FROM stage_retail_prices WHERE snapshot_rank = 1
    UNION SELECT table_id FROM stage_farmgate_prices WHERE snapshot_rank = 1
    UNION SELECT table_id FROM stage_wholesale_prices WHERE snapshot_rank = 1
    UNION SELECT table_id FROM stage_cpi
)
UNION ALL
SELECT DISTINCT table_id, 'unlisted' FROM stage_retail_prices ANTI JOIN source_tables USING (table_id)
UNION ALL
SELECT DISTINCT table_id, 'no_group'
FROM stage_retail_prices
JOIN source_tables USING (table_id)
WHERE commodity_group IS NULL AND snapshot_rank = 1 AND price IS NOT NULL
