-- Farmgate and wholesale maps whose commodity is not in their table's latest snapshot.
SELECT staple, kind, table_id, commodity
FROM commodity_maps
ANTI JOIN (
    SELECT 'farmgate' AS kind, table_id, commodity FROM stage_farmgate_prices WHERE snapshot_rank = 1
    UNION
    SELECT 'wholesale', table_id, commodity FROM stage_wholesale_prices WHERE snapshot_rank = 1
) USING (kind, table_id, commodity)
WHERE kind IN ('farmgate', 'wholesale')
