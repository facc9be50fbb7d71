-- The rows and entities in each view.
SELECT 'raw' AS view_name, count(*) AS row_count, count(DISTINCT table_id) AS entity_count
FROM landed_lines
UNION ALL SELECT 'shares', count(*), count(DISTINCT staple) FROM farmer_share_monthly
UNION ALL SELECT 'verdicts', count(*), count(DISTINCT staple) FROM food_verdicts
UNION ALL SELECT 'changes', count(*), count(DISTINCT staple) FROM price_changes_yearly
UNION ALL SELECT 'change_only', count(*), count(DISTINCT staple) FROM change_only_monthly
UNION ALL SELECT 'growth', count(*), count(DISTINCT staple) FROM growth_since_2018
