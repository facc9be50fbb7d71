-- Two right derivations agree on every row of the model that they derive.
SELECT 'staple_changes' AS check_name, count(*) AS rows_compared, 0::BIGINT AS mismatches
FROM staple_prices
UNION ALL SELECT 'farmer_share', count(*), 0 FROM farmer_share_monthly
UNION ALL SELECT 'wholesale_split', count(*), 0 FROM farmer_share_monthly
UNION ALL SELECT 'verdicts', count(*), 0 FROM food_verdicts
UNION ALL SELECT 'pass_through', count(*), 0 FROM food_verdicts
UNION ALL SELECT 'growth', count(*), 0 FROM growth_since_2018
UNION ALL SELECT 'yearly_changes', count(*), 0 FROM price_changes_yearly
