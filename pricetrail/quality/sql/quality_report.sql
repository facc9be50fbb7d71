-- Every check's number of violations.
WITH counts(check_name, violations) AS (
    SELECT 'snapshot_rejects', count(*) FROM snapshot_rejects
    UNION ALL SELECT 'check_tables_present', count(*) FROM check_tables_present
    UNION ALL SELECT 'check_places_present', count(*) FROM check_places_present
    UNION ALL SELECT 'check_labels_mapped', count(*) FROM check_labels_mapped
    UNION ALL SELECT 'check_commodities_staged', count(*) FROM check_commodities_staged
    UNION ALL SELECT 'check_unique_keys', count(*) FROM check_unique_keys
    UNION ALL SELECT 'check_positive_prices', count(*) FROM check_positive_prices
    UNION ALL SELECT 'check_basket_complete', count(*) FROM check_basket_complete
    UNION ALL SELECT 'check_filled_cells', count(*) FROM check_filled_cells
    UNION ALL SELECT 'check_cpi_groups', count(*) FROM check_cpi_groups
    UNION ALL SELECT 'check_lookup_tables', sum(violations)::BIGINT FROM check_lookup_tables
    UNION ALL SELECT 'check_mart_rules', sum(violations)::BIGINT FROM check_mart_rules
    UNION ALL SELECT 'check_recompute', sum(mismatches)::BIGINT FROM check_recompute
    UNION ALL SELECT 'check_spot_prices', count(*) FROM check_spot_prices WHERE NOT passed
    UNION ALL SELECT 'warn_share_range', count(*) FROM warn_share_range
    UNION ALL SELECT 'warn_price_jumps', count(*) FROM warn_price_jumps
    UNION ALL SELECT 'warn_stale_month', count(*) FROM warn_stale_month WHERE is_stale
)
SELECT
    check_name,
    if(starts_with(check_name, 'warn_'), 'warn', 'error') AS severity,
    violations,
    CASE WHEN violations = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM counts
