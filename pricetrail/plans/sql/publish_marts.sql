-- Each mart's size, and whether the checks let the build through.
WITH built(mart, built_rows) AS (
    SELECT 'farmer_share_monthly', count(*) FROM farmer_share_monthly
    UNION ALL SELECT 'change_only_monthly', count(*) FROM change_only_monthly
    UNION ALL SELECT 'food_verdicts', count(*) FROM food_verdicts
    UNION ALL SELECT 'price_changes_yearly', count(*) FROM price_changes_yearly
    UNION ALL SELECT 'growth_since_2018', count(*) FROM growth_since_2018
    UNION ALL SELECT 'seasonal_baseline', count(*) FROM seasonal_baseline
),
gated AS (
    SELECT
        *,
        (SELECT sum(violations)::BIGINT FROM quality_report WHERE severity = 'error')
            AS blocking_violations,
        (SELECT sum(violations)::BIGINT FROM quality_report WHERE severity = 'warn') AS warnings
    FROM built
)
SELECT
    *, blocking_violations = 0 AS published, if(published, built_rows, NULL) AS published_rows
FROM gated
