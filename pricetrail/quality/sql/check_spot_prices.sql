-- Each look-up beside the nearest modelled value of its cell.
WITH candidates AS (
    SELECT c.check_id, p.price AS value
    FROM spot_checks c
    JOIN retail_prices p USING (commodity, geo_code)
    WHERE c.kind = 'retail' AND p.month = c.price_month
    UNION ALL
    SELECT c.check_id, p.price
    FROM spot_checks c
    JOIN geo_labels USING (geo_code)
    JOIN stage_farmgate_prices p USING (commodity, table_id, geo_label)
    WHERE c.kind = 'farmgate' AND p.month = c.price_month AND p.snapshot_rank = 1
    UNION ALL
    SELECT c.check_id, p.price
    FROM spot_checks c
    JOIN stage_wholesale_prices p USING (commodity)
    WHERE c.kind = 'wholesale' AND p.month = c.price_month AND p.snapshot_rank = 1
        AND p.geo_level = 'national'
    UNION ALL
    SELECT c.check_id, p.cpi
    FROM spot_checks c
    JOIN stage_cpi p USING (commodity)
    WHERE c.kind = 'cpi' AND p.month = c.price_month
)
SELECT
    check_id, kind, price AS expected_price,
    CASE WHEN isfinite(price) THEN value END AS found_price,
    coalesce(abs(found_price - price) <= if(kind IN ('retail', 'farmgate'), 5e-3, 1e-9), false)
        AS passed
FROM spot_checks
LEFT JOIN candidates USING (check_id)
QUALIFY row_number() OVER (PARTITION BY check_id ORDER BY abs(value - price) NULLS LAST, value) = 1
