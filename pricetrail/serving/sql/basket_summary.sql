-- What each basket spends after the farm, and its commonest period.
WITH usual AS (
    SELECT
        basket_id, month AS usual_month, months_in_period AS usual_months_in_period,
        count(*) AS usual_lines,
        (sum(count(*)) OVER (PARTITION BY basket_id))::BIGINT AS line_count
    FROM basket_receipts
    WHERE NOT is_total
    GROUP BY basket_id, month, months_in_period
    QUALIFY row_number() OVER (
        PARTITION BY basket_id ORDER BY count(*) DESC, month DESC, months_in_period
    ) = 1
)
SELECT
    basket_id, line_count, pay,
    traders + stores AS after_farm,
    after_farm * 52 / 12 AS after_farm_monthly,
    usual_month, usual_months_in_period,
    line_count - usual_lines AS other_lines
FROM basket_receipts
JOIN usual USING (basket_id)
WHERE is_total
