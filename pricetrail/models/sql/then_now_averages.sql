-- Each staple's national means and price parts over 2018 and over the last twelve months.
WITH spans AS (
    SELECT
        staple,
        CASE
            WHEN year(month) = 2018 THEN 'then'
            WHEN month >= (SELECT now_start FROM last_twelve_months) THEN 'now'
        END AS span,
        count(*) AS periods,
        avg(farmgate_equivalent ORDER BY month) AS farm,
        avg(retail_price ORDER BY month) AS store,
        avg(price_gap ORDER BY month) AS middle,
        sum(retail_price) FILTER (wholesale_price IS NOT NULL) AS split_total,
        sum(trader_cut) AS trader_total,
        sum(store_cut) AS store_total
    FROM national_shares
    GROUP BY staple, span
)
SELECT
    staple,
    DATE '2018-01-01' AS then_start,
    DATE '2018-12-01' AS then_end,
    (SELECT now_start FROM last_twelve_months) AS now_start,
    (SELECT now_end FROM last_twelve_months) AS now_end,
    t.periods AS then_months, n.periods AS now_months,
    t.farm AS farm_then, n.farm AS farm_now,
    t.store AS store_then, n.store AS store_now,
    t.middle AS middle_then, n.middle AS middle_now,
    100 * t.trader_total / t.split_total AS trader_part_then,
    100 * n.trader_total / n.split_total AS trader_part_now,
    100 * t.store_total / t.split_total AS store_part_then,
    100 * n.store_total / n.split_total AS store_part_now,
    n.farm / t.farm - 1 AS farm_change,
    n.store / t.store - 1 AS store_change,
    n.middle / nullif(t.middle, 0) - 1 AS middle_change
FROM spans t
JOIN spans n USING (staple)
WHERE t.span = 'then' AND n.span = 'now'
