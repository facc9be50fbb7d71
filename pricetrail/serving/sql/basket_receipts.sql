-- Every basket line in whole amounts by the largest remainder rule, and each basket's total.
WITH parts AS (
    SELECT
        basket_id, line_no, item, month, months_in_period,
        round_even(round(quantity * retail_price, 6), 0)::BIGINT AS pay,
        unnest([1, 2, 3]) AS nth,
        (quantity * unnest([farmgate_equivalent, trader_cut, store_cut]))::DECIMAL(24, 6) AS part
    FROM (SELECT DISTINCT * FROM basket_lines)
    JOIN national_shares USING (staple)
    WHERE is_latest AND wholesale_price IS NOT NULL AND isfinite(quantity) AND quantity > 0
),
wholes AS (
    SELECT
        *,
        pay - sum(floor(part)) OVER line AS shortfall,
        row_number() OVER (line ORDER BY part - floor(part) DESC, nth) AS turn,
        (floor(part) + (turn <= shortfall)::INT)::BIGINT AS whole
    FROM parts
    WINDOW line AS (PARTITION BY basket_id, line_no)
),
priced AS (
    SELECT
        basket_id, false AS is_total, line_no, item, month, months_in_period, pay,
        max(whole) FILTER (nth = 1) AS farmer,
        max(whole) FILTER (nth = 2) AS traders,
        max(whole) FILTER (nth = 3) AS stores
    FROM wholes
    GROUP BY ALL
)
SELECT * FROM priced
UNION ALL
SELECT
    basket_id, true, 0, 'Total', NULL, NULL,
    sum(pay)::BIGINT, sum(farmer)::BIGINT, sum(traders)::BIGINT, sum(stores)::BIGINT
FROM priced
GROUP BY basket_id
