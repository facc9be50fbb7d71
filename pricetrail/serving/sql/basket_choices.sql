-- The example basket, then every other fully split food.
WITH example AS (SELECT DISTINCT * FROM basket_lines WHERE is_example),
choices AS (
    SELECT * FROM example
    UNION ALL BY NAME
    SELECT
        staple, staple || if(unit = 'pc', ', 1 piece', ', 1 kg') AS item,
        1::DOUBLE AS quantity, false AS is_example
    FROM national_shares
    ANTI JOIN example USING (staple)
    WHERE is_latest AND wholesale_price IS NOT NULL
)
SELECT
    row_number() OVER (ORDER BY NOT is_example, basket_id, line_no, staple) AS position,
    staple, item, quantity, is_example
FROM choices
