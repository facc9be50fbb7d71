-- The store's move per 10 of farm move, for staples with six moves each way.
SELECT
    staple, up_pass_through * 10 AS up, down_pass_through * 10 AS down, up_months, down_months,
    row_number() OVER (ORDER BY down, staple) AS position
FROM food_verdicts
WHERE up_months >= 6 AND down_months >= 6
