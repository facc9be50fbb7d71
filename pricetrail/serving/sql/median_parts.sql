-- The median food's parts then and now.
WITH medians AS (
    SELECT
        median(trader_part_then) AS trader_part_then, median(trader_part_now) AS trader_part_now,
        median(store_part_then) AS store_part_then, median(store_part_now) AS store_part_now
    FROM food_verdicts
)
SELECT
    *,
    round_even(trader_part_then, 0)::BIGINT AS traders_then,
    round_even(trader_part_now, 0)::BIGINT AS traders_now,
    ['down', 'same', 'up'][2 + sign(traders_now - traders_then)] AS direction
FROM medians
