-- Each staple's lowest farm price in the crisis, and its first month there.
SELECT
    staple,
    month AS low_month,
    round_even(farm, 0)::BIGINT AS low_farm,
    round_even(store, 0)::BIGINT AS low_store,
    round_even(farmer, 0)::BIGINT AS low_farmer,
    low_store - low_farm AS low_gap,
    first_month,
    round_even(opening, 0)::BIGINT AS first_farmer
FROM crisis_episode
JOIN (
    SELECT staple, min(month) AS first_month, arg_min(farmer, month) AS opening
    FROM crisis_episode
    GROUP BY staple
) USING (staple)
QUALIFY row_number() OVER (PARTITION BY staple ORDER BY farm, month) = 1
