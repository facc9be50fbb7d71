-- How many foods come down more slowly than they go up.
SELECT
    count(*) AS foods,
    count(*) FILTER (down < up) AS slower_down,
    slower_down > foods / 2 AS most_slower,
    median(up) AS median_up,
    median(down) AS median_down,
    round_even(median_down, 0)::BIGINT AS drop_save
FROM up_and_down
