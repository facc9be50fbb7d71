-- Retail tables whose latest release has under nine tenths of the previous one's prices.
SELECT
    table_id,
    count(price) FILTER (snapshot_rank = 1) AS latest_filled,
    count(price) FILTER (snapshot_rank = 2) AS previous_filled
FROM stage_retail_prices
GROUP BY table_id
HAVING 10 * latest_filled < 9 * previous_filled
