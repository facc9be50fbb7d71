-- Each price in the previous and the latest snapshot, for tables that have both.
SELECT
    table_id, place, commodity, month,
    max(price) FILTER (snapshot_rank = 2) AS previous_price,
    max(price) FILTER (snapshot_rank = 1) AS latest_price,
    max(released_at) FILTER (snapshot_rank = 1) AS latest_release
FROM released_prices
WHERE snapshot_rank <= 2
    AND table_id IN (SELECT table_id FROM snapshot_catalog WHERE snapshot_rank = 2)
GROUP BY table_id, place, commodity, month
