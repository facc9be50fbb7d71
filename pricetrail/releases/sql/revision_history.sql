-- Each longest run of consecutive snapshots that give an identity the same price.
WITH marked AS (
    SELECT
        *,
        snapshot_rank - row_number() OVER (
            PARTITION BY table_id, place, commodity, month, price ORDER BY snapshot_rank
        ) AS run
    FROM released_prices
),
runs AS (
    SELECT
        table_id, place, commodity, month, price,
        min(released_at) AS valid_from, min(snapshot_rank) - 1 AS snapshot_rank
    FROM marked
    GROUP BY table_id, place, commodity, month, price, run
)
SELECT
    table_id, place, commodity, month,
    (row_number() OVER (PARTITION BY table_id, place, commodity, month ORDER BY valid_from))::INT
        AS version,
    price, valid_from, released_at AS valid_to
FROM runs
LEFT JOIN snapshot_catalog USING (table_id, snapshot_rank)
