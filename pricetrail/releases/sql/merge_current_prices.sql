-- The last applied prices, each dated by the start of its unbroken run of applied snapshots.
WITH offered AS (
    SELECT
        table_id,
        (fetched_at >= '2026-01-01')::INT + (fetched_at >= '2026-02-01')::INT AS batch,
        max(released_at) AS released_at
    FROM snapshot_catalog
    WHERE kind = 'retail'
    GROUP BY table_id, batch
),
applied AS (
    SELECT *, row_number() OVER (PARTITION BY table_id ORDER BY batch DESC) AS age
    FROM (
        SELECT *
        FROM offered
        QUALIFY released_at = max(released_at) OVER (PARTITION BY table_id ORDER BY batch)
    )
),
unbroken AS (
    SELECT *
    FROM released_prices
    JOIN applied USING (table_id, released_at)
    QUALIFY age = row_number() OVER (
        PARTITION BY table_id, place, commodity, month, price ORDER BY age
    )
)
SELECT table_id, place, commodity, month, price, min(released_at) AS changed_at
FROM unbroken
GROUP BY table_id, place, commodity, month, price
