-- The prices that the latest release added, revised or removed.
SELECT
    table_id, place, commodity, month,
    CASE
        WHEN previous_price IS NULL THEN 'added'
        WHEN latest_price IS NULL THEN 'removed'
        ELSE 'revised'
    END AS change,
    previous_price, latest_price
FROM last_two_prices
WHERE previous_price IS DISTINCT FROM latest_price
