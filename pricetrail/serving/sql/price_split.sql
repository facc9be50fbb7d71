-- Each series' latest price split per 100.
SELECT
    geo_code, staple, month,
    farmer_share * 100 AS farmer,
    greatest(100 - farmer, 0) AS rest,
    CASE WHEN wholesale_price IS NOT NULL
        THEN least(greatest(trader_cut / retail_price * 100, 0), rest)
    END AS traders,
    rest - traders AS stores,
    row_number() OVER (PARTITION BY geo_code ORDER BY farmer_share, staple) AS position
FROM farmer_share_monthly
WHERE is_latest
