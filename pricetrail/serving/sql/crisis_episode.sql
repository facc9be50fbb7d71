-- National prices from January to June 2023.
SELECT
    staple, month, farmgate_equivalent AS farm, wholesale_price AS wholesale, retail_price AS store,
    farmer_share * 100 AS farmer, greatest(store - farm, 0) AS gap
FROM national_shares
WHERE month BETWEEN '2023-01-01' AND '2023-06-01'
