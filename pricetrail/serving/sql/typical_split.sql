-- Each place's mean split, and whole numbers by the largest remainder rule.
WITH means AS (
    SELECT
        geo_code, count(*) AS foods,
        avg(farmer) AS farmer, avg(traders) AS traders, avg(stores) AS stores
    FROM price_split
    WHERE traders IS NOT NULL
    GROUP BY geo_code
),
parts AS (
    SELECT *, unnest([1, 2, 3]) AS nth, unnest([farmer, traders, stores]) AS part FROM means
),
wholes AS (
    SELECT
        *,
        round_even(farmer + traders + stores, 0) - sum(floor(part)) OVER place AS shortfall,
        row_number() OVER (place ORDER BY round(part - floor(part), 9) DESC, nth) AS turn,
        (floor(part) + (turn <= shortfall)::INT)::BIGINT AS whole
    FROM parts
    WINDOW place AS (PARTITION BY geo_code)
)
SELECT
    geo_code, foods, farmer, traders, stores,
    max(whole) FILTER (nth = 1) AS farmer_whole,
    max(whole) FILTER (nth = 2) AS traders_whole,
    max(whole) FILTER (nth = 3) AS stores_whole
FROM wholes
GROUP BY ALL
