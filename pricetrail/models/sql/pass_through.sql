-- Summed store moves over summed farm moves, in yearly real farm price moves of over 15%.
-- Summing in month order gives staples with equal prices exactly equal results.
WITH moves AS (
    SELECT
        a.geo_code, a.staple, a.month,
        a.real_farm / b.real_farm - 1 > 0.15::DOUBLE AS up,
        a.real_farm / b.real_farm - 1 < -0.15::DOUBLE AS down,
        a.real_farm - b.real_farm AS farm,
        a.real_store - b.real_store AS store
    FROM real_prices a
    JOIN real_prices b
        ON b.geo_code = a.geo_code AND b.staple = a.staple AND b.month = a.month - INTERVAL 1 YEAR
)
SELECT
    geo_code, staple,
    count(*) FILTER (up) AS up_months,
    sum(store ORDER BY month) FILTER (up)
        / sum(farm ORDER BY month) FILTER (up) AS up_pass_through,
    count(*) FILTER (down) AS down_months,
    sum(store ORDER BY month) FILTER (down)
        / sum(farm ORDER BY month) FILTER (down) AS down_pass_through
FROM moves
GROUP BY geo_code, staple
