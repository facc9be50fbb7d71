-- Unambiguous farm prices, excluded or not, with the store and wholesale prices of their period.
WITH farm AS (
    SELECT * EXCLUDE (matches), month + to_months(months_in_period) AS period_end
    FROM matched_farm_prices
    WHERE matches = 1
),
store AS (
    SELECT
        f.month, f.geo_code, f.staple,
        sum(p.price ORDER BY p.month) / count(*) AS retail_price,
        max(p.released_at) AS retail_released_at
    FROM farm f
    JOIN staple_prices p
        ON p.geo_code = f.geo_code AND p.staple = f.staple
        AND p.month >= f.month AND p.month < f.period_end
    GROUP BY f.month, f.geo_code, f.staple, f.months_in_period
    HAVING count(*) = f.months_in_period
),
wholesale AS (
    SELECT
        f.month, f.geo_code, f.staple,
        sum(p.wholesale_price ORDER BY p.month) / count(*) AS wholesale_price,
        max(p.wholesale_released_at) AS wholesale_released_at
    FROM farm f
    JOIN staple_wholesale_prices p
        ON p.geo_code = f.geo_code AND p.staple = f.staple
        AND p.month >= f.month AND p.month < f.period_end
    GROUP BY f.month, f.geo_code, f.staple, f.months_in_period
    HAVING count(*) = f.months_in_period
)
SELECT * EXCLUDE (period_end), farmgate_equivalent / retail_price AS farmer_share
FROM farm
JOIN store USING (month, geo_code, staple)
LEFT JOIN wholesale USING (month, geo_code, staple)
