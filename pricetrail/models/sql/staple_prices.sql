-- Staples' unambiguous store prices against a month ago, a year ago and the nation.
WITH sole AS (
    SELECT
        p.month, p.geo_code, p.geolocation, p.geo_level, g.region_code, s.staple, s.category,
        s.unit, p.price, p.released_at
    FROM retail_prices p
    JOIN staples s USING (commodity)
    JOIN geolocations g USING (geo_code)
    WHERE p.price > 0
    QUALIFY count(*) OVER (PARTITION BY p.month, p.geo_code, s.staple) = 1
)
SELECT
    p.*,
    m.price AS price_month_ago, y.price AS price_year_ago, n.price AS national_price,
    p.price / m.price - 1 AS change_month,
    p.price / y.price - 1 AS change_year,
    p.price / n.price - 1 AS vs_national
FROM sole p
LEFT JOIN sole m
    ON m.staple = p.staple AND m.geo_code = p.geo_code AND m.month = p.month - INTERVAL 1 MONTH
LEFT JOIN sole y
    ON y.staple = p.staple AND y.geo_code = p.geo_code AND y.month = p.month - INTERVAL 1 YEAR
LEFT JOIN sole n ON n.staple = p.staple AND n.geo_code = '000000000' AND n.month = p.month
