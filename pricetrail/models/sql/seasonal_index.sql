-- National store prices as ratios to their own year's mean, for full past years.
WITH national AS (
    SELECT staple, year(month)::INT AS year, month(month)::INT AS calendar_month, price
    FROM staple_prices
    WHERE geo_code = '000000000'
),
years AS (
    SELECT
        staple, year, count(*) AS priced, sum(price ORDER BY calendar_month) / 12 AS mean,
        max(year) OVER (PARTITION BY staple) AS latest_year
    FROM national
    GROUP BY staple, year
)
SELECT staple, year, calendar_month, price, price / mean AS ratio
FROM national
JOIN years USING (staple, year)
WHERE priced = 12 AND year < latest_year
