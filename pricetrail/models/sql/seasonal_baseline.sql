-- Each staple's usual range per calendar month, at the price level of its last twelve months.
WITH bands AS (
    SELECT
        staple, calendar_month, count(*) AS years_used,
        list(ratio ORDER BY ratio)[2] AS ratio_low,
        median(ratio) AS ratio_median,
        list(ratio ORDER BY ratio DESC)[2] AS ratio_high
    FROM seasonal_index
    GROUP BY staple, calendar_month
    HAVING count(*) >= 5
),
national AS (
    SELECT
        staple, month, price, unit,
        date_diff('month', month, max(month) OVER (PARTITION BY staple)) AS age
    FROM staple_prices
    WHERE geo_code = '000000000'
),
levels AS (
    SELECT
        staple, max(month) AS latest_month,
        CASE WHEN count(*) FILTER (age BETWEEN 1 AND 12) = 12
            THEN avg(price ORDER BY month) FILTER (age BETWEEN 1 AND 12)
        END AS price_level
    FROM national
    GROUP BY staple
)
SELECT
    b.*,
    max(ratio_median) OVER own - min(ratio_median) OVER own AS swing,
    price_level,
    ratio_low * price_level AS usual_low,
    ratio_median * price_level AS usual_median,
    ratio_high * price_level AS usual_high,
    latest_month, r.month AS recent_month, r.price AS recent_price, r.unit
FROM bands b
JOIN levels l ON l.staple = b.staple
LEFT JOIN national r ON r.staple = b.staple AND month(r.month) = b.calendar_month AND r.age < 12
WINDOW own AS (PARTITION BY b.staple)
