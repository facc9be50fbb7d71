-- Each ratio against the band of its own calendar month in earlier years.
WITH trials AS (
    SELECT
        t.staple, t.ratio, median(e.ratio) AS forecast,
        round(t.ratio, 12) > round(list(e.ratio ORDER BY e.ratio DESC)[2], 12) AS is_higher,
        round(t.ratio, 12) < round(list(e.ratio ORDER BY e.ratio)[2], 12) AS is_lower
    FROM seasonal_index t
    JOIN seasonal_index e
        ON e.staple = t.staple AND e.calendar_month = t.calendar_month AND e.year < t.year
    GROUP BY t.staple, t.year, t.calendar_month, t.ratio
    HAVING count(*) >= 5
)
SELECT
    staple, count(*) AS tested,
    count(*) FILTER (is_higher) AS higher,
    count(*) FILTER (is_lower) AS lower,
    count(*) FILTER (NOT is_higher AND NOT is_lower) AS usual,
    avg(abs(ratio - forecast)) AS seasonal_error,
    avg(abs(ratio - 1)) AS flat_error
FROM trials
GROUP BY staple
