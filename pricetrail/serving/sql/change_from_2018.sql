-- Change-only prices against their own 2018 means.
WITH long AS (
    SELECT staple, month, unnest(['Farm', 'Store']) AS series, unnest([farm, store]) AS price
    FROM change_only_monthly
),
base AS (
    SELECT staple, series, avg(price ORDER BY month) AS mean
    FROM long
    WHERE year(month) = 2018
    GROUP BY staple, series
)
SELECT staple, month, series, price / mean - 1 AS change
FROM long
LEFT JOIN base USING (staple, series)
