-- Each food's farm and store price growth from 2018 to the last twelve months.
WITH dated AS (
    SELECT
        *,
        (SELECT now_start FROM last_twelve_months) AS now_start,
        (SELECT now_end FROM last_twelve_months) AS now_end
    FROM pooled_series
),
means AS (
    SELECT
        staple, change_only, now_start, now_end,
        avg(farm ORDER BY month) FILTER (year(month) = 2018) AS farm_then,
        avg(farm ORDER BY month) FILTER (month BETWEEN now_start AND now_end) AS farm_now,
        avg(store ORDER BY month) FILTER (year(month) = 2018) AS store_then,
        avg(store ORDER BY month) FILTER (month BETWEEN now_start AND now_end) AS store_now
    FROM dated
    GROUP BY staple, change_only, now_start, now_end
)
SELECT
    *,
    farm_now / farm_then - 1 AS farm_change,
    store_now / store_then - 1 AS store_change,
    (SELECT cpi_change FROM cpi_changes WHERE commodity = '0 - ALL GOODS') AS cpi_change
FROM means
WHERE farm_then IS NOT NULL AND farm_now IS NOT NULL
