-- Each index group's inflation from 2018 to the last twelve priced months.
WITH tagged AS (
    SELECT
        *,
        month BETWEEN (SELECT now_start FROM last_twelve_months)
            AND (SELECT now_end FROM last_twelve_months) AS is_now
    FROM stage_cpi
)
SELECT
    commodity,
    avg(cpi) FILTER (year(month) = 2018) AS cpi_then,
    avg(cpi) FILTER (is_now) AS cpi_now,
    cpi_now / nullif(cpi_then, 0) - 1 AS cpi_change
FROM tagged
GROUP BY commodity
