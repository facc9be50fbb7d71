-- The number and size of the latest revisions, by the age of the month.
WITH sizes AS (
    SELECT
        date_diff('month', month, latest_release)::INT AS age_months,
        CASE WHEN latest_price <> previous_price THEN latest_price / previous_price - 1 END AS size
    FROM last_two_prices
    WHERE previous_price > 0 AND latest_price > 0
)
SELECT
    age_months, count(*) AS compared, count(size) AS revised, avg(size) AS mean_revision,
    avg(abs(size)) AS mean_abs_revision, max(abs(size)) AS max_abs_revision
FROM sizes
GROUP BY age_months
