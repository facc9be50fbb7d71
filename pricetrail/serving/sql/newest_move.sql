-- Each place's largest move in a farmer's share in its newest month.
WITH monthly AS (
    SELECT
        geo_code, staple, month, round_even(farmer_share * 100, 0)::BIGINT AS share,
        max(month) OVER (PARTITION BY geo_code) AS newest
    FROM farmer_share_monthly
    WHERE months_in_period = 1
)
SELECT
    n.geo_code, n.staple, n.month, b.month AS previous_month,
    n.share AS share_now, b.share AS share_before
FROM monthly n
JOIN monthly b
    ON b.geo_code = n.geo_code AND b.staple = n.staple AND b.month = n.month - INTERVAL 1 MONTH
WHERE n.month = n.newest AND n.share <> b.share
QUALIFY row_number() OVER (
    PARTITION BY n.geo_code ORDER BY abs(n.share - b.share) DESC, n.staple
) = 1
